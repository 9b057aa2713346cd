"""Search for personal data by labelers that vote.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. Looser patterns propose
further spans. A format check, a gazetteer, the words before and the characters around each vote on
it. Expectation-maximisation estimates from all votes how reliable each labeler is. A logistic
classifier, trained on the resulting probabilities, decides from the votes, the span's characters and
what stands around it, so it can also judge spans on which the labelers disagree or are silent.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import work_table

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Kinds that the fixed patterns find.
BASE = 4
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A number that fails from its first digit on fails from each later one, so it is tried only once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = [
    ("email", re.compile(r"[A-Za-z0-9._-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63} ?[\[(] ?dot ?[\])] ?[A-Za-z]{2,24}"), "("),
    ("phone", re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"), ""),
    ("secret", re.compile(r"(?<=[=:]) ?[\"']?[A-Za-z0-9_+/-]{16,}[\"']?"), "=:"),
]
_CUES = {
    "email": re.compile(r"mail|contact|write|schreib|correo|courriel", re.I), "ip": re.compile(r"\bip\b|address|host|server|adres", re.I),
    "card": re.compile(r"card|visa|master|karte|carte|tarjeta", re.I), "phone": re.compile(r"phone|tel|call|mobil|fax|llama", re.I),
    "secret": re.compile(r"token|key|secret|passw|pwd|auth", re.I),
}
#: Endings of internet domains, calling codes of countries and beginnings of issued access keys.
_TOP_DOMAINS = frozenset(
    "com org net edu gov mil int info biz name pro io co ai app dev me tv eu at au be bg br ca ch cl cn cz de dk ee es fi fr gr hk hr hu "
    "ie il in is it jp kr lt lu lv mx nl no nz pe pl pt ro rs ru se sg si sk th tr tw ua uk us za".split()
)
_CALLING = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689][0-9]|3[578][0-9]|42[013]|5[09][0-9]|6[7-9][0-9]|8[58][0-9]|9[679][0-9])")
_KEY_STARTS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "sk_test_", "pk_live_", "xoxb-", "xoxp-", "eyJ")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def _matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """All matches of the fixed patterns, and whether each passes its check."""
    if "@" in text:
        yield from (("email", *span, True) for span in _emails(text))
    if not re.search("[0-9]", text):
        return
    for m in _IP.finditer(text):
        yield "ip", *m.span(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12:
            digits = re.sub("[^0-9]", "", m[0])
            yield "card", *m.span(), 12 <= len(digits) <= 19 and luhn(digits)
    if "+" in text:
        for m in _PHONE.finditer(text):
            yield "phone", *m.span(), 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order; kinds are places in ``KINDS``."""
    return sorted((start, KINDS.index(kind), end) for kind, start, end, good in _matches(text) if good)


def _votes(text: str, kind: str, start: int, end: int, checked: int) -> int:
    """The labelers' votes, two bits each: 0 for none, 1 against, 2 for."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    known = {
        "email": re.split(r"[.\s\])]+", span.rstrip("])"))[-1].lower() in _TOP_DOMAINS, "ip": not span.startswith(("0.", "255.")),
        "card": digits[:1] in ("3", "4", "5", "6"), "phone": bool(_CALLING.match(span)) if "+" in span else len(set(digits)) > 3,
        "secret": span.strip(" \"'").startswith(_KEY_STARTS) or len(set(span)) > 9 and bool(digits),
    }[kind]
    cue = 2 if _CUES[kind].search(text, max(0, start - 30), start) else 0
    alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    return checked | (1 + known) << 2 | cue << 4 | (1 + alone) << 6


#: Number of traits that ``_traits`` tells.
TRAITS = 6


def _traits(text: str, start: int, end: int) -> int:
    """A bit for each trait: digits, both cases, few repeated characters, signs, a label before it, and the end of a line after it."""
    span = text[start:end].strip(" \"'")
    before, after = text[max(0, start - 3) : start].rstrip(" \"'"), text[end : end + 2].lstrip(" .,;\"'")
    told = [
        any(c.isdigit() for c in span), span.lower() != span != span.upper(), 2 * len(set(span)) > len(span),
        not span.isalnum(), before.endswith((":", "=")), after[:1] in ("", "\n"),
    ]
    return sum(t << k for k, t in enumerate(told))


def candidates(text: str) -> list[tuple[int, int, int, bool, int]]:
    """(start, kind, end, base, type) of every proposed span.

    A type holds the kind, the votes, the span's length class and its traits; spans of one type are judged alike.
    Looser matches that touch a base span are left out.
    """
    found = list(_matches(text))
    taken = sorted((s, e) for _, s, e, good in found if good)
    loose = [(k, s, e, False) for k, s, e, good in found if not good and e - s <= 64]
    for kind, pattern, needs in _LOOSE:
        if (not needs or any(c in text for c in needs)) and (kind != "phone" or re.search("[0-9]", text)):
            loose += [(kind, *m.span(), None) for m in pattern.finditer(text)]
    starts = np.array([s for s, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
    out = []
    for kind, start, end, good in [*((k, s, e, True) for k, s, e, g in found if g), *sorted(set(loose), key=lambda x: x[1:3])]:
        if not good:
            before = int(np.searchsorted(starts, end))
            if before and ends[before - 1] > start:
                continue
        votes = _votes(text, kind, start, end, {True: 2, False: 1, None: 0}[good])
        kind_at = KINDS.index(kind)
        out.append((start, kind_at, end, bool(good), _traits(text, start, end) << 15 | kind_at << 12 | min(7, (end - start) // 8) << 8 | votes))
    return sorted(out)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row of ``votes`` (0 none, 1 against, 2 for) is personal data.

    Expectation-maximisation over two classes: the labelers vote independently given the class, each
    with its own frequencies. It starts from the majority.
    """
    truth = 1 / (1 + np.exp(-(np.sum(votes == 2, 1) - np.sum(votes == 1, 1)).astype(float)))
    for _ in range(rounds):
        logs = []
        for weight in (counts * (1 - truth), counts * truth):
            total = np.full(len(votes), np.log(weight.sum() + 1))
            for column in votes.T:
                share = np.bincount(column, weight, 3) + 1
                total += np.log(share / share.sum())[column]
            logs.append(total)
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return truth


def _inputs(types: np.ndarray, hidden: int | None = None) -> np.ndarray:
    """The classifier's inputs, as if the labeler ``hidden`` had not voted; each kind weighs the traits in its own way."""
    kinds, lengths = np.eye(len(KINDS))[types >> 12 & 7], np.eye(8)[types >> 8 & 7]
    traits = (types[:, None] >> 15 + np.arange(TRAITS) & 1) * 2.0 - 1
    votes = [np.eye(3)[(types >> 2 * k & 3) * (k != hidden)] for k in range(4)]
    return np.hstack([np.ones((len(types), 1)), kinds, lengths, *votes, *(traits * kinds[:, [k]] for k in range(len(KINDS)))])


def accepted_types(types: np.ndarray, counts: np.ndarray) -> list[int]:
    """The types that the final classifier takes for personal data, learned from how often each occurs.

    It learns each type with all votes and with each labeler hidden in turn, so it must use the traits too.
    """
    if not len(types):
        return []
    votes = np.stack([types >> 2 * k & 3 for k in range(4)], axis=1)
    truth, weights = np.tile(reliabilities(votes, counts), 5), np.tile(np.log1p(counts), 5)
    x = np.vstack([_inputs(types, hidden) for hidden in (None, 0, 1, 2, 3)])
    beta = np.zeros(x.shape[1])
    for _ in range(300):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += 0.2 * ((weights * (truth - p)) @ x / weights.sum() - 1e-4 * beta)
    return [int(t) for t in types[_inputs(types) @ beta > 0]]


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each whole text; a null text has none.

    Returns for each row ``doc`` and ``spans``, an array of (start, kind, end, base) in order, with kinds as
    places in ``KINDS`` and code points counted from 0. What the fixed patterns find (``base``) always stays.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "kind", "end", "base", "type"]
        for batch in batches:
            rows = [[dict(zip(names, c)) for c in candidates(x.as_py())] for x in batch["text"]]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("base", pa.bool_()), ("type", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(rows, kind)], ["doc", "spans"])

    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = rows.mapInArrow(find, f"doc {rows.schema['doc'].dataType.simpleString()}, spans array<struct<start: long, kind: int, end: long, base: boolean, type: int>>")
    found = work_table(found, "personal-data")
    # The number of types is fixed by their bits, however many spans there are.
    types = found.select(F.explode("spans.type").alias("type")).groupBy("type").count().orderBy("type").collect()
    accepted = accepted_types(np.array([t["type"] for t in types], np.int64), np.array([t["count"] for t in types], float))
    taken = F.array(*map(F.lit, accepted)) if accepted else F.lit([]).cast("array<int>")
    spans = F.filter("spans", lambda s: s["base"] | F.array_contains(taken, s["type"]))
    return found.select("doc", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))
