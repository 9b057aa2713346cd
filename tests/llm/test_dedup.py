"""The deduplicating operators against brute force, on invented rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from caseaudit.llm import byte_dedup, line_dedup, phrase_dedup, simhash
from caseaudit.llm.common import whole_groups

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, line = text(40), "Shared LINE\t"
    texts = [text(rng.randint(1, 80)) for _ in range(20)]
    texts += [f"{text(9)} {shared} {text(9)}\n{line}\n{line}" for _ in range(12)]
    texts += [texts[3], texts[3], shared + " x", "ab " * 300, "", " \n ", "\n\n", None, text(3000) + "\n" + shared]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with a column that is named like an inner one, and one row twice."""
    return spark.createDataFrame([(i, t, "x") for i, t in [*rows, rows[5]]], "doc_id long, text string, copy string")


def test_lines_of_many_documents_go(docs, rows):
    key = lambda x: x.strip(" \t\n\x0b\f\r").translate({k: k + 32 for k in range(65, 91)})
    found = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    got = line_dedup.drop_repeated_lines(docs, min_docs=10, dropped_col="lost").collect()
    assert len(got) == len(rows) + 1 and got[0].asDict().keys() == {"doc_id", "text", "copy", "lost"}
    texts = dict(rows)
    for r in got:
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < 10]
        assert (r["text"] or "", r["lost"]) == ("\n".join(kept), len(lines) - len(kept))


def test_the_first_place_of_a_line_can_stay(docs):
    got = line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=True).where("text like '%Shared LINE%'").collect()
    assert len(got) == 1 and got[0]["doc_id"] == 20 and got[0]["text"].count("Shared LINE") == 1


def test_phrases_of_smaller_ids_go(docs, rows):
    first: dict[tuple, int] = {}
    words = {d: WORDS.findall(t or "") for d, t in rows}
    for d, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), d)
    for r in phrase_dedup.drop_repeated_phrases(docs).collect():
        w = words[r["doc"]]
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < r["doc"] for j in range(i, i + 13)}
        assert (r["n_words"], r["n_removed"], r["text"]) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_phrases_are_found_among_more_words_than_unicode_has_characters():
    words = [b"%d" % k for k in range(1_200_000)]
    covered = phrase_dedup.covered_words(words, np.array([5, 1_199_000]), 13)
    assert np.flatnonzero(covered).tolist() == [*range(5, 18), *range(1_199_000, 1_199_013)]


def _assert_bytes_go(spark_rows, rows, n):
    """Compares with the rule read literally: each byte goes that a string of ``n`` bytes covers which also starts elsewhere."""
    data = {d: (t or "").encode() for d, t in rows}
    found = Counter(b[i : i + n] for b in data.values() for i in range(len(b) - n + 1))
    for r in spark_rows:
        b = data[r["doc"]]
        gone = {j for i in range(len(b) - n + 1) if found[b[i : i + n]] > 1 for j in range(i, i + n)}
        spans = sum(j - 1 not in gone for j in gone)
        assert (r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(gone), spans, bytes(x for j, x in enumerate(b) if j not in gone))


@pytest.mark.parametrize("together", [1_000, 2])
def test_repeated_bytes_go(docs, rows, monkeypatch, together):
    """Also where strings are counted by hash, as under a key with very many different runs."""
    monkeypatch.setattr(byte_dedup, "TOGETHER", together)
    _assert_bytes_go(byte_dedup.drop_repeated_bytes(docs, length=100).collect(), rows, 100)


def test_passages_go_from_the_full_length_on(spark):
    """Made-up passages of 399 and of 400 bytes, each in three documents; and texts that repeat only themselves."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    short, whole = text(399), text(400)
    rows = list(enumerate([f"{text(300)}{k}{p}{k}{text(300)}" for p in (short, whole) for k in range(3)] + ["x" * 400, "y" * 401, "ab" * 700, "z" * 5_000 + text(50)]))
    found = byte_dedup.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    _assert_bytes_go(found, rows, 400)
    assert [r["n_removed"] for r in sorted(found, key=lambda r: r["doc"])][:8] == [0, 0, 0, 400, 400, 400, 0, 401]


def test_a_long_run_of_one_character_gives_few_runs():
    found = list(byte_dedup.runs(b"." * 10_000_000, 400))
    assert len(found) < 40_000 and len({r[2:4] for r in found}) < 5
    assert [r[0] for r in found[1:]] == [r[1] for r in found[:-1]] and found[-1][1] == 10_000_000 - 399


def _fingerprint(text: str) -> int:
    words = WORDS.findall(text.translate({k: k + 32 for k in range(65, 91)}))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_that_links_reach(docs, rows):
    prints = {d: _fingerprint(t or "") for d, t in rows}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
    got = {r["doc"]: (r["fingerprint"] % (1 << 64), r["component"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (prints[d], group[d]) for d in prints}
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def test_links_join_what_a_chain_of_near_fingerprints_joins(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(63) for _ in range(300)}
    for start in list(values)[:20]:
        for _ in range(15):
            start ^= sum(1 << b for b in rng.sample(range(63), 3))
            values.add(start)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "f long"), 3).collect()
    assert len(links) < 20 * len(values)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[top(a)] = top(b)
    ordered = sorted(values)
    assert all(top(a) == top(b) for a in ordered for b in ordered if (a ^ b).bit_count() <= 3)


@pytest.mark.parametrize("run", [
    line_dedup.drop_repeated_lines, phrase_dedup.drop_repeated_phrases, byte_dedup.drop_repeated_bytes, simhash.near_duplicates,
])
def test_an_empty_table_gives_an_empty_result(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_batches_of_any_size_give_small_tables_of_whole_groups():
    rng = random.Random(5)
    keys = [k for k in range(400) for _ in range(rng.randint(1, 9))] + [400] * 50 + [401]
    for size in (1, 7, 100, len(keys)):
        batches = [pa.RecordBatch.from_pydict({"k": keys[at : at + size]}) for at in range(0, len(keys), size)]
        tables = [t["k"].to_pylist() for t in whole_groups([batches[0].slice(0, 0), *batches], ["k"], rows=20)]
        assert [k for t in tables for k in t] == keys
        assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
        assert max(len(t) for t in tables) < 20 + 50
