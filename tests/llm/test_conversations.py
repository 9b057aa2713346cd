"""Chat formatting and repair of conversations on made-up turns, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from caseaudit.llm import chat_format, conversation_repair

TURNS = "conv_id long, turn long, role string, text string"
#: Made-up texts with the template's own marks, escapes and odd signs.
ODD = ["</turn>\n", "<turn user>", "<\\turn", "\\<\\\\/turn $1 \\", "", "plain é 😀", "<turn assistant></turn>\n<turn user>"]


def test_examples_hold_all_turns_and_train_only_replies(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", text) for k, text in enumerate(ODD)]
    rows += [(2, 0, "user", "no reply"), (3, 0, "assistant", "first"), (3, None, "a%3E>b<turn\n", None), (4, 1, None, None), (None, 1, "assistant", "x")]
    rows += [(5, k, "assistant" if k % 2 else "user", f"{k} " + "long " * 2_000) for k in range(60)]
    rows += [(6, 1, "assistant", "twice")] * 2
    examples = chat_format.training_examples(spark.createDataFrame(rows, TURNS)).cache()
    said = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] if r[1] is not None else -1, r[2] or "", r[3] or "")):
        said.setdefault(conv, []).append((role or "", text or ""))
    read = examples.select("conv", "n_turns", chat_format.read_turns(F.col("text")).alias("turns"), "target_start", F.expr("substring(text, cast(target_start + 1 as int), cast(target_end - target_start as int))").alias("target")).collect()
    found = {}
    for r in read:
        turns = [tuple(t) for t in r["turns"]]
        assert turns == said[r["conv"]][: r["n_turns"]]
        if r["target"] is not None:
            found.setdefault(r["conv"], []).append((r["n_turns"], r["target"]))
        else:
            assert turns[-1][0] != "assistant" and len(turns) == len(said[r["conv"]])
    for conv, turns in said.items():
        assert [n for n, _ in sorted(found.get(conv, []))] == [k + 1 for k, t in enumerate(turns) if t[0] == "assistant"]
    for r in chat_format.example_digests(examples).collect():
        turns = said[r["conv"]]
        trained = "".join(t for role, t in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["loss_chars"] == len(trained)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    examples.unpersist()


def test_formatting_accepts_an_empty_table(spark):
    assert chat_format.example_digests(chat_format.training_examples(spark.createDataFrame([], TURNS))).count() == 0


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The best repair of (role, text) turns by trying all edits with up to two inserts in a row."""
    best = None
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\f\r")
        faults.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
                continue
            cost = 3 * sum(inserts) + sum({"D": 4, "K": 0, "R": 3}[e] + 3 * (f == "truncated" and e != "D") for f, e in zip(faults, edits))
            audit = "".join("I" * n + e for n, e in zip(inserts, edits)) + "I" * inserts[-1]
            if best and (cost, audit) >= best[:2]:
                continue
            said, left = [], iter(turns)
            for e in audit:
                role, text = ("", "") if e == "I" else next(left)
                if e != "D":
                    wanted = "assistant" if said and said[-1][0] == "u" else "user"
                    said.append(f"{role if e == 'K' else wanted}:{text}")
            if re.fullmatch("(s?(ua)+)?", "".join(s[0] for s in said)):
                best = cost, audit, said
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for conv in range(60):
        turns = [(rng.choice(["user", "assistant", "system", "tool", "user"]), rng.choice(["Yes.", "No!", "cut", " \n", "Why?", "More."])) for _ in range(rng.randint(1, 4))]
        rows += [(conv, 3 * k, *t) for k, t in enumerate(turns)]
        cost, audit, said = _cheapest(turns)
        expected[conv] = (cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest(), 2 * (len(turns) - 1))
    reports = conversation_repair.repair_reports(conversation_repair.repaired_turns(spark.createDataFrame(rows, TURNS).withColumn("seen", F.lit("clash"))))
    assert {r["conv"]: (r["cost"], r["audit"], r["repaired_sha256"], r["gaps"]) for r in reports.collect()} == expected


def test_survivors_that_never_meet_are_compared_in_full():
    """In made-up turns of users alone, the best paths part at the first turn and meet only at the end."""
    def edits(n: int) -> str:
        search = conversation_repair.Repair()
        said = [r for k in range(n) for r in search.add({"old_role": "user", "fault": None, "text": f"{k}."})]
        return "".join(r["edit"] for r in [*said, *search.end()])

    assert [edits(n) for n in range(1, 4)] == [_cheapest([("user", f"{k}.") for k in range(n)])[1] for n in range(1, 4)]
    assert len(edits(100_001)) == 100_002


def test_settled_turns_are_not_held():
    search, most = conversation_repair.Repair(), 0
    for k in range(5_000):
        list(search.add({"old_role": ("user", "assistant")[k % 2], "fault": None, "text": "Yes."}))
        most = max(most, len(search.turns))
    assert most < 10 and not [r for r in search.end() if r["edit"] != "K"]


def test_repair_accepts_nulls_and_an_empty_table(spark):
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 2**40, "assistant", "x" * 1_000_000 + ".")]
    found = {r["conv"]: r for r in conversation_repair.repair_reports(conversation_repair.repaired_turns(spark.createDataFrame(rows, TURNS))).collect()}
    assert found[None]["audit"] == "D" and found[None]["blank"] == 1
    assert found[1]["audit"] == "KK" and found[1]["gaps"] == 0
    assert conversation_repair.repaired_turns(spark.createDataFrame([], TURNS)).count() == 0
