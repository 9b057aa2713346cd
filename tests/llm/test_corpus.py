"""Classifiers, rules, personal data, benchmark search and source mixing on invented rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from caseaudit.llm import decontamination, line_dedup, mixing, pii, quality_model, quality_rules, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string"


def _texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 90))) for _ in range(n)]


def test_toxicity_is_learned_from_words_and_stems():
    texts = _texts(600, 1)
    labels = np.array([k % 3 == 0 for k in range(600)], float)
    marked = [(t + (f" vilest{t[:2]} words" if y else "")).encode() for t, y in zip(texts, labels)]
    model = toxicity.train(marked[:400], labels[:400])
    assert np.mean((model.score(marked[400:]) >= 0.5) == labels[400:]) > 0.95
    assert len(model.score([b"", b"x " * 30_000])) == 2


def test_quality_is_learned_from_features():
    texts = _texts(400, 2)
    labels = np.array([k % 4 > 0 for k in range(400)], float)
    marked = [(t if y else t.replace(" ", " | ")).encode() for t, y in zip(texts, labels)]
    model = quality_model.train(marked[:300], labels[:300])
    assert np.mean((model.score([*marked[300:]]) >= 0.5) == labels[300:]) > 0.95
    assert 0 <= model.score([b""])[0] <= 1


def test_models_without_labels_give_one_score():
    for module in (toxicity, quality_model):
        assert len(set(module.train([], np.array([])).score([b"a b", b""]))) == 1


def test_fixed_patterns_find_personal_data():
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.org, @@b.c@x.y 10.0.0.256 10.0.0.25, 4539 1488 0343 6467, 1234567890123, +1 (555) 010-9999"
    found = [(pii.KINDS[k], text[s:e]) for s, k, e in pii.base_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.org"), ("email", "b.c@x.y"), ("ip", "10.0.0.25"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"),
    ]
    assert pii.luhn("4539148803436467") and not pii.luhn("4539148803436468")


def test_reliable_labelers_win():
    votes = np.array([[2, 2, 1], [1, 1, 2], [2, 2, 2], [1, 1, 1]])
    truth = pii.reliabilities(votes, np.array([40.0, 40, 50, 50]))
    assert truth[0] > 0.5 > truth[1]


#: The fixed patterns as they read, each searched alone.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_patterns_equal_a_plain_search():
    # Invented pieces, joined at random, so that matches touch, overlap and fail their checks.
    pieces = ["a", "é", "@", "b.co", ".", "-", " ", "+", "(", ")", "\n", "0", "7", "255", "256", "10.0.0.1", "4539148803436467", "+49 30 1234567", "x@y.z", "４"]
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(0, 14)))
        expected = sorted(
            (m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS.values())
            for m in re.finditer(pattern, text) if passes(list(PATTERNS)[kind], m[0])
        )
        assert sorted(pii.base_spans(text)) == expected, text


def test_further_personal_data_is_judged_by_votes_and_traits(spark):
    # Invented contact details and keys.
    rows = [(k, f"write to ann{k} [at] mail [dot] org or call (030) 555-01{k:02d}\ntoken: Zx81kQpL0vRt7{k:02d}Wm") for k in range(10, 50)]
    rows += [(k, f"see page: {'=' * 3}{'a' * 40} end") for k in range(50, 90)] + [(90, None), (91, ""), (92, "x@y.org")]
    found = {r["doc"]: r["spans"] for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for k, text in rows[:40]:
        assert [pii.KINDS[s["kind"]] for s in found[k]] == ["email", "phone", "secret"]
        assert not any(s["base"] for s in found[k]) and text[found[k][0]["start"] :].startswith(f"ann{k}")
    assert not any(found[k] for k in range(50, 92))
    assert [tuple(s) for s in found[92]] == [(0, 0, 7, True)]


def test_rules_follow_the_group(spark):
    rows = [(k, t, "en", None if k % 2 else "a") for k, t in enumerate(_texts(300, 4))]
    rows += [(900, rows[0][1].replace(" ", " | "), "en", "a"), (901, None, None, None), (902, "one two three " * 20, "en", "a")]
    got = {r["doc"]: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows) and sum(got[k]["kept"] for k in range(300)) > 290
    assert not got[900]["kept"] and not got[900]["base_failed"] and got[901]["base_failed"] and got[902]["base_failed"]


def test_changed_questions_are_found_if_their_slots_agree(spark):
    item = "a train leaves at 40 km per hour and after 40 km it meets Alice who waits there for 3 hours"
    docs = [
        (1, "before it " + item + " and more", None, None), (2, item.replace("40", "75").replace("Alice", "Robert"), None, None),
        (3, item.replace("40", "75", 1), None, None), (4, _texts(1, 8)[0], None, None), (5, None, None, None), (6, "", None, None),
    ]
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = {r["doc"]: r["changed_slots"] for r in decontamination.benchmark_matches(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert found == {1: 0, 2: 2}
    left = decontamination.drop_contaminated(spark.createDataFrame(docs, DOCS), benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 6]


def test_items_that_repeat_a_template_are_found(spark):
    item = "A train travels 60 km in 2 hours. A train travels 80 km in 3 hours. Which train is the faster one of both?"
    variant = item.replace("60", "50").replace("80", "90").replace(" 3 ", " 4 ")
    docs = [(1, item), (2, f"{item} Then: {variant}"), (3, variant), (4, variant.replace("Which", "So which") + " " + item.replace("Which", "Now which"))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r["doc"]: r["changed_slots"] for r in found if r["cover"] == 1} == {1: 0, 2: 0, 3: 3}
    assert {r["doc"] for r in found} == {1, 2, 3, 4}


def test_items_in_capitals_are_found(spark):
    item = "the boats of Ndonsh, of Paris, and of Rome carry 40 boxes, of which Anna, Eve, and Tom take three home"
    docs = spark.createDataFrame([(1, item.upper()), (2, "Look: " + item.upper().replace("40", "50"))], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r["doc"]: (r["cover"], r["changed_slots"]) for r in found} == {1: (1, 0), 2: (1, 1)}


def test_names_that_begin_a_sentence_can_change(spark):
    items = ["Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?", "Tom walks 4 miles to the old school every day"]
    changed = [t.replace("Tom", "Maria").replace("3", "7") for t in items]
    docs = [*enumerate(changed), (2, changed[0].replace("Maria buys", "Anna buys")), (3, "THESE ARE ONLY MANY WORDS IN CAPITALS " * 3)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, "Nine Words With Capitals Are Not Enough For This")], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc"], r["item"]): (r["cover"], r["changed_slots"]) for r in found} == {(0, 0): (1, 2), (1, 1): (1, 1)}


def test_short_items_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "42")], "item_id long, text string")
    docs = [(1, "A quiz page. What is the capital of Peru? Write it down."), (2, "And what is the capital of Chile? Or of any other land?"),
            (3, "There are 17 of them and 5 more in the other box"), (4, "the answer is 42."), (5, "What is the capital of Peru")]
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc"], r["item"]): r["changed_slots"] for r in found} == {(1, 1): 0, (2, 1): 1, (4, 2): 0, (5, 1): 0}


def test_a_mix_keeps_its_budget_and_limit(spark):
    rows = [(k, "w " * 10, "en", "big" if k < 900 else "small" if k < 990 else None) for k in range(1000)] + [(2000, None, None, "big")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), target_entropy=1.0, max_repeats=3.0).collect()
    assert abs(len(mix) - 1000) <= 3
    uses = {s: [r for r in mix if r["source"] == s] for s in ("big", "small", None)}
    assert len(uses[None]) == pytest.approx(30, abs=1) and {r["mix_pass"] for r in uses[None]} == {0, 1, 2}
    for source, used in uses.items():  # each half of the sequence holds half of every source
        assert sum(r["mix_at"] < 0.5 for r in used) == pytest.approx(len(used) / 2, abs=1.5), source


def test_a_mix_can_use_given_token_counts(spark):
    rows = [(k, "one word more", "en", "a" if k < 300 else "b") for k in range(400)] + [(400, "no tokens", "en", "a"), (401, " \t\n", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    by_words = mixing.mix_sources(docs.where("doc_id != 400"))
    counted = docs.selectExpr("*", "case when doc_id < 400 then 3 when doc_id = 401 then 0 end as tokens", "1 as passes", "'x' as mix_at")
    by_tokens = mixing.mix_sources(counted, tokens_col="tokens", text_col="not read")
    weights = lambda mix: sorted(set((r["source"], r["mix_weight"]) for r in mix.select("source", "mix_weight").collect()))
    assert weights(by_tokens) == weights(by_words) and len(weights(by_words)) == 2
    assert by_tokens.columns == ["doc_id", "text", "lang", "source", "tokens", "passes", *mixing.ADDED]
    assert by_tokens.where("doc_id >= 400").count() == by_words.where("doc_id >= 400").count() == 0


def test_filters_keep_columns_named_like_their_own(spark):
    clashing = ["doc", "copy", "keep", "first", "root", "component", "fingerprint", "hash", "at", "item", "cover", "h1", "pos", "n_docs"]
    text = "one shared line\nthen words that only number {} has {} of"
    rows = [(k, text.format(k * 7919, "xyz"[k % 3] * (k + 1)), "en", "a") for k in range(12)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", *(f"doc_id as `{c}`" for c in clashing))
    items = spark.createDataFrame([(1, "nothing that any of these documents would ever contain")], "item_id long, text string")
    lines = line_dedup.drop_repeated_lines(docs, min_docs=10)
    different = simhash.keep_one_of_each(docs, shingle=3, max_bits=0)
    clean = decontamination.drop_contaminated(docs, items)
    for kept in (lines, different, clean):
        assert kept.columns == docs.columns
        found = kept.collect()
        assert len(found) == len(rows) and all(r[c] == r["doc_id"] for r in found for c in clashing)
    assert not any("shared" in (r["text"] or "") for r in lines.collect())


def test_the_pipeline_keeps_one_of_many_copies(spark):
    copied = "a text that many documents repeat\nin each of its lines"
    docs = spark.createDataFrame([(k, copied, "en", "a") for k in range(12)] + [(20, "another text", "en", "a")], DOCS)
    for stage in (corpus_pipeline.without_repeated_lines, corpus_pipeline.without_near_duplicates):
        docs = stage(spark, docs, "")
    assert {r["text"] for r in docs.collect()} >= {copied, "another text"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(docs).count() == pii.personal_data(docs).count() == quality_rules.judge_quality(docs).count() == 0
    assert decontamination.benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_long_runs_of_signs_take_little_time(spark):
    """Made-up texts of a million equal signs before a letter, between the words of an item."""
    item = "which river flows through the largest city of the northern plain"
    rows = [(k, f"{item} {sign * 1_000_000}a") for k, sign in enumerate([".", "$", "A", "1", " ", "-"])]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    start = time.monotonic()
    assert {r["doc"] for r in decontamination.benchmark_matches(docs, items).collect()} == set(range(6))
    assert time.monotonic() - start < 60
