"""The sampling operators against brute-force versions on small frames built here."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from caseaudit.operators.sampling import balanced_pick, remove_drawn_copies, top_k_per_group


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, s string, key bigint, v bigint")


def test_top_k_per_group_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{i % 17}"  # one group holds two thirds of the rows
        rows.append((g, None if i % 11 == 0 else f"s{i % 4}", rng.randrange(10**9), i))
    df = _frame(spark, rows).repartition(12)
    for buckets in (1, 4):
        got = top_k_per_group(df, ["g", "s"], ["key", "v"], 3, "rank", buckets).select("g", "s", "v", "rank").collect()
        by_group: dict = {}
        for g, s, key, v in rows:
            by_group.setdefault((g, s), []).append((key, v))
        expected = Counter()
        for (g, s), items in by_group.items():
            for rank, (_, v) in enumerate(sorted(items)[:3], start=1):
                expected[(g, s, v, rank)] += 1
        assert Counter(tuple(r) for r in got) == expected


def test_plan_trims_before_the_shuffle(spark):
    df = _frame(spark, [("a", "x", 1, 1), ("a", "y", 2, 2)])
    plan = top_k_per_group(df, ["g"], ["key"], 2, "rank", 4)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_balanced_pick_spreads_over_strata(spark):
    # Strata of sizes 10, 2 and 1, plus a NULL stratum of size 1 in a second group.
    rows = [("g", "big", i, i) for i in range(10)] + [("g", "two", 100 + i, 100 + i) for i in range(2)]
    rows += [("g", "one", 200, 200), ("h", None, 1, 1), ("h", "x", 2, 2)]
    df = _frame(spark, rows)
    expected = {2: None, 3: {"big": 1, "two": 1, "one": 1}, 5: {"big": 2, "two": 2, "one": 1}, 20: {"big": 10, "two": 2, "one": 1}}
    for k, exp in expected.items():
        picked = balanced_pick(df, ["g"], "s", ["key"], ["v"], k, "pick_no").collect()
        g_rows = [r for r in picked if r["g"] == "g"]
        assert sorted(r["pick_no"] for r in g_rows) == list(range(1, min(k, 13) + 1))
        c = Counter(r["s"] for r in g_rows)
        if exp is None:
            assert len(c) == 2 and all(v == 1 for v in c.values())
        else:
            assert dict(c) == exp
        h = Counter(r["s"] for r in picked if r["g"] == "h")
        assert h == Counter({None: 1, "x": 1})


def test_remove_drawn_copies_is_a_bag_difference(spark):
    cands = spark.createDataFrame(
        [("g", (1, "a"), 1), ("g", (1, "a"), 2), ("g", (1, "a"), 3), ("g", (2, None), 4), ("h", (1, "a"), 5)],
        "g string, row struct<x:int,y:string>, ord int",
    )
    drawn = spark.createDataFrame([("g", (1, "a")), ("g", (2, None)), ("h", (9, "z"))], "g string, row struct<x:int,y:string>")
    left = remove_drawn_copies(cands, drawn, ["g"], "row", "ord")
    got = Counter((r["g"], tuple(r["row"])) for r in left.collect())
    assert got == Counter({("g", (1, "a")): 2, ("h", (1, "a")): 1})


def test_top_k_requires_positive_k(spark):
    df = _frame(spark, [("a", "x", 1, 1)])
    try:
        top_k_per_group(df, ["g"], ["key"], 0)
    except ValueError:
        return
    raise AssertionError("k = 0 must be rejected")


def test_top_k_keeps_all_rows_of_small_groups(spark):
    df = _frame(spark, [("a", "x", 5, 1), ("a", "x", 3, 2), ("b", "x", 1, 3)])
    got = top_k_per_group(df, ["g"], [F.col("key")], 5, "rank").select("g", "v", "rank").collect()
    assert sorted(tuple(r) for r in got) == [("a", 1, 2), ("a", 2, 1), ("b", 3, 1)]
