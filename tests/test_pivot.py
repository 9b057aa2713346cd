"""The dynamic pivot on small hand-built feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseaudit.operators.pivot import PivotKeyError, collect_keys, dynamic_pivot, key_list
from caseaudit.plans.workload import matrix_map, matrix_wide, with_employee_key

FEED = "employee string, aspect string, volume bigint, category string"


def test_pivot_groups_by_hidden_category_and_normalises_keys(spark):
    long = spark.createDataFrame(
        [("E1", "open", 3, "x"), ("e1 ", "open", 7, "x"), ("E2", "open", 4, "x"), ("E1", "open", 2, "y"),
         (None, "closed", 9, "x")],
        FEED,
    )
    wide, keys = matrix_wide(long, ["aspect"], ["category"])
    assert keys == ["E1", "E2"]
    assert wide.columns == ["aspect", "E1", "E2"]
    assert sorted(tuple(r) for r in wide.collect()) == sorted([("open", 7, 4), ("open", 2, None), ("closed", None, None)])


def test_map_form_carries_every_key_on_every_row(spark):
    long = spark.createDataFrame([("A", "a1", 1, "c"), ("B", "a2", None, "c")], FEED)
    rows = {r["aspect"]: r["volumes"] for r in matrix_map(long, ["aspect"]).collect()}
    assert rows == {"a1": {"A": 1, "B": None}, "a2": {"A": None, "B": None}}


def test_empty_input_gives_no_rows(spark):
    long = spark.createDataFrame([], FEED)
    wide, keys = matrix_wide(long, ["aspect"], ["category"])
    assert keys == [] and wide.count() == 0


def test_key_list_quotes_sorts_by_code_point_and_is_null_without_keys(spark):
    df = spark.createDataFrame([("b]x",), ("A",), ("A!",), (None,), ("a",)], "k string")
    assert key_list(df, "k").first()[0] == "[A],[A!],[a],[b]]x]"
    empty = spark.createDataFrame([(None,)], "k string")
    assert key_list(empty, "k").first()[0] is None


def test_keys_that_clash_with_index_columns_are_rejected(spark):
    df = spark.createDataFrame([("aspect", "x", 1)], "k string, aspect string, v bigint")
    try:
        collect_keys(df, "k", reserved=["aspect"])
    except ValueError:
        return
    raise AssertionError("a key named like an index column must be rejected")


def test_pivot_of_keys_with_dots_and_blanks(spark):
    df = spark.createDataFrame([("a.b", "r", 1), ("c d", "r", 2)], "k string, i string, v bigint")
    wide = dynamic_pivot(df, ["i"], "k", "v")
    assert wide.columns == ["i", "a.b", "c d"]
    assert tuple(wide.first()) == ("r", 1, 2)
    assert with_employee_key(spark.createDataFrame([(" x ",)], "employee string")).select(F.col("employee_key")).first()[0] == " X"


def test_any_string_can_be_a_key_and_there_is_no_limit(spark):
    long = spark.createDataFrame([("A`B", "open", 1, "x"), ("aspect", "open", 2, "x"), ("C", "open", 3, "x")], FEED)
    before = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", "1")
    try:
        assert matrix_map(long, ["aspect"]).first()["volumes"] == {"A`B": 1, "ASPECT": 2, "C": 3}
        wide, _ = matrix_wide(long.filter("employee != 'aspect'"), ["aspect"])
        assert wide.columns == ["aspect", "A`B", "C"] and tuple(wide.first()) == ("open", 1, 3)
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", before)
    with pytest.raises(PivotKeyError, match="ASPECT"):
        matrix_wide(long, ["aspect"])
