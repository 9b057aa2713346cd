"""Rules on text statistics whose thresholds follow each language and source.

Quantile sketches of every statistic are built for each group and merged for the whole corpus. A
document is dropped where it lies far outside what is usual for its group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import work_table

WINDOW = 8
_CONTINUED = bytes(range(0x80, 0xC0))
_BLANKS = b" \t\n\x0b\f\r"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: Rates that are judged, and the least distance from the middle half of a group's texts that counts as far.
RATES = {"word_length": 1.5, "symbols": 0.02, "dup_lines": 0.2, "repeats": 0.1, "capitals": 0.15}
#: Groups of fewer texts are judged by the whole corpus.
LEAST_TEXTS = 100


def statistics(text: bytes) -> list[int]:
    """The numbers behind ``STATISTICS`` for a whole text.

    Words are split at ASCII blanks. A repeated word lies in a window of eight words that the text
    holds at least twice; a duplicate line has a word and equals an earlier line.
    """
    words = text.split()
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(31)
    repeated = 0
    if len(words) >= WINDOW:
        n = len(words) - WINDOW + 1
        windows = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0xD6E8FEB86659FD93) + codes[k : k + n]
        _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
        edges = np.zeros(len(words) + 1, np.int64)
        starts = np.flatnonzero(counts[at] > 1)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        repeated = int(np.sum(np.cumsum(edges) > 0))
    lines = [x for x in text.split(b"\n") if x.strip()]
    return [
        len(words), len(text.translate(None, _CONTINUED + _BLANKS)), len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)), repeated, len(lines), len(text) - len(text.translate(None, bytes(range(65, 91)))),
    ]


def text_statistics(docs: DataFrame, *, text_col: str = "text", keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``STATISTICS`` of each text; a null text has no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(x.as_py()) for x in batch["text"]], np.int64).reshape(-1, len(STATISTICS))
            kept = [batch[k] for k in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c) for c in rows.T)], [*names, *STATISTICS])

    names = [f"kept_{k}" for k in range(len(keep))]
    rows = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, names)), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    kinds = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in names] + [f"{s} long" for s in STATISTICS]
    return rows.mapInArrow(run, ", ".join(kinds)).toDF(*keep, *STATISTICS)


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The statistics of each document, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % repeated words. Of the others, a
    text is kept unless one of its ``RATES`` lies beyond its group's quartiles by more than three times
    their distance and the rate's least distance. Only texts that pass the base rules shape the
    thresholds. Null languages and sources form groups of their own. Returns a row for each row of ``docs``.
    """
    rows = text_statistics(docs, text_col=text_col, keep=[id_col, lang_col, source_col]).toDF("doc", "lang", "source", *STATISTICS)
    rows = work_table(rows, "text-statistics")
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / chars,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "repeats": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") / chars,
    })
    sketches = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("texts"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    sketches = work_table(sketches, "quality-sketches")
    whole = sketches.agg(*(F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATES))
    bounds = sketches.crossJoin(F.broadcast(whole))  # one row
    limits = {}
    for r, least in RATES.items():
        sketch = F.when(F.col("texts") >= LEAST_TEXTS, F.col(r)).otherwise(F.col(f"all_{r}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        limits[r] = F.struct((low - F.greatest(3 * (high - low), F.lit(least))).alias("low"), (high + F.greatest(3 * (high - low), F.lit(least))).alias("high"))
    bounds = bounds.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(x.alias(f"{r}_limits") for r, x in limits.items()))
    judged = rows.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    usual = ~F.col("base_failed")
    for r in RATES:
        usual = usual & F.col(r).between(F.col(f"{r}_limits.low"), F.col(f"{r}_limits.high"))
    return judged.select("doc", "lang", "source", *STATISTICS, "base_failed", F.coalesce(usual, F.lit(False)).alias("kept"))
