"""Removal of lines that many documents share.

Lines are compared by two 64-bit hashes of their key. Only hashes, document ids and positions are
shuffled; what comes back for a document is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import BLANKS, ascii_lower, fresh_name, texts, work_table


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``doc``, ``copy``, ``pos`` and the hashes ``h1`` and ``h2`` of every line.

    A line too short to count gets a hash of its document, so that it never repeats.
    """
    rows = texts(docs, id_col, text_col).select("doc", "copy", F.posexplode_outer(F.split("text", "\n", -1)).alias("pos", "line"))
    rows = rows.withColumn("line", ascii_lower(F.btrim("line", F.lit(BLANKS))))
    counts = F.char_length("line") >= min_chars
    return rows.select(
        "doc", "copy", "pos",
        F.when(counts, F.xxhash64("line")).otherwise(F.xxhash64("doc", "copy")).alias("h1"),
        F.when(counts, F.xxhash64(F.lit("line"), "line")).otherwise(F.col("copy")).alias("h2"),
    )


def line_keep_bitmaps(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    Lines are split at line feeds; a line's key is the line without blanks at both ends and with
    A-Z in lower case. Keys of at least ``min_chars`` characters found in at least ``min_docs``
    documents lose their lines everywhere, or everywhere but at their first place (by document id
    and position) with ``keep_first``.

    Returns ``doc``, ``copy`` (hash of the text, see ``texts``) and ``keep``, the 64-bit words of a
    bitmap in which a line that stays is 1. Words of ones are left out: ``skip`` tells how many stand before
    each word of ``bits``, and none follow the last. Null and empty texts have one empty line, which
    always stays. Repeated rows count as one document.
    """
    lines = work_table(_lines(docs, id_col, text_col, min_chars), "lines")
    # The ranges also depend on the document, so a line that a third of all documents hold is
    # spread over many tasks; each sends on one row for it.
    places = lines.repartitionByRange("h1", "h2", "doc", "copy").sortWithinPartitions("h1", "h2", "doc", "copy", "pos")
    firsts = places.groupBy("h1", "h2", "doc", "copy").agg(F.min("pos").alias("pos"))
    repeated = (
        firsts.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min(F.struct("doc", "copy", "pos")).alias("first"))
        .where(F.col("n_docs") >= min_docs)
    )
    # As a table of its own it is broadcast if small; if not, Spark can split the join of a very common line.
    repeated = work_table(repeated, "repeated-lines")
    dropped = lines.join(repeated, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc", "copy", "pos").eqNullSafe(F.col("first")))
    words = dropped.groupBy("doc", "copy", F.expr("pos div 64").cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    found = words.groupBy("doc", "copy").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    keep = "transform(words, (w, i) -> struct(w.word - coalesce(get(words, i - 1).word, -1) - 1 as skip, ~w.bits as bits))"
    return found.select("doc", "copy", F.expr(keep).alias("keep"))


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", dropped_col: str | None = None, **rules) -> DataFrame:
    """``docs`` without the lines that ``line_keep_bitmaps`` marks; all rows and columns stay.

    A document that loses all its lines has an empty text. ``dropped_col`` names a column to add
    with the number of lines that each document lost.
    """
    bitmaps = line_keep_bitmaps(docs, id_col=id_col, text_col=text_col, **rules)
    copy, doc, bits = (fresh_name(docs, x) for x in ("copy", "doc", "keep"))
    bitmaps = bitmaps.toDF(doc, copy, bits)
    same = docs[id_col].eqNullSafe(bitmaps[doc]) & (F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit(""))) == bitmaps[copy])
    all_words = F.flatten(F.transform(bits, lambda w: F.concat(F.array_repeat(F.lit(-1).cast("long"), w["skip"]), F.array(w["bits"]))))
    joined = docs.join(bitmaps, same, "left").withColumn(bits, all_words)
    kept = F.expr(f"filter(split(`{text_col}`, '\n', -1), (x, i) -> coalesce(shiftrightunsigned(get(`{bits}`, cast(i div 64 as int)), i % 64) & 1, 1) = 1)")
    lost = F.expr(f"aggregate(`{bits}`, 0L, (n, w) -> n + bit_count(~w))")
    changed = {text_col: F.when(F.col(bits).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))}
    if dropped_col:
        joined = joined.withColumn(dropped_col, F.coalesce(lost, F.lit(0).cast("long")))
    return joined.withColumns(changed).drop(doc, copy, bits)
