"""Near-duplicate search by SimHash fingerprints.

A fingerprint's 64 bits are cut into segments of two, and each segment's count of set bits is a
coordinate. The Manhattan distance of two such points never exceeds the fingerprints' bit distance,
so points within the limit share a cell of at least one grid below. Only those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import fresh_name, group_starts, texts, whole_groups, work_table
from caseaudit.llm.components import components

SEED = 42
#: A cell is compared in blocks of about so many fingerprints.
BLOCK = 4096
#: The lower bit of each segment.
ODD = 0x5555555555555555


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 without words.

    Words are split at ASCII blanks, A-Z in lower case. A bit is set if more than half of the
    shingles' hashes have it. A text of fewer words has one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc``, ``copy`` (hash of the text) and ``fingerprint`` (its 64 bits as a long) of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["copy"], pa.array(found)], ["doc", "copy", "fingerprint"])

    rows = texts(docs, id_col, text_col)
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, f"doc {kind}, copy long, fingerprint long")


def _cell_masks(max_bits: int) -> list[int]:
    """Bits of the segments that make up each grid's coordinates.

    The segments fall into ``max_bits + 3`` groups. As each unit of distance changes one group at
    most, three groups of two near points are equal; there is one grid for each three groups.
    """
    groups = np.array_split(np.arange(32), max_bits + 3)
    return [sum(3 << (2 * int(s)) for g in three for s in g) for three in combinations(groups, 3)]


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each cell or pair of blocks, links that join what is within ``max_bits``, one a member at most."""
    keys = ["grid", "cell", "low", "high"]
    for table in whole_groups(batches, keys):
        bits = table["fingerprint"].to_numpy().view(np.uint64)
        starts = group_starts(*(table[k].to_numpy() for k in keys))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bits))))
        root = np.arange(len(bits))
        at, step = np.arange(len(bits)), 0
        while at.size:  # members that still have one of their group so many places on
            step += 1
            at = at[at + step < len(bits)]
            at = at[group[at] == group[at + step]]
            near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
            _unite(root, near, near + step)
        tied = np.flatnonzero(root != np.arange(len(bits)))
        yield pa.RecordBatch.from_arrays([pa.array(bits[tied].view(np.int64)), pa.array(bits[root[tied]].view(np.int64))], ["a", "b"])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of each pair; ``root`` holds every member's root before and after."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``max_bits`` bits.

    ``prints`` has one column of distinct longs. Not every near pair gets a link of its own, but any
    two are connected through links.
    """
    counts = prints.toDF("b").select(
        F.col("b").alias("fingerprint"), F.expr(f"((b ^ shiftrightunsigned(b, 1)) & {ODD}L) | shiftleft(b & shiftrightunsigned(b, 1) & {ODD}L, 1)").alias("point"))
    cells = counts.select("fingerprint", F.posexplode(F.array(*(
        F.col("point").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in _cell_masks(max_bits)))).alias("grid", "cell"))
    sizes = cells.groupBy("grid", "cell").count().where("count > 1")
    # A large cell is cut into blocks, and each pair of blocks is a group of its own.
    own = F.expr(f"cast(pmod(xxhash64(fingerprint), ceil(count / {BLOCK})) as int)")
    other = F.explode(F.expr(f"sequence(0, cast(ceil(count / {BLOCK}) as int) - 1)"))
    blocks = cells.join(sizes, ["grid", "cell"]).withColumn("own", own).withColumn("other", other)
    blocks = blocks.select("grid", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    keys = ["grid", "cell", "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda x: _links(x, max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates.

    Documents link if their fingerprints differ in at most ``max_bits`` bits, and a group is all that
    links reach. Returns ``doc``, ``copy`` (hash of the text), ``fingerprint``, ``root`` (the group's
    smallest fingerprint) and ``component``, the smallest id in the group. Null and empty texts have fingerprint 0, which links like any other.
    Null ids have no order: a group's id is null only if all its ids are.
    """
    prints = work_table(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle), "fingerprints")
    distinct = work_table(prints.groupBy("fingerprint").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), max_bits)).select(F.col("node").alias("fingerprint"), "root")
    groups = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(groups.join(smallest, "root").select("fingerprint", "root", "component"), "fingerprint").select("doc", "copy", "fingerprint", "root", "component")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest id.

    Repeated rows of it are dropped too. A row without an id stays only where its whole group has none.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **rules)
    doc, copy = fresh_name(docs, "doc"), fresh_name(docs, "copy")
    first = found.groupBy("root").agg(F.min(F.struct(F.isnull("doc"), "doc", "copy")).alias("first"))
    kept = first.select("first.doc", "first.copy").toDF(doc, copy)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    joined = docs.join(kept, docs[id_col].eqNullSafe(kept[doc]) & (F.xxhash64(text) == kept[copy]))
    return joined.dropDuplicates([doc, copy]).drop(doc, copy)
