"""Removal of phrases that an earlier document holds.

Hashes of every phrase are dealt to shards, which confirm the phrases that recur. Each document then
compiles its confirmed phrases into Aho-Corasick automata and is streamed through them, which locates
every occurrence. Texts are shuffled once, and phrases only as hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import group_starts, texts, whole_groups, work_table

#: Phrases whose hashes are gathered before they are dealt out, and most phrases in one automaton.
CHUNK = 1_000_000
AUTOMATON = 80_000
#: Characters that Unicode has besides surrogates.
CHARACTERS = 0x110000 - 0x800
#: Ranks rows without an id behind all others.
LAST = np.iinfo(np.int64).max


def phrase_hashes(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all phrases of ``length`` words in ascending order, and where each comes first."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n = len(words) - length + 1
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total ^ (total >> np.uint64(32)), return_index=True)


def _shard_ends(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of ascending ``hashes`` ends."""
    limits = np.array([((s + 1) << 64) // shards - 1 for s in range(shards)], np.uint64)
    return np.searchsorted(hashes, limits, "right")


def _dealt(batches: Iterable[pa.RecordBatch], length: int, shards: int) -> Iterator[pa.RecordBatch]:
    """A row for each shard and about ``CHUNK`` phrases.

    ``counts`` are the phrases of each document. A phrase that a smaller id in the chunk holds is settled
    and not sent, so each sends a very common one once; ``open`` has a bit for each phrase, 1 if sent.
    """
    held: list[tuple[int, int, np.ndarray]] = []
    waiting = 0

    def flush() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        ids, copies = (np.array([h[k] for h in held], np.int64) for k in (0, 1))
        sizes = np.array([len(h[2]) for h in held])
        hashes, of = np.concatenate([h[2] for h in held]), np.repeat(np.arange(len(held)), sizes)
        order = np.lexsort((ids[of], hashes))
        starts = group_starts(hashes[order])
        least = np.repeat(ids[of[order[starts]]], np.diff(np.append(starts, len(order))))
        is_open = np.empty(len(order), bool)
        is_open[order] = ids[of[order]] == least
        ends = np.stack([_shard_ends(h[2], shards) for h in held])
        begins = np.concatenate([np.zeros((len(held), 1), np.int64), ends[:, :-1]], axis=1)
        first = np.cumsum(sizes) - sizes
        for s in range(shards):
            counts = ends[:, s] - begins[:, s]
            some = np.flatnonzero(counts)
            if not len(some):
                continue
            at = np.concatenate([np.arange(first[d] + begins[d, s], first[d] + ends[d, s]) for d in some])
            row = {
                "chunk": int(ids[0] ^ copies[0]), "shard": s, "docs": ids[some], "copies": copies[some], "counts": counts[some].astype(np.int32),
                "open": np.packbits(is_open[at]).tobytes(), "hashes": hashes[at][is_open[at]].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], pa.schema(_PACKED))
        held.clear()

    for batch in batches:
        for doc, copy, text in zip(batch["doc"], batch["copy"], batch["text"]):
            hashes, _ = phrase_hashes(text.as_py().split(), length)
            if len(hashes):
                held.append((LAST if doc.as_py() is None else doc.as_py(), copy.as_py(), hashes))
                waiting += len(hashes)
            if waiting >= CHUNK:
                yield from flush()
                waiting = 0
    yield from flush()


_PACKED = [
    ("chunk", pa.int64()), ("shard", pa.int32()), ("docs", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
    ("open", pa.binary()), ("hashes", pa.binary()),
]


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row, a bit for each phrase of each document: whether a document with a smaller id holds it."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
    opened = [np.unpackbits(np.frombuffer(r["open"], np.uint8), count=sum(r["counts"])).astype(bool) for r in rows]
    ids = np.concatenate([np.repeat(np.array(r["docs"]), r["counts"])[o] for r, o in zip(rows, opened)])
    order = np.argsort(hashes, kind="stable")
    starts = group_starts(hashes[order])
    later = np.empty(len(order), bool)
    if len(order):
        later[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(order))))
    at = 0
    for r, is_open in zip(rows, opened):
        found = np.ones(len(is_open), bool)
        found[is_open] = later[at : at + is_open.sum()]
        at += int(is_open.sum())
        ends = np.cumsum(r["counts"])
        bits = [np.packbits(found[e - n : e]).tobytes() if found[e - n : e].any() else None for e, n in zip(ends, r["counts"])]
        answer = {"chunk": r["chunk"], "shard": r["shard"], "docs": r["docs"], "copies": r["copies"], "bits": bits}
        yield pa.RecordBatch.from_pylist([answer], pa.schema(_ANSWERED))


_ANSWERED = [("chunk", pa.int64()), ("shard", pa.int32()), ("docs", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("bits", pa.list_(pa.binary()))]


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document with confirmed phrases, from the answers of all shards to its chunk."""
    for table in whole_groups(batches, ["chunk"], rows=1):
        found: dict[tuple[int, int], dict[int, bytes]] = {}
        for row in table.to_pylist():
            for doc, copy, bits in zip(row["docs"], row["copies"], row["bits"]):
                if bits:
                    found.setdefault((doc, copy), {})[row["shard"]] = bits
        rows = [{"rank": d, "copy": c, "found": [{"shard": s, "bits": b} for s, b in f.items()]} for (d, c), f in found.items()]
        kind = pa.list_(pa.struct([("shard", pa.int32()), ("bits", pa.binary())]))
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("rank", pa.int64()), ("copy", pa.int64()), ("found", kind)]))


def covered_words(words: list[bytes], phrases: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in an occurrence of the phrases that start at ``phrases``."""
    edges = np.zeros(len(words) + 1, np.int64)
    most = min(AUTOMATON, (CHARACTERS - 1) // length)
    for at in range(0, len(phrases), most):
        starts = phrases[at : at + most]
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + length, -1)
        ids: dict[bytes, int] = {}
        for k in np.flatnonzero(np.cumsum(inside[:-1])):
            ids.setdefault(words[k], len(ids) + 1)
        # A character for each different word of these phrases, surrogates left out, and the first one for all other words.
        codes = np.array([ids.get(w, 0) for w in words], np.uint32)
        codes += 0x800 * (codes >= 0xD800).astype(np.uint32)
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start in starts:
            automaton.add_word(text[start : start + length])
        automaton.make_automaton()
        last = np.array([end for end, _ in automaton.iter(text)], np.int64)
        np.add.at(edges, last - length + 1, 1)
        np.add.at(edges, last + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(text: bytes, found: list[dict] | None, length: int, shards: int) -> tuple[int, int, bytes]:
    """Number of words, how many of them go, and the text that stays."""
    words = text.split()
    if not found:
        return len(words), 0, b" ".join(words)
    hashes, starts = phrase_hashes(words, length)
    ends, bits = _shard_ends(hashes, shards), np.zeros(len(hashes), bool)
    for part in found:
        begin, end = int(ends[part["shard"] - 1]) if part["shard"] else 0, int(ends[part["shard"]])
        bits[begin:end] = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=end - begin).astype(bool)
    gone = covered_words(words, starts[bits], length)
    return len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g)


def drop_repeated_phrases(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Each document without the words of phrases that a document with a smaller id holds.

    A phrase is ``length`` consecutive words, split at ASCII blanks. All phrases are judged on the input.
    Returns for each row ``doc``, ``n_words``, ``n_removed`` and ``text``, the words that stay joined by one
    space. Ids are integers; rows without one rank last. Null and short texts have no phrases. Rows with the
    same id take nothing from each other.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts(docs, id_col, text_col).withColumn("doc", F.col("doc").cast("long"))
    binary = rows.withColumn("text", F.col("text").cast("binary"))
    packed = binary.mapInArrow(lambda b: _dealt(b, length, shards), "chunk long, shard int, docs array<long>, copies array<long>, counts array<int>, open binary, hashes binary")
    found = packed.repartition(shards, "shard").mapInArrow(_confirmed, "chunk long, shard int, docs array<long>, copies array<long>, bits array<binary>")
    found = found.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_by_document, "rank long, copy long, found array<struct<shard: int, bits: binary>>")
    found = work_table(found, "repeated-phrases").dropDuplicates(["rank", "copy"])  # repeated rows give theirs twice

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                kept = [_cut(t.as_py(), f.as_py(), length, shards) for t, f in zip(part["text"], part["found"])]
                yield pa.RecordBatch.from_arrays([part["doc"], *(pa.array(c, k) for c, k in zip(zip(*kept), (pa.int64(), pa.int64(), pa.binary())))], ["doc", "n_words", "n_removed", "text"])

    joined = binary.withColumn("rank", F.coalesce("doc", F.lit(int(LAST)))).join(found, ["rank", "copy"], "left").select("doc", "text", "found")
    return joined.mapInArrow(cut, "doc long, n_words long, n_removed long, text binary").withColumn("text", F.col("text").cast("string"))
