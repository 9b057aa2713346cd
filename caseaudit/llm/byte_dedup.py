"""Removal of long byte strings that occur more than once in a corpus.

A string's smallest hash of 128 bytes in a row is its key, so equal strings share one wherever they
stand. Neighbouring strings with one key form a run. Runs whose key recurs are gathered by key, equal ones
once with their number, and where they differ searched by a Burrows-Wheeler transform. Where very many differ
under one key, each of their strings is counted by its hash instead, so that no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import group_starts, texts, whole_groups, work_table

#: Bytes of a key's source, or the whole string where it is shorter.
GRAM = 128
#: Starts of strings that are searched for runs at once; each takes about 100 bytes of memory meanwhile.
PIECE = 1 << 17
PLACE_BITS = np.uint64(21)
#: Different runs of one key that are searched together; strings of more are counted by hash.
TOGETHER = 1_000
_ODD, _ODD_2 = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _window_sums(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, odd: int) -> np.ndarray:
    """A hash of the bytes from each of ``starts`` to its end."""
    powers, back = (np.cumprod(np.full(len(codes), p, np.uint64)) for p in (odd, pow(odd, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    return ((sums[ends] - sums[starts]) * back[starts]).view(np.int64)


def runs(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(first start, last start + 1, key, hash of the run's bytes, whether it can repeat itself) of all strings of ``length`` bytes.

    Strings whose key has one place differ. A run goes on where its key has a next place, as in a text of one character,
    but not for longer than a key stays in sight, so it has at most about two strings' bytes.
    """
    gram = 1 << (min(GRAM, length).bit_length() - 1)
    for at in range(0, len(text) - length + 1, PIECE):
        codes = _CODES[np.frombuffer(text[at : at + PIECE + length - 1], np.uint8)]
        hashes, size, power = codes, 1, _ODD
        while size < gram:
            hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
            size, power = 2 * size, power * power % (1 << 64)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # With its place as the lower bits the leftmost of equal hashes wins.
        placed = (hashes >> PLACE_BITS << PLACE_BITS) + np.arange(len(hashes), dtype=np.uint64)
        sight = length - gram + 1
        placed = _least(placed, sight)
        keys, places = (placed >> PLACE_BITS).astype(np.int64), group_starts(placed)
        starts = group_starts(keys)
        ends = np.append(starts[1:], len(keys))
        if (ends - starts).max() > sight:
            pieces = -(-(ends - starts) // sight)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(starts, pieces) + within * sight
            ends = np.append(starts[1:], len(keys))
        again = np.searchsorted(places, ends) - np.searchsorted(places, starts, "right") > 0
        contents = _window_sums(codes, starts, ends + length - 1, _ODD)
        yield from zip((starts + at).tolist(), (ends + at).tolist(), keys[starts].tolist(), contents.tolist(), again.astype(np.int64).tolist())


def _sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes of ``symbols`` (under 512, the last the only 0) by their first ``depth`` or more.

    The length by which they are ranked is tripled, or doubled where three ranks don't fit in a number.
    """
    keys, size = np.zeros(len(symbols), np.int64), 7
    for k in range(size):
        keys[: len(keys) - k] += symbols[k:].astype(np.int64) << 9 * (size - 1 - k)
    rank, base = np.empty(len(symbols), np.int64), len(symbols) + 1
    times = 3 if base < 1 << 21 else 2
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.append(False, ordered[1:] != ordered[:-1])
        if size >= depth or new.sum() == len(new) - 1:
            return order
        rank[order] = np.cumsum(new)
        keys = rank.copy()
        for k in range(1, times):
            keys *= base
            keys[: -k * size] += rank[k * size :] + 1
        size *= times


def repeated_starts(parts: list[bytes], numbers: np.ndarray, length: int) -> list[np.ndarray]:
    """For each part, where a string of ``length`` bytes starts that the parts, ``numbers`` times each, hold twice.

    Starting from the empty string, intervals of the suffix array are extended backwards by one
    character, breadth first. The first time that an interval ends at a boundary gives the common prefix
    of the suffixes beside it, so these come in increasing order, and the search stops at ``length``.
    Boundaries not reached by then lie between suffixes that share a whole string.
    """
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.int64) + 2
    symbols[ends - 1] = 1  # between parts
    symbols[-1] = 0
    order = _sorted_suffixes(symbols, length + 1)
    n = len(order)
    before = symbols[order - 1]  # the transform
    by_symbol = np.argsort(before.astype(np.int16), kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    last_same, next_same = np.full(n, -1), np.full(n, n)
    last_same[by_symbol[1:][same]] = by_symbol[:-1][same]
    next_same[by_symbol[:-1][same]] = by_symbol[1:][same]

    reached = np.zeros(n + 1, bool)
    reached[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        widths = high - low
        inside = np.repeat(low - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        lows = np.sort(step[inside[last_same[inside] < np.repeat(low, widths)]])
        highs = np.sort(step[inside[next_same[inside] >= np.repeat(high, widths)]]) + 1
        new = ~reached[highs]
        low, high = lows[new], highs[new]
        reached[high] = True
        if not len(low):
            break
    group = np.cumsum(reached[:n])
    part = np.repeat(np.arange(len(parts)), sizes)
    whole = ends[part] - 1 - np.arange(n) >= length  # starts with so many bytes left in their part
    held = np.bincount(group, (numbers[part] * whole)[order])
    repeated = np.empty(n, bool)
    repeated[order] = held[group] > 1
    return np.split(repeated & whole, ends[:-1])


def _searched(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For each run, a bit for each of its starts."""
    for table in whole_groups(batches, ["key"], rows=500):
        parts = [p.as_py() for p in table["bytes"]]
        found = repeated_starts(parts, table["number"].to_numpy(), length)
        bits = pa.array([np.packbits(f[: len(p) - length + 1]).tobytes() for f, p in zip(found, parts)], pa.binary())
        yield from pa.table({"key": table["key"], "content": table["content"], "bits": bits}).to_batches()


def _strings(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each string of each run, with two hashes of it."""
    for batch in batches:
        for key, content, number, text in zip(*(batch[c] for c in ("key", "content", "number", "bytes"))):
            codes = _CODES[np.frombuffer(text.as_buffer(), np.uint8)]
            at = np.arange(len(codes) - length + 1)
            same = [pa.array(np.full(len(at), x.as_py(), np.int64)) for x in (key, content, number)]
            hashes = [pa.array(_window_sums(codes, at, at + length, odd)) for odd in (_ODD, _ODD_2)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(at), *hashes], ["key", "content", "number", "at", "h1", "h2"])


def _as_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, a bit for each of its starts, 1 for those in ``at``."""
    for batch in batches:
        bits = []
        for size, at in zip(batch["size"].to_numpy(), batch["at"]):
            marks = np.zeros(size, bool)
            marks[at.values.to_numpy()] = True
            bits.append(np.packbits(marks).tobytes())
        yield pa.RecordBatch.from_arrays([batch["key"], batch["content"], pa.array(bits, pa.binary())], ["key", "content", "bits"])


def _cut(text: bytes, found: list[dict] | None, length: int) -> tuple[int, int, int, bytes]:
    """Number of bytes, of bytes removed and of spans removed, and what stays."""
    if not found:
        return len(text), 0, 0, text
    gone, edges = np.zeros(len(text), bool), np.zeros(len(text) + 1, np.int32)
    for run in found:
        low, high = run["low"], run["high"]
        bits = run["bits"] and np.unpackbits(np.frombuffer(run["bits"], np.uint8), count=high - low)
        if bits is None or bits.all():
            gone[low : high + length - 1] = True
        else:
            edges[low:high] += bits
            edges[low + length : high + length] -= bits
    gone |= np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), int(gone.sum()), int(np.sum(gone[1:] & ~gone[:-1]) + gone[0]), kept


def drop_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Each document without the bytes of strings that start anywhere else too.

    Strings are ``length`` bytes of a text's UTF-8 form, and never cross documents. All are judged on the
    input, so no copy of a string stays. Returns for each row ``doc``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept``, the bytes that stay, which can begin or end inside a character. Null and
    short texts lose nothing; repeated rows, equal in id and text, count as one document.
    """
    rows = texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    kind = rows.schema["doc"].dataType.simpleString()
    names = ["doc", "copy", "low", "high", "key", "content", "again"]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [(k, *r) for k, t in enumerate(part["text"]) for r in runs(t.as_py(), length)]
                if found:
                    row, *columns = (pa.array(c, pa.int64()) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays([part["doc"].take(row), part["copy"].take(row), *columns], names)

    all_runs = work_table(rows.mapInArrow(find, f"doc {kind}, copy long, low long, high long, key long, content long, again long"), "byte-runs").distinct()
    different = all_runs.groupBy("key", "content").agg(
        F.count(F.lit(1)).alias("number"), F.min(F.struct("doc", "copy", "low", "high")).alias("first"), F.max("again").alias("again"))
    counts = different.groupBy("key").agg(F.sum("number").alias("all"), F.count(F.lit(1)).alias("contents"), F.max("again").alias("any_again"))
    counts = counts.where("all > 1 or any_again = 1").drop("any_again")
    chosen = work_table(different.join(counts, "key"), "recurring-runs")
    # A key with one content that occurs more than once needs no search: all its strings are repeated.
    same = chosen.where("contents = 1 and all > 1").select("key", "content", F.lit(None).cast("binary").alias("bits"))
    chosen = chosen.where("contents > 1 or all = 1")

    wanted = chosen.groupBy("first.doc", "first.copy").agg(F.collect_list(F.struct("key", "content", "number", "contents", "first.low", "first.high")).alias("runs"))
    wanted = wanted.toDF("of_doc", "of_copy", "runs")
    here = F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("copy") == F.col("of_copy"))
    cut_out = F.expr(f"transform(runs, r -> struct(r.key, r.content, r.number, r.contents, substring(text, cast(r.low + 1 as int), cast(r.high - r.low + {length - 1} as int)) as bytes))")
    parts = rows.join(wanted, here).select(F.explode_outer(cut_out).alias("run")).select("run.*")
    if chosen.where(F.col("contents") > TOGETHER).isEmpty():
        few, many = parts, None
    else:
        parts = work_table(parts, "run-bytes")
        few, many = parts.where(F.col("contents") <= TOGETHER), parts.where(F.col("contents") > TOGETHER)
    found = few.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _searched(b, length), "key long, content long, bits binary")
    if many:
        many = many.dropDuplicates(["key", "content"])
        strings = work_table(many.mapInArrow(lambda b: _strings(b, length), "key long, content long, number long, at long, h1 long, h2 long"), "run-strings")
        repeated = strings.groupBy("h1", "h2").agg(F.sum("number").alias("all")).where("all > 1")
        marked = strings.join(repeated, ["h1", "h2"], "left_semi").groupBy("key", "content").agg(F.collect_list("at").alias("at"))
        marked = many.select("key", "content", (F.octet_length("bytes") - (length - 1)).cast("long").alias("size")).join(marked, ["key", "content"])
        found = found.unionByName(marked.mapInArrow(_as_bits, "key long, content long, bits binary"))
    found = work_table(found, "repeated-bytes").dropDuplicates(["key", "content"]).unionByName(same)  # repeated rows give a run twice

    places = all_runs.join(found, ["key", "content"]).groupBy("doc", "copy").agg(F.collect_list(F.struct("low", "high", "bits")).alias("found"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                kept = [_cut(t.as_py(), f.as_py(), length) for t, f in zip(part["text"], part["found"])]
                yield pa.RecordBatch.from_arrays([part["doc"], *(pa.array(c, k) for c, k in zip(zip(*kept), kinds))], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(places.toDF("of_doc", "of_copy", "found"), here, "left").select("doc", "text", "found")
    return joined.mapInArrow(cut, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
