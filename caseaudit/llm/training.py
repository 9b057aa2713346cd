"""Bounded samples of labelled documents for the models, and what their features share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blanks, control characters and ASCII punctuation as spaces, A-Z in lower case, for ``bytes.translate``.
WORD_BYTES = bytes(
    32 if b < 32 or chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
#: Keeps the first 0 to 8 bytes of a little-endian word.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Frequent words by language, to tell a text's language from the text alone.
COMMON_WORDS = {
    "en": "the of and to in is that for it with was are this".split(),
    "fr": "le la les des et est une dans que pour du sur qui".split(),
    "de": "der die das und ist nicht mit ein eine den auf sich".split(),
    "es": "el los las que una con para por del se es al".split(),
}


def word_hashes(text: bytes, stems: tuple[int, ...] = ()) -> np.ndarray:
    """32-bit hashes of each lower-cased word and of its first so many bytes (8 at most), a row for each word.

    Words are split at blanks and ASCII punctuation. A word is told by its length and first 16 bytes.
    """
    padded = b" " + text.translate(WORD_BYTES) + b" " * 17
    blank = np.frombuffer(padded, np.uint8) == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    head, rest = eight[starts], eight[starts + 8] & FIRST_BYTES[np.clip(lengths - 8, 0, 8)]
    found = np.empty((len(starts), 1 + len(stems)), np.uint32)
    whole = (head & FIRST_BYTES[np.minimum(lengths, 8)]) * np.uint64(0x9E3779B97F4A7C15) + rest + lengths.astype(np.uint64)
    found[:, 0] = _mixed(whole)
    for k, n in enumerate(stems):
        found[:, k + 1] = _mixed((head & FIRST_BYTES[np.minimum(lengths, n)]) + np.uint64(n << 56))
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)).astype(np.uint32)


def held_out(id_col: Column, parts: int, part: int) -> Column:
    """Whether a document's id puts it into the part that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, *, id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = 4000, max_bytes: int = 50_000,
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``max_rows`` documents, half of each label where there are enough.

    The choice follows a hash of the id, so it is the same each time. Texts over ``max_bytes`` are not
    learned from, which bounds the driver's memory. Rows without an id, label or text are left out.
    """
    keys = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    chosen = None
    for label in (0, 1):
        part = keys.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") <= max_bytes)
    found = sorted((r["id"], r["label"], bytes(r["text"])) for r in rows.join(F.broadcast(chosen), "id").collect())
    order = np.random.default_rng(0).permutation(len(found))
    return [found[k][2] for k in order], np.array([found[k][1] for k in order], float)
