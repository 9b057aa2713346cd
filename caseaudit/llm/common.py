"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.session import new_work_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder that all executors share, and read back.

    It cuts the lineage: a lost executor costs no recomputation of what came before.
    """
    path = new_work_folder(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, purpose: str) -> str:
    """A column name that no column of ``df`` has."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``copy`` (the text's hash) and ``text`` of each row; a null text is empty.

    ``doc`` and ``copy`` together name a document, so rows that repeat an id with another text
    stay apart, and rows that repeat both are one document.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("copy"), text.alias("text"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group of equal ``keys``, however many rows a batch has.

    The batches must hold the rows of each group side by side.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        starts, at = group_starts(*(table[k].to_numpy() for k in keys)), 0
        while (later := starts[np.searchsorted(starts, at + rows) :]).size:
            yield table.slice(at, int(later[0]) - at)
            at = int(later[0])
        held = [table.slice(at)]
    if held:
        yield pa.concat_tables(held).combine_chunks()


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)
