"""The corpus pipeline: from raw documents to a training sequence.

Each stage takes (spark, docs, location) and returns a DataFrame, which is written and read again as
the next stage's ``docs``. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.llm import decontamination, line_dedup, mixing, simhash, toxicity
from caseaudit.llm.common import work_table
from caseaudit.llm.queries import LINE_DOCUMENTS, MAX_BITS, SHINGLE, table, toxicity_model


def without_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, location, docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops the lines that many documents share, but for their first place; ``n_chars`` follows the text.

    So one copy of a text with many copies is left for the next stage to keep.
    """
    cut = line_dedup.drop_repeated_lines(docs, min_docs=LINE_DOCUMENTS, keep_first=True)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=SHINGLE, max_bits=MAX_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, location, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents as often, and where, a training run reads them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
