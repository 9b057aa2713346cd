"""Corpus reports over a folder of Parquet tables, each a function of (spark, location)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.llm import byte_dedup, decontamination, line_dedup, mixing, phrase_dedup, pii, quality_model, quality_rules, simhash, toxicity
from caseaudit.llm.common import work_table
from caseaudit.llm.training import held_out, labelled_sample

#: Lines found in so many documents go, wherever they are.
LINE_DOCUMENTS = 10
#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, MAX_BITS = 3, 3


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def toxicity_model(spark: SparkSession, location: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Learned from labelled documents outside the held-out fifth."""
    labels = table(spark, location, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    return toxicity.train(*labelled_sample(docs, labels, "toxic", max_rows=6000))


def toxicity_query(spark: SparkSession, location: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the held-out fifth."""
    docs = table(spark, location, "documents")
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), toxicity_model(spark, location, docs))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_quality_query(spark: SparkSession, location: str) -> DataFrame:
    """How good each document's text is, by a model that never saw the held-out third."""
    docs = table(spark, location, "documents")
    labels = table(spark, location, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    model = quality_model.train(*labelled_sample(docs, labels, "quality", max_rows=6000))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix_query(spark: SparkSession, location: str) -> DataFrame:
    """The order in which a training run reads the documents once their sources are mixed."""
    docs = table(spark, location, "documents").select("doc_id", "source", mixing.word_count("text").alias("n_words"))
    mix = mixing.mix_sources(work_table(docs, "word-counts"), tokens_col="n_words")
    return mix.select("doc_id", "source", "mix_weight", "mix_pass", "mix_at")


def repeated_lines_query(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    cut = line_dedup.drop_repeated_lines(docs.withColumn("n_lines", n_lines), min_docs=LINE_DOCUMENTS, dropped_col="n_dropped")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates_query(spark: SparkSession, location: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, location, "documents"), shingle=SHINGLE, max_bits=MAX_BITS)
    return found.select(F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks_query(spark: SparkSession, location: str) -> DataFrame:
    """Documents that contain benchmark items, and how much of each."""
    found = decontamination.benchmark_matches(table(spark, location, "documents"), table(spark, location, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "cover", "changed_slots")


def personal_data_query(spark: SparkSession, location: str) -> DataFrame:
    """How much personal data of each kind each document holds, and where."""
    found = pii.personal_data(table(spark, location, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(pii.KINDS[: pii.BASE])]
    return found.select(F.col("doc").alias("doc_id"), *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_rules_query(spark: SparkSession, location: str) -> DataFrame:
    """Each document's text statistics and whether it is kept by what is usual for its language and source."""
    judged = quality_rules.judge_quality(table(spark, location, "documents"))
    return judged.select(F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_phrases_query(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without phrases that an earlier document holds."""
    cut = phrase_dedup.drop_repeated_phrases(table(spark, location, "documents"))
    return cut.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes_query(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without long passages that occur elsewhere too."""
    cut = byte_dedup.drop_repeated_bytes(table(spark, location, "documents"))
    return cut.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
