"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import work_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    ``links`` has two long columns. Each round points every node's larger neighbours, then its
    smaller ones, at the smallest node around it, until only stars are left. The number of rounds
    grows with the logarithm of the largest component. Sums are pre-aggregated and rows joined, so
    a node with very many links is spread over tasks. Null nodes, and links of a node to itself,
    are left out.
    """
    a, b = links.columns
    stars = work_table(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(f"`{a}` != `{b}`").distinct(), "links")
    before = None
    while True:
        print_of = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if print_of == before or not print_of[0]:
            return stars
        before = print_of
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("near")).select("node", F.least("node", "near").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        stars = work_table(small.where("node != root").distinct(), "links")
