"""The audit draw on streams: candidates are kept as they arrive, and a month's cases are fixed when it closes.

The order of the draw comes from a hash of each candidate, so its first rows can be kept without knowing the
others. For an employee's month, Spark's state holds as many candidates of every claim type and pool as a draw
can use. Once all streams have passed the month's closing day, these are given out and the state is
dropped. The cases are then drawn from them as from the whole tables. What arrives later is for the late
candidates report; it changes no case.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseaudit.functions.columns import month_end
from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import (
    G, medical_candidates, medical_lineage_rows, on_roster, payment_candidates, refusal_candidates, roster, roster_months,
)
from caseaudit.sources.tables import Sources
from caseaudit.streaming.jobs import compact_state

ARRIVED = "arrived_at"
#: Within an employee's month, the groups whose first candidates are kept: a claim type in a stage's pool, or in all fallback pools together.
STRATUM = ["part", "claim_type"]
#: The order of the draw, and the candidate itself.
KEPT = [*STRATUM, "order_key", "cand_id", "row"]


class StreamedDraw(AuditDraw):
    """A draw from the candidates that the closed months kept."""

    def __init__(self, sources: Sources, policy: AuditPolicy, closed: DataFrame | None = None):
        self.sources, self.policy, self.buckets = sources, policy, 1
        self.roster = roster(sources.staff)
        self.grid = roster_months(self.roster, policy.months)
        self._quotas = None
        if closed is not None:
            self.grid = self.grid.join(closed.select("audit_month").distinct(), "audit_month", "left_semi")
            self._trimmed = closed.filter("part != '*'").drop("part")
            self._fallback = closed.filter("part = '*'").drop("part")

    def fallback_strata(self, short: DataFrame) -> DataFrame:
        return self._fallback.join(short.select(*G), G, "left_semi")

    def arriving(self, payments: DataFrame, dashboard: DataFrame, opinions: DataFrame, delay: str = "7 days") -> DataFrame:
        """The candidates of three streams, with the time at which each row arrived.

        Opinions have no such time and count from their date. They are linked to the tables as these stand. Time moves on
        with the slowest stream, by its rows that can be candidates in any month; ``delay`` is how far rows of one
        stream can be out of order.
        """
        src, p = self.sources, replace(self.policy, period_start=_dt.date(1900, 1, 1), period_end=_dt.date(9999, 12, 31))
        arrived = lambda df, at: df.withColumn(ARRIVED, F.col(at).cast("timestamp")).withWatermark(ARRIVED, delay)
        lineage = medical_lineage_rows(arrived(opinions, "medical_opinion_date"), src.components, src.contracts, src.claims, src.dashboard, p, (ARRIVED,))
        found = reduce(DataFrame.unionByName, [
            payment_candidates(arrived(payments, "loaded_at"), p, (ARRIVED,)),
            refusal_candidates(arrived(dashboard, "refreshed_at"), p, (ARRIVED,)),
            medical_candidates(lineage, p, (ARRIVED,)),
        ])
        return self._keyed(on_roster(found, self.roster, keep_role=True))

    def closed_months(self, candidates: DataFrame, days: int = 10) -> DataFrame:
        """The first candidates of each stratum, given out ``days`` after the end of their month."""
        wanted = self._role_filter(lambda r: {*self.policy.stage_categories(r), *self.policy.fallback_categories[r]})
        fallback = self._role_filter(lambda r: self.policy.fallback_categories[r])
        own = F.struct(F.col("category").alias("part"), F.col("stage_key").alias("order_key"))
        shared = F.when(fallback, F.struct(F.lit("*").alias("part"), F.col("top_up_key").alias("order_key")))
        kept_as = candidates.drop(ARRIVED)
        rows = candidates.filter(wanted).select(
            *G, F.explode(F.array_compact(F.array(own, shared))).alias("of"), F.to_json(F.struct("claim_type")).alias("claim_type"), "cand_id",
            F.to_json(F.struct(*kept_as.columns)).alias("row"), ARRIVED,
        ).select(*G, "of.part", "claim_type", "of.order_key", "cand_id", "row", ARRIVED)
        most = 2 * self.policy.target

        def keep(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            closing = _dt.datetime.combine(month_end(int(key[0])), _dt.time(), _dt.timezone.utc) + _dt.timedelta(days=days)
            closes_ms = int(closing.timestamp() * 1000)
            held = pd.DataFrame(dict(zip(KEPT, state.get))) if state.exists else None
            if state.hasTimedOut or state.getCurrentWatermarkMs() >= closes_ms:
                if held is not None:
                    state.remove()
                    yield held.assign(stratum_rank=held.groupby(STRATUM).cumcount() + 1)[["part", "stratum_rank", "row"]]
                return
            for batch in batches:
                found = batch[KEPT] if held is None else pd.concat([held, batch[KEPT]])
                held = found.sort_values(KEPT[2:]).groupby(STRATUM).head(most)
            state.update(tuple(held[c].tolist() for c in KEPT))
            state.setTimeoutTimestamp(closes_ms)

        closed = rows.groupBy(*G).applyInPandasWithState(
            keep, "part string, stratum_rank int, row string",
            "parts array<string>, claim_types array<string>, order_keys array<long>, cand_ids array<long>, rows array<string>",
            "append", GroupStateTimeout.EventTimeTimeout,
        )
        return closed.select("part", "stratum_rank", F.from_json("row", kept_as.schema).alias("row")).select("row.*", "part", "stratum_rank")


def start(closed: DataFrame, sink: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Write the candidates of closed months to ``sink``, each once, also after a restart."""
    writer = closed.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    with compact_state(closed.sparkSession):
        return (writer.trigger(availableNow=True) if until_done else writer).start(sink)
