"""Mixing of a corpus's sources to target weights.

Source shares are raised to an exponent between 0 (all sources alike) and 1 (as they come). The
exponent is bisected to meet a target entropy or a limit on repetition, and the weights are then
realised as a budgeted sequence of permuted passes over each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import BLANKS, work_table

#: Each pass over the sources cuts the exponent's bracket into so many pieces.
PIECES = 64
#: Columns that a mix adds.
ADDED = ["mix_weight", "mix_pass", "mix_at"]
#: Slices of a pass by the lowest bits of a document's place; running sums never span more than one.
SLICES = 4096


def word_count(text_col: str) -> Column:
    """The number of words of a text, split at ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_tokens(docs: DataFrame, names: list[str], source_col: str, text_col: str, tokens_col: str | None) -> DataFrame:
    """The documents with tokens: ``mix_source``, ``mix_tokens`` and the columns ``names`` as ``doc_0``, ``doc_1`` and so on.

    Under these names no column of the documents can clash with those of the mix.
    """
    # A text has words if anything is left without its outer blanks, so only texts that stay are counted, and once.
    some = F.btrim(F.col(text_col), F.lit(BLANKS)) != "" if tokens_col is None else F.col(tokens_col) > 0
    tokens = word_count(text_col) if tokens_col is None else F.col(tokens_col).cast("long")
    own = [F.col(f"`{c}`").alias(f"doc_{k}") for k, c in enumerate(names)]
    return docs.where(some).select(F.col(source_col).cast("string").alias("mix_source"), tokens.alias("mix_tokens"), *own)


def mixing_exponent(sources: DataFrame, budget: float, target_entropy: float, max_repeats: float) -> float:
    """The exponent for sources with ``tokens`` each.

    It is the largest at which the weights' entropy reaches ``target_entropy`` (a fraction of that
    of equal weights), or the smallest that repeats no source more than ``max_repeats`` times,
    whichever is larger. Where neither can be met it is 1.
    """
    total, n, least = sources.agg(F.sum("tokens"), F.count(F.lit(1)), F.min("tokens")).first()
    if not total or n < 2:
        return 1.0
    share = F.col("tokens") / F.lit(total)

    def holds(exponents: list[float]) -> list[tuple[bool, bool]]:
        tried = sources.select(share.alias("share"), F.posexplode(F.array(*map(F.lit, exponents))).alias("k", "a"))
        power = F.pow("share", "a")
        sums = tried.groupBy("k").agg(F.sum(power), F.sum(power * F.log("share"))).sort("k").collect()
        out = []
        for a, (_, z, s) in zip(exponents, sums):
            entropy = math.log(z) - a * s / z
            repeats = (least / total) ** a / z * budget / least  # the smallest source repeats most
            out.append((entropy >= target_entropy * math.log(n) - 1e-12, repeats <= max_repeats + 1e-12))
        return out

    def edge(which: int, rising: bool) -> float:
        low, high = 0.0, 1.0
        while high - low > 1e-7:
            grid = [low + (high - low) * k / PIECES for k in range(PIECES + 1)]
            met = [x[which] for x in holds(grid)]
            if rising:  # met from some exponent on
                k = met.index(True) if True in met else PIECES
                low, high = grid[max(0, k - 1)], grid[k]
                if k == 0 or True not in met:
                    return high
            else:  # met up to some exponent
                k = PIECES - met[::-1].index(True) if True in met else 0
                low, high = grid[k], grid[min(PIECES, k + 1)]
                if k == PIECES or True not in met:
                    return low
        return high if rising else low

    return max(edge(0, False), edge(1, True))


def mix_sources(
    docs: DataFrame, *, source_col: str = "source", text_col: str = "text", tokens_col: str | None = None,
    budget_tokens: int | None = None, target_entropy: float = 0.95, max_repeats: float = 4.0, seed: int = 1,
) -> DataFrame:
    """A training sequence of about ``budget_tokens`` words (by default as many as ``docs`` has).

    ``tokens_col`` names a column that holds each document's number of tokens; these then count instead of
    words, and ``text_col`` isn't read for them.

    Returns the columns of ``docs`` for each time that a document is used, with ``mix_weight`` (the
    source's weight), ``mix_pass`` (0 for the first use) and ``mix_at`` (0 to 1, the place in the
    sequence). Each pass over a source is a new permutation, and every stretch of the sequence holds
    the sources by their weights. A source stops where its budget is spent, so its words exceed it
    by less than one document. Sources are strings; a null source is one of its own. Documents
    without words cost nothing and belong to no source's budget: they are left out. Repeated rows
    are separate documents. Columns of ``docs`` named like an added one are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ADDED]
    rows = source_tokens(docs, names, source_col, text_col, tokens_col)
    sources = work_table(rows.groupBy("mix_source").agg(F.sum("mix_tokens").alias("tokens")), "source-tokens")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget_tokens is None else budget_tokens
    exponent = mixing_exponent(sources, budget, target_entropy, max_repeats)
    power = F.pow(F.col("tokens") / F.lit(max(total, 1)), F.lit(exponent))
    scale = sources.agg(F.sum(power)).first()[0] or 1.0
    weights = sources.select(F.col("mix_source").alias("from_source"), "tokens", (power / F.lit(scale)).alias("mix_weight"))
    weights = weights.withColumn("passes", F.col("mix_weight") * F.lit(float(budget)) / F.col("tokens"))

    used = rows.join(weights, F.col("mix_source").eqNullSafe(F.col("from_source"))).drop("from_source")
    used = used.withColumn("mix_pass", F.explode(F.expr("sequence(0, greatest(0, cast(ceil(passes) as int) - 1))")))
    used = used.withColumn("mix_key", F.xxhash64(F.lit(seed), "mix_pass", *_hashable(rows)))
    used = used.withColumn("mix_slice", F.expr(f"cast(pmod(mix_key, {SLICES}) as int)"))
    return _within_budget(used).select(*(F.col(f"doc_{k}").alias(c) for k, c in enumerate(names)), *ADDED)


def _hashable(rows: DataFrame) -> list[str]:
    """The documents' columns that tell them apart; maps can't be hashed."""
    return [name for name, kind in rows.dtypes if name.startswith("doc_") and "map<" not in kind and "variant" not in kind]


def _within_budget(used: DataFrame) -> DataFrame:
    """Adds ``mix_at`` and keeps each source's passes up to its budget."""
    keys = ["mix_source", "mix_pass", "mix_slice"]
    slices = used.groupBy(*keys).agg(F.sum("mix_tokens").alias("here"))
    before = F.sum("here").over(_window(["mix_source", "mix_pass"], ["mix_slice"]))
    slices = slices.select(*(F.col(k).alias(f"of_{k}") for k in keys), (before - F.col("here")).alias("before"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    placed = used.join(slices, same[0] & same[1] & same[2])
    inside = F.sum("mix_tokens").over(_window(keys, ["mix_key"])) - F.col("mix_tokens")
    place = F.col("mix_pass") + (F.col("before") + inside) / F.col("tokens")
    return placed.withColumn("mix_at", place / F.col("passes")).where("mix_at < 1")


def _window(keys: list[str], order: list[str]):
    from pyspark.sql import Window

    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
