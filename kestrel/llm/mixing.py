"""Sampling a corpus to target shares of source, language and topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents, written

DIMENSIONS = ("source", "lang", "topic")
# Topics by the first rule that a text meets; all others are prose.
TOPIC_RULES = {
    "contact": r"(?<![a-z0-9.])[a-z0-9.]++@[a-z0-9.-]+\.[a-z]{2,}",
    "legal": r"(?i)\b(?:licensed? under|all rights reserved)\b",
    "code": r"(?:[=;{}]\s*\n|\bdef \w+\(|\breturn\b.*;)",
}
FLATTEN = 0.9
# Share of the tokens to sample. Targets that are given may need less; the headroom lets them be fitted fast.
SAMPLE_SHARE, HEADROOM = 0.6, 0.9
TOLERANCE, MAX_ROUNDS = 1e-3, 30


def topic_of(text: Column, rules: dict[str, str] | None = None) -> Column:
    """The name of the first pattern found in a text, or ``prose``."""
    found = [F.when(text.rlike(pattern), name) for name, pattern in (rules or TOPIC_RULES).items()]
    return F.coalesce(*found, F.lit("prose"))


def token_count(text: Column) -> Column:
    """An estimate of a text's tokens: one for each space-separated piece."""
    return F.when(F.length(text) > 0, F.size(F.split(text, " "))).otherwise(0).cast("long")


def flattened_targets(cells: DataFrame, dimension: str, exponent: float = FLATTEN) -> DataFrame:
    """Target shares in proportion to a power of the present ones, which lifts rare values."""
    present = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("raised"))
    total = present.agg(F.sum("raised")).first()[0]
    return present.select(dimension, (F.col("raised") / F.lit(total)).alias("target"))


def _scaled(rows: DataFrame, group: str, wanted: Column) -> DataFrame:
    """Scale ``factor`` in each group so that ``tokens`` times the factor, or 1 if that is less, add up to ``wanted``.

    For any choice of rows kept whole, the scale that the others then need is
    at most the right one, which is therefore the largest. Where all tokens of
    a group are too few, its factors become 1 or more.
    """
    whole = Window.partitionBy(group)
    upto = whole.orderBy("factor").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept_whole = F.sum("tokens").over(whole) - F.sum("tokens").over(upto)
    needed = rows.withColumn("scale", (wanted - kept_whole) / F.sum(F.col("tokens") * F.col("factor")).over(upto))
    return needed.withColumn("factor", F.col("factor") * F.max("scale").over(whole)).drop("scale")


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float | None = None, tolerance: float = TOLERANCE,
         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Iterative proportional fitting of ``cells(<dimensions>, tokens)`` to marginal targets, with no cell used twice.

    Each round scales the cells' weights to the target shares of one
    dimension after the other (``targets``: dimension to a table of its value
    and ``target``), where a cell counts with at most all of its tokens. A
    value with fewer tokens than its share of ``budget`` is kept whole, and
    the others fill the budget in proportion to their targets. Without a
    budget, it is the largest at which no value runs short, up to
    ``SAMPLE_SHARE`` of the tokens.

    Rounds stop when the shares of every dimension are within ``tolerance``
    (relative) just before they are scaled, or after ``max_rounds`` where the
    targets contradict each other. Returns the cells with ``probability``.
    """
    for dimension, wanted in targets.items():
        cells = cells.join(wanted.where("target > 0").select(dimension, F.col("target").alias(f"{dimension}_target")), dimension)
    cells = written(cells, "mixture")
    values = {d: cells.groupBy(d).agg(F.sum("tokens").alias("tokens"), F.first(f"{d}_target").alias("target")) for d in targets}
    if budget is None:
        enough = [v.agg(F.min(F.col("tokens") / F.col("target")) * F.sum("target")).first()[0] or 0.0 for v in values.values()]
        budget = min(SAMPLE_SHARE * (cells.agg(F.sum("tokens")).first()[0] or 0), HEADROOM * min(enough))
    fitted = cells.withColumn("factor", F.lit(1.0))
    for dimension, value in values.items():
        shares = _scaled(value.withColumn("factor", F.col("target") / F.col("tokens")).withColumn("all", F.lit(0)), "all", F.lit(float(budget)))
        fitted = fitted.join(shares.select(dimension, (F.col("tokens") * F.least("factor", F.lit(1.0))).alias(f"{dimension}_tokens")), dimension)
    fitted = written(fitted, "mixture")
    for _ in range(max_rounds):
        fitted = fitted.withColumn("error", F.lit(0.0))
        for dimension in targets:
            wanted = F.col(f"{dimension}_tokens")
            used = F.sum(F.col("tokens") * F.least("factor", F.lit(1.0))).over(Window.partitionBy(dimension))
            fitted = _scaled(fitted.withColumn("error", F.greatest("error", F.abs(used / wanted - 1))), dimension, wanted)
        fitted = written(fitted, "mixture")
        if (fitted.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            break
    return fitted.select(*targets, "tokens", F.least("factor", F.lit(1.0)).alias("probability"))


def _weighed(docs: DataFrame, seed: int) -> DataFrame:
    """Cell, tokens and random draw of each row, in columns of their own beside the row's."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    draw = F.pmod(F.xxhash64("doc_id", text, F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return docs.select(F.struct("*").alias("row"), known("source").alias("source"), known("lang").alias("lang"),
                       topic_of(text).alias("topic"), token_count(text).alias("tokens"), draw.alias("draw"))


def cell_probabilities(weighed: DataFrame, targets: dict[str, DataFrame] | None = None, budget: int | None = None) -> DataFrame:
    """Inclusion probability of each combination of source, language and topic.

    ``targets`` gives the token shares wanted for each of them and ``budget``
    the tokens of the sample (see ``rake``). By default the present shares are
    flattened and ``SAMPLE_SHARE`` of the tokens is sampled. No probability is
    above 1, so the expected sample needs no document twice, and a rare
    combination is kept whole without making the others smaller.
    """
    # A cell of texts without tokens keeps a small weight, so that its factor is defined.
    cells = written(weighed.groupBy(*DIMENSIONS).agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("tokens")), "cells")
    if targets is None:
        targets = {d: written(flattened_targets(cells, d), f"{d}-target") for d in DIMENSIONS}
        budget = budget or SAMPLE_SHARE * (cells.agg(F.sum("tokens")).first()[0] or 0)
    return rake(cells, targets, budget).select(*DIMENSIONS, "probability")


def calibrate_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 42, budget: int | None = None) -> DataFrame:
    """Inclusion probability and sample decision for every row of ``docs(doc_id, text, lang, source)``.

    A hash of doc_id and text decides, so a rerun takes the same sample and
    repeated rows share their fate. Returns ``doc_id, source, lang, topic,
    tokens, probability, sampled``, a row for each input row. A null source
    or language is the value ``unknown``. A value that a given target leaves
    out gets the probability 0. Null and empty texts have no tokens and get
    their cell's probability.
    """
    weighed = written(_weighed(docs, seed).withColumn("row", F.col("row.doc_id")), "weighed")
    joined = weighed.join(cell_probabilities(weighed, targets, budget), list(DIMENSIONS), "left")
    probability = F.coalesce("probability", F.lit(0.0))
    return joined.select(F.col("row").alias("doc_id"), *DIMENSIONS, "tokens", probability.alias("probability"),
                         (F.col("draw") < probability).alias("sampled"))


def sample_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 42, budget: int | None = None) -> DataFrame:
    """The rows of ``docs`` that ``calibrate_mixture`` samples, unchanged."""
    weighed = _weighed(docs, seed)
    cells = cell_probabilities(weighed, targets, budget)
    return weighed.join(cells, list(DIMENSIONS)).where("draw < probability").select("row.*")


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision for every document."""
    return calibrate_mixture(read_documents(spark, data_dir, "doc_id", "text", "lang", "source"))
