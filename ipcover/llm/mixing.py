"""Mixing of documents to target weights by iterative proportional fitting.

The word counts of all documents are summed per cell, a combination of source,
language and topic.  Raking scales the cells until their sums per source, per
language and per topic match the targets, never beyond what a cell holds.  The
share of a cell that is left is the probability to sample its documents with.
Where the cells of a value hold too little for its target, the plan tells how
much of it is reached; keeping a smaller share of all words reaches more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcover.config import reliable_checkpoint
from ipcover.llm.rows import packed, unpacked

# Exponent that flattens each marginal: 1 keeps its shares, 0 makes them equal.
FLATTENING = {"source": 0.5, "lang": 0.7, "topic": 0.7}

# Share of all words to keep.
KEEP = 0.6

# Passes over the marginals end when the last one moved no probability by more
# than this, which is looked at after every few passes.
SETTLED = 1e-2
PASSES_BETWEEN_LOOKS = 8
MOST_PASSES = 200

# Cells up to this number are broadcast; beyond it the join is shuffled.
BROADCAST_CELLS = 50_000

SAMPLING_STEPS = 1 << 40


def document_topic(text: Column) -> Column:
    """Coarse topic of a text by its form: table, licence, contact or prose; null for null."""
    return (
        F.when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("License")) | F.contains(text, F.lit("licensed")), "licence")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(text.isNotNull(), "prose")
    )


def word_count(text: Column) -> Column:
    """Words between white space, at least 1, so that every document has a weight."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def rake(
    cells: DataFrame,
    marginals: Mapping[str, float | Mapping[str, float]],
    keep: float = KEEP,
    settled: float = SETTLED,
) -> DataFrame:
    """Add ``probability`` and ``reached`` to ``cells``: one row per combination and its ``words``.

    ``reached`` holds, for the cell's value of each marginal, the part of its
    target that is reached: about 1, or less where its cells hold too little.
    A value whose target is nothing counts as reached.

    A marginal is an exponent for its present shares or a weight per value
    (values not named get none).  Null is a value like any other.
    """
    total = (cells.agg(F.sum("words")).first()[0] or 0) * keep
    fitted = cells
    for name, rule in marginals.items():
        if isinstance(rule, Mapping):
            weight = F.coalesce(
                *(F.when(F.col(name) == value, float(w)) for value, w in rule.items()), F.lit(0.0)
            )
            sums = cells.select(name).distinct().select(F.sum(weight))
        else:
            weight = F.pow(F.sum("words").over(Window.partitionBy(name)), F.lit(float(rule)))
            sums = cells.groupBy(name).agg(F.sum("words").alias("_w")).select(F.sum(F.pow("_w", F.lit(float(rule)))))
        fitted = fitted.withColumn(f"_goal_{name}", weight * total / (sums.first()[0] or 1.0))
    fitted = fitted.withColumn("_fitted", F.col("words") * keep)
    for _ in range(0, MOST_PASSES, PASSES_BETWEEN_LOOKS):
        for _ in range(PASSES_BETWEEN_LOOKS):
            fitted = fitted.withColumn("_before", F.col("_fitted"))
            for name in marginals:
                now = F.sum("_fitted").over(Window.partitionBy(name))
                scaled = F.when(now > 0, F.col("_fitted") * F.col(f"_goal_{name}") / now).otherwise(0.0)
                fitted = fitted.withColumn("_fitted", F.least(scaled, F.col("words").cast("double")))
        fitted = reliable_checkpoint(fitted)
        moved = fitted.agg(F.max(F.abs(F.col("_fitted") - F.col("_before")) / F.col("words"))).first()[0]
        if (moved or 0.0) <= settled:
            break
    reached = [
        F.when(F.col(f"_goal_{name}") > 0, F.sum("_fitted").over(Window.partitionBy(name)) / F.col(f"_goal_{name}"))
        .otherwise(1.0)
        .alias(name)
        for name in marginals
    ]
    return fitted.select(
        *cells.columns, (F.col("_fitted") / F.col("words")).alias("probability"), F.struct(*reached).alias("reached")
    )


def sampling_plan(
    docs: DataFrame,
    marginals: Mapping[str, float | Mapping[str, float]] = FLATTENING,
    keep: float = KEEP,
    seed: int = 0,
) -> DataFrame:
    """Add ``topic``, ``words``, ``probability``, ``reached`` and ``sampled`` to every document.

    ``sampled`` compares a hash of ``doc_id`` and ``seed`` with the cell's
    probability, so it is the same in every run.  Null sources, languages and
    texts form cells of their own.  ``reached`` is described at ``rake``.  Earlier
    columns of these names are replaced, except that a ``topic`` given with the
    documents is used.
    """
    topic = F.col("topic") if "topic" in docs.columns else document_topic(F.col("text"))
    added = ["topic", "words", "probability", "reached", "sampled"]
    # One struct key: null fields of two structs are equal.
    names = list(marginals)
    cell = F.struct(*((topic if name == "topic" else F.col(name)).alias(name) for name in names))
    measured = docs.select(
        packed(docs, added),
        cell.alias("_cell"),
        topic.alias("topic"),
        word_count(F.col("text")).alias("words"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SAMPLING_STEPS)).alias("_drawn"),
    )
    cells = reliable_checkpoint(measured.groupBy("_cell").agg(F.sum("words").alias("words")).select("_cell.*", "words"))
    raked = reliable_checkpoint(rake(cells, marginals, keep))
    chances = raked.select(F.struct(*names).alias("_of"), "probability", "reached")
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    sampled = F.col("_drawn") / SAMPLING_STEPS < F.col("probability")
    return unpacked(measured.join(chances, F.col("_cell") == F.col("_of")), *added[:-1], sampled.alias("sampled"))
