"""How well a model predicts a corpus it has not seen, and how two models differ.

A test corpus is a table ``ngram, occurrences`` with one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.operators.context import with_context
from twofold.operators.lookup import HOT_ROWS, MAX_BROADCAST_ROWS, keyed_join, lookup_join


def cross_entropy(test: DataFrame, model: DataFrame, variants: Sequence[str]) -> DataFrame:
    """``mode, occurrences, known_occurrences, cross_entropy``, one row per variant.

    ``model`` has one probability column per variant.  No variant need sum to
    1: each is divided by its own total first, so they can be compared.  A
    variant knows an n-gram to which it gives more than 0.  The cross-entropy
    is in bits per known occurrence, null when none is known.

    The test n-grams are joined to the model once for all variants.
    """
    mass = model.agg(*[F.sum(v).alias(f"_mass_{v}") for v in variants]).first()
    joined = test.join(model.select("ngram", *variants), "ngram", "left")
    sums = [F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("occurrences")]
    for v in variants:
        share = F.col(v) / F.lit(mass[f"_mass_{v}"]).cast("double")
        known = F.when(share > 0, F.col("occurrences"))
        sums.append(F.coalesce(F.sum(known), F.lit(0)).cast("long").alias(f"_known_{v}"))
        sums.append(F.sum(known * F.log2(share)).alias(f"_bits_{v}"))
    rows = [
        F.struct(
            F.lit(v).alias("mode"), F.col("occurrences"), F.col(f"_known_{v}").alias("known_occurrences"),
            F.when(F.col(f"_known_{v}") > 0, -F.col(f"_bits_{v}") / F.col(f"_known_{v}")).alias("cross_entropy"),
        )
        for v in variants
    ]
    return joined.agg(*sums).select(F.explode(F.array(*rows)).alias("row")).select("row.*")


def continuation_places(model: DataFrame, k: int = 5) -> DataFrame:
    """Model rows (with ``w1, w2``) whose ``place`` in their context is at most ``k``.

    The place is how many n-grams of the context are at least as probable, so
    tied n-grams share the last of their places.  Null probabilities have none.

    The place of the first ``k`` rows follows from the first ``k + 1``, and
    Spark keeps no more of them per context and task before it shuffles, so
    the model is neither ranked nor shuffled as a whole.
    """
    falling = Window.partitionBy("w1", "w2").orderBy(F.col("probability").desc())
    first = model.where("probability is not null").withColumn("_row", F.row_number().over(falling)).where(F.col("_row") <= k + 1)
    at_least = falling.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return first.withColumn("place", F.count(F.lit(1)).over(at_least)).where(F.col("place") <= k).drop("_row")


def next_word_accuracy(test: DataFrame, model: DataFrame, places: Sequence[int] = (1, 5)) -> DataFrame:
    """Per context of the test corpus, how many next words the model foresees.

    Returns ``w1, w2, occurrences``, ``top<k>`` for each k of ``places`` (the
    occurrences of test n-grams that are among the context's first k) and
    ``context_known`` (whether the model has the context at all).
    """
    placed = continuation_places(model, max(places)).select("ngram", "place")
    found = with_context(test).join(placed, "ngram", "left")
    hits = [F.coalesce(F.sum(F.when(F.col("place") <= k, F.col("occurrences"))), F.lit(0)).cast("long").alias(f"top{k}") for k in places]
    contexts = found.groupBy("w1", "w2").agg(F.sum("occurrences").cast("long").alias("occurrences"), *hits)
    known = model.select("w1", "w2").distinct().withColumn("_known", F.lit(True))
    return keyed_join(contexts, known, ["w1", "w2"], "left", null_safe=True).select(
        *contexts.columns, F.coalesce("_known", F.lit(False)).alias("context_known")
    )


def likeliest_changes(models: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """N-grams that are their context's likeliest in only one of two models.

    ``models`` holds ``ngram, w1, w2, old_probability, new_probability``, null
    where a model lacks the n-gram.  Adds ``change``: ``entered`` for those
    likeliest in the new model only, ``left`` for the old one only.  Ties are
    all likeliest.
    """
    best = models.groupBy("w1", "w2").agg(
        F.max("old_probability").alias("_old"), F.max("new_probability").alias("_new"), F.count(F.lit(1)).alias("_rows")
    )
    joined = lookup_join(models, best, ["w1", "w2"], "_rows", None, null_safe=True, max_broadcast_rows=max_broadcast_rows, hot_rows=hot_rows)
    was = F.coalesce(F.col("old_probability") == F.col("_old"), F.lit(False))
    now = F.coalesce(F.col("new_probability") == F.col("_new"), F.lit(False))
    changed = joined.where(was != now).withColumn("change", F.when(now, F.lit("entered")).otherwise(F.lit("left")))
    return changed.select("ngram", "w1", "w2", "old_probability", "new_probability", "change")
