"""Two-word contexts of a model: words, ranks, top continuations, mass.

The context of an n-gram is its first two words (see
:func:`twofold.functions.text.context_words`), whatever its order.  A
row's *rank* is 1 plus the number of n-grams of the same context with a
strictly greater probability; ties share a rank and a null second word is
its own context.

Ranks are computed without gathering a context in one task: rows are first
counted per ``(context, probability)`` and stored, a window ranks those
counts within each context, and the ranks are joined back by
``(context, probability)``.  Within one estimate a probability depends only
on the n-gram's pair of half counts, so a context has few distinct
probabilities however many n-grams it holds; a context that still has very
many (a saved model can hold any values) is ranked in probability buckets.
The join back is skew-safe (see :mod:`twofold.operators.lookup`), since one
``(context, probability)`` can hold many rows.

The ranking functions read the model more than once, so give them a stored
table and not the plan that computes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.text import context_words
from twofold.operators.lookup import keyed_join, lookup_join
from twofold.session import new_run_dir, write_table


def with_context(model: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add ``w1`` and ``w2``, the first two words of each n-gram."""
    w1, w2 = context_words(F.col(ngram))
    return model.withColumn("w1", w1).withColumn("w2", w2)


# Contexts with more distinct probabilities than this are ranked in buckets.
HOT_CONTEXT_VALUES = 100_000
# Number of probability buckets a hot context is split into.
CONTEXT_BUCKETS = 64
# Most hot contexts whose bucket tables (one row a bucket) are broadcast.
MAX_BROADCAST_CONTEXTS = 5_000
# Most ranks that are broadcast whole; they carry the words of their context.
MAX_BROADCAST_RANKS = 200_000


def value_counts(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``[keys], w1, w2, probability, rows``: n-grams per context and distinct probability."""
    return model.groupBy(*keys, "w1", "w2", "probability").agg(F.count(F.lit(1)).alias("rows"))


def context_ranks(
    model: DataFrame,
    keys: Sequence[str] = (),
    hot_values: int = HOT_CONTEXT_VALUES,
    buckets: int = CONTEXT_BUCKETS,
    max_broadcast_contexts: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """``[keys], w1, w2, probability, rows, rank`` per distinct probability.

    ``rows`` is how many n-grams of the context have that probability.
    NaN counts as greater than every number and equal to NaN, as in
    Spark's ordering; null probabilities rank 1.

    A window ranks the distinct probabilities of each context.  A context
    with more than ``hot_values`` of them is first cut into ``buckets``
    probability ranges at approximate quantiles; each range is ranked on
    its own and offset by the rows of the higher ranges, so no task holds
    more than about ``1/buckets`` of one context.
    """
    spark = model.sparkSession
    folder = new_run_dir(spark, "context-ranks")
    ctx = [*keys, "w1", "w2"]
    counted = write_table(spark, value_counts(model, keys), f"{folder}/values")
    sizes = counted.groupBy(*ctx).agg(F.count(F.lit(1)).alias("_values"))
    hot = write_table(spark, sizes.where(F.col("_values") > hot_values).select(*ctx), f"{folder}/hot")
    hot_contexts = hot.count()
    bucket, offset = F.lit(0), F.lit(0)
    if hot_contexts:
        small = F.broadcast if hot_contexts <= max_broadcast_contexts else lambda table: table
        fractions = [i / buckets for i in range(1, buckets)]
        of_hot = keyed_join(counted, small(hot), ctx, "left_semi", null_safe=True)
        cuts = of_hot.groupBy(*ctx).agg(F.percentile_approx("probability", fractions, 10 * buckets).alias("_cuts"))
        cuts = write_table(spark, cuts, f"{folder}/cuts")
        bucket = F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("probability"))), F.lit(0))
        totals = (
            keyed_join(of_hot, small(cuts), ctx, "inner", null_safe=True)
            .groupBy(*ctx, bucket.alias("_bucket")).agg(F.sum("rows").alias("_bucket_rows"))
        )
        above = Window.partitionBy(*ctx).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*ctx, "_bucket", F.sum("_bucket_rows").over(above).alias("_offset"))
        offsets = write_table(spark, offsets, f"{folder}/offsets")
        counted = keyed_join(counted, small(cuts), ctx, "left", null_safe=True).withColumn("_bucket", bucket)
        counted = keyed_join(counted, small(offsets), [*ctx, "_bucket"], "left", null_safe=True)
        bucket, offset = F.col("_bucket"), F.coalesce("_offset", F.lit(0))
    greater = (
        Window.partitionBy(*ctx, bucket).orderBy(F.col("probability").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.lit(1) + F.coalesce(F.sum("rows").over(greater), F.lit(0)) + offset
    return counted.select(
        *ctx, "probability", "rows",
        F.when(F.col("probability").isNull(), F.lit(1)).otherwise(rank).cast("long").alias("rank"),
    )


def attach_rank(model: DataFrame, ranks: DataFrame, keys: Sequence[str] = (), **lookup_options) -> DataFrame:
    """Join ranks back to the rows of a model by context and probability."""
    spark = model.sparkSession
    on = [*keys, "w1", "w2", "probability"]
    ranks = write_table(spark, ranks.select(*on, "rows", "rank"), new_run_dir(spark, "context-ranks") + "/ranks")
    options = {"max_broadcast_rows": MAX_BROADCAST_RANKS, **lookup_options}
    return lookup_join(model, ranks, on, "rows", ranks.count(), null_safe=True, **options)


def rank_within_context(model: DataFrame, keys: Sequence[str] = (), hot_values: int = HOT_CONTEXT_VALUES,
                        **lookup_options) -> DataFrame:
    """Every row of a model (with ``w1, w2``) plus its ``rank``."""
    return attach_rank(model, context_ranks(model, keys, hot_values), keys, **lookup_options)


def top_continuations(model: DataFrame, k: int = 5, keys: Sequence[str] = (), **lookup_options) -> DataFrame:
    """Rows whose rank is at most ``k``; ties can give more than ``k`` rows.

    Only the ``k`` greatest distinct probabilities of a context (and null,
    which ranks 1) can have such a rank, so the others are left behind
    before the counts are shuffled by context.
    """
    falling = (
        Window.partitionBy(*keys, "w1", "w2").orderBy(F.col("probability").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = F.when(F.col("probability").isNotNull(), F.col("rows")).otherwise(0)
    ranks = value_counts(model, keys).select(
        "*", F.row_number().over(falling).alias("_place"), (1 + F.sum(known).over(falling) - known).alias("rank")
    )
    ranks = ranks.where((F.col("_place") <= k + 1) & (F.col("rank") <= k))
    return attach_rank(model, ranks, keys, **lookup_options)


def likeliest_continuation(model: DataFrame, keys: Sequence[str] = (), **lookup_options) -> DataFrame:
    """Rows holding their context's greatest probability (all ties)."""
    return top_continuations(model, 1, keys, **lookup_options)


def context_mass(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``[keys], w1, w2, ngrams, mass`` per context."""
    return model.groupBy(*list(keys), "w1", "w2").agg(
        F.count(F.lit(1)).alias("ngrams"), F.sum("probability").alias("mass")
    )


def probability_mass(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total probability per key group (``mass``); not expected to be 1."""
    return model.groupBy(*list(keys)).agg(F.sum("probability").alias("mass"))


def context_order(keys: Sequence[str] = ()) -> list:
    """Sort columns: keys, first word, second word, falling probability.

    The n-gram breaks remaining ties so the order is total.  Null words
    sort first; NaN sorts as the greatest probability.
    """
    return [
        *[F.col(c).asc() for c in keys],
        F.col("w1").asc_nulls_first(),
        F.col("w2").asc_nulls_first(),
        F.col("probability").desc_nulls_last(),
        F.col("ngram").asc(),
    ]
