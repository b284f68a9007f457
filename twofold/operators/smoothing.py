"""Smoothed models whose probabilities sum to 1, from a counts table.

The held-out estimate gives single n-grams a probability and sums to no
fixed total.  The models here spread a whole unit: Kneser-Ney and interpolated
frequencies over the next words of each context, Simple Good-Turing over all
n-grams, seen and unseen.

Statistics of words, pairs and contexts are joined back to the trigrams.  A
frequent word or context may stand in a large part of all trigrams, so each of
these joins knows how many rows carry a key (see
:mod:`twofold.operators.lookup`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.operators.lookup import lookup_join
from twofold.session import new_run_dir, write_table

#: A fit of the interpolation weights ends when its cross-entropy is known to
#: be at most this fraction above the least possible one.
WEIGHT_TOLERANCE = 5e-5
MOST_WEIGHT_ROUNDS = 1000


def word_triples(counts: DataFrame) -> DataFrame:
    """``x, y, z, r0, r1`` of counts whose n-gram is exactly three non-empty words.

    Words are split at single spaces and kept as exact text.
    """
    words = F.split("ngram", " ")
    return counts.where(F.col("ngram").rlike(r"\A[^ ]+ [^ ]+ [^ ]+\z")).select(
        *[F.get(words, k).alias(name) for k, name in enumerate("xyz")], "r0", "r1"
    )


def absolute_discount(counts: DataFrame, count: str) -> float:
    """``n1 / (n1 + 2 n2)``, from how many rows have count 1 and 2; 0 if none has 1."""
    n1, n2 = counts.agg(F.count_if(F.col(count) == 1), F.count_if(F.col(count) == 2)).first()
    return n1 / (n1 + 2 * n2) if n1 else 0.0


def kneser_ney_tables(triples: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, pairs and trigrams of the Kneser-Ney model, each with ``probability``.

    Pairs and trigrams also have ``backoff``, ``shorter`` (their probability in
    the shorter model) and ``context_count`` (the sum of counts in their context).
    """
    spark = triples.sparkSession
    folder = new_run_dir(spark, "kneser-ney")
    triples = write_table(spark, triples, f"{folder}/triples")
    pairs = write_table(spark, triples.groupBy("y", "z").agg(F.count(F.lit(1)).alias("count")), f"{folder}/pairs")
    words = write_table(spark, pairs.groupBy("z").agg(F.count(F.lit(1)).alias("count")), f"{folder}/words")
    total = words.agg(F.sum("count")).first()[0] or 0
    words = words.withColumn("shorter", F.col("count") / F.lit(total))

    def discounted(grams: DataFrame, context: list[str], shorter: DataFrame, on: list[str]) -> DataFrame:
        """Add ``probability`` and ``backoff``; ``shorter`` has the probabilities without the first word."""
        discount = F.lit(absolute_discount(grams, "count"))
        sums = grams.groupBy(*context).agg(F.sum("count").alias("_sum"), F.count(F.lit(1)).alias("_kinds"))
        sums = sums.withColumn("_weight", F.col("_kinds"))
        joined = lookup_join(grams, sums, context, "_weight", None)
        joined = lookup_join(joined, shorter, on, "_weight", None)
        backoff = discount * F.col("_kinds") / F.col("_sum")
        return joined.select(
            *grams.columns, ((F.col("count") - discount) / F.col("_sum") + backoff * F.col("shorter")).alias("probability"), backoff.alias("backoff"),
            "shorter", F.col("_sum").alias("context_count"),
        )

    weighed = words.select("z", "shorter", F.col("count").alias("_weight"))
    two = write_table(spark, discounted(pairs, ["y"], weighed, ["z"]), f"{folder}/pair-model")
    weighed = two.select("y", "z", F.col("probability").alias("shorter"), F.col("count").alias("_weight"))
    three = discounted(triples, ["x", "y"], weighed, ["y", "z"])
    return words.withColumnRenamed("shorter", "probability"), two, three


def kneser_ney(triples: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney model of trigrams ``x, y, z, count`` with counts above 0.

    Pairs count the different words before them, and words the different pairs
    they end.  Returns ``n, ngram, probability, backoff`` for words (``n`` 1),
    pairs and trigrams.  ``backoff`` is the weight of the shorter model after the
    n-gram's context; a word never seen there gets this weight times its
    probability in the shorter model, so each context sums to 1.
    """
    words, two, three = kneser_ney_tables(triples)
    one = words.select(F.lit(1).alias("n"), F.col("z").alias("ngram"), "probability", F.lit(None).cast("double").alias("backoff"))
    return one.unionByName(
        two.select(F.lit(2).alias("n"), F.concat_ws(" ", "y", "z").alias("ngram"), "probability", "backoff")
    ).unionByName(three.select(F.lit(3).alias("n"), F.concat_ws(" ", "x", "y", "z").alias("ngram"), "probability", "backoff"))


def prune(trigrams: DataFrame, least_loss: float) -> DataFrame:
    """Drop trigrams of a Kneser-Ney model whose removal costs less than ``least_loss``.

    A removed trigram falls back to the pair model, and its context's backoff
    weight changes so that the context still sums to 1.  The loss is how many
    bits of relative entropy that costs for each trigram of the corpus, with
    only this trigram removed.  Returns the trigrams that stay, with ``loss``
    and the new ``backoff`` of their context.
    """
    spark = trigrams.sparkSession
    folder = new_run_dir(spark, "pruned")
    trigrams = write_table(spark, trigrams, f"{folder}/trigrams")
    total = trigrams.agg(F.sum("count")).first()[0] or 1
    seen = trigrams.groupBy("x", "y").agg(F.sum("shorter").alias("_seen"), F.count(F.lit(1)).alias("_weight"))
    joined = lookup_join(trigrams, seen, ["x", "y"], "_weight", None)
    p, q, old = F.col("probability"), F.col("shorter"), F.col("backoff")
    unseen = F.greatest(1 - F.col("_seen"), F.lit(0.0))
    new = (p + old * unseen) / (q + unseen)
    others = F.when(old * unseen > 0, old * unseen * F.log2(old / new)).otherwise(0.0)
    loss = F.col("context_count") / F.lit(total) * (p * F.log2(p / (new * q)) + others)
    judged = write_table(spark, joined.withColumn("loss", loss).withColumn("_unseen", unseen), f"{folder}/losses")
    gone = F.col("loss") < least_loss
    freed = judged.groupBy("x", "y").agg(
        F.sum(F.when(gone, p)).alias("_p"), F.sum(F.when(gone, q)).alias("_q"), F.count_if(~gone).alias("_weight")
    ).where("_weight > 0")
    kept = lookup_join(judged.where(~gone), freed, ["x", "y"], "_weight", None)
    after = F.when(F.col("_p").isNull(), old).otherwise((F.col("_p") + old * F.col("_unseen")) / (F.col("_q") + F.col("_unseen")))
    return kept.withColumn("backoff", after).select(*trigrams.columns, "loss")


def good_turing_classes(classes: DataFrame) -> DataFrame:
    """Simple Good-Turing estimate for each count value: ``r, n, adjusted, probability``.

    ``classes`` has ``r`` (a count from 1 on) and ``n`` (how many n-grams have
    it).  ``adjusted`` is the count that stands in for r: Turing's estimate
    while it differs from a line through the logarithms by more than chance,
    and the line's from then on.  ``probability`` is that of one n-gram; n-grams
    never seen share n(1)/N.

    There are at most about ``sqrt(2N)`` classes for N occurrences, so they are
    put in order in one task.
    """
    order, every = Window.orderBy("r"), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r, n = F.col("r").cast("double"), F.col("n").cast("double")
    below, above = F.coalesce(F.lag("r").over(order), F.lit(0)), F.lead("r").over(order)
    spread = F.log(2 * n / (F.coalesce(above, 2 * F.col("r") - below) - below))
    lined = classes.select("r", "n", spread.alias("_z"), F.log(r).alias("_log"), F.when(above == F.col("r") + 1, F.lead("n").over(order)).otherwise(0).cast("double").alias("_next"))
    lined = lined.withColumn("_slope", F.regr_slope("_z", "_log").over(every))
    turing = (r + 1) * F.col("_next") / n
    # the quotient of two points of the line needs its slope alone
    line = (r + 1) * F.exp(F.col("_slope") * (F.log(r + 1) - F.log(r)))
    chance = 1.65 * (r + 1) / n * F.sqrt(F.col("_next") * (1 + F.col("_next") / n))
    failed = F.max((F.col("_next") == 0) | ~(F.abs(turing - line) > chance)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    only = F.count(F.lit(1)).over(every) == 1
    adjusted = lined.withColumn("adjusted", F.when(only, r).when(failed, line).otherwise(turing))
    single = F.coalesce(F.sum(F.when(F.col("r") == 1, n)).over(every), F.lit(0.0))
    seen = 1 - single / F.sum(r * n).over(every)
    return adjusted.select("r", "n", "adjusted", (seen * F.col("adjusted") / F.sum(n * F.col("adjusted")).over(every)).alias("probability"))


@dataclass
class Weights:
    """Interpolation weights for trigram, pair, word and even frequencies."""

    weights: tuple[float, float, float, float]
    cross_entropy: float
    rounds: int


def conditional_shares(triples: DataFrame, count: str, vocabulary: int) -> DataFrame:
    """Add ``f3, f2, f1, f0``: how often z follows ``x y``, follows y, occurs at all, and 1/V.

    The frequencies come from the column ``count``; each is 0 where it has none.
    """
    spark = triples.sparkSession
    triples = write_table(spark, triples, new_run_dir(spark, "shares") + "/triples")
    total = triples.agg(F.sum(count)).first()[0] or 0
    joined = triples
    for name, key in (("_xy", ["x", "y"]), ("_yz", ["y", "z"]), ("_y", ["y"]), ("_z", ["z"])):
        sums = triples.groupBy(*key).agg(F.sum(count).alias(name), F.count(F.lit(1)).alias("_weight"))
        joined = lookup_join(joined, sums, key, "_weight", None)
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    f1 = F.col("_z") / F.lit(total) if total else F.lit(0.0)
    return joined.select(
        *triples.columns, share(count, "_xy").alias("f3"), share("_yz", "_y").alias("f2"), f1.cast("double").alias("f1"),
        F.lit(1.0 / max(1, vocabulary)).alias("f0"),
    )


def fit_weights(shares: DataFrame, held_out: str, tolerance: float = WEIGHT_TOLERANCE) -> Weights | None:
    """Weights of ``f3, f2, f1, f0`` that fit the counts in ``held_out`` best, or None without any.

    Expectation maximisation: each round reads the stored shares once and moves
    each weight in proportion to what it contributed, which never lowers the
    likelihood.  The largest contribution also bounds how far the likelihood
    is from its maximum, and the rounds end when that is within the tolerance.
    """
    spark = shares.sparkSession
    names = ["f3", "f2", "f1", "f0"]
    kept = shares.where(F.col(held_out) > 0).groupBy(*names).agg(F.sum(held_out).cast("double").alias("n"))
    kept = write_table(spark, kept, new_run_dir(spark, "weights") + "/held-out")
    total = kept.agg(F.sum("n")).first()[0]
    if not total:
        return None
    weights = [0.25] * 4
    for rounds in range(1, MOST_WEIGHT_ROUNDS + 1):
        mixed: Column = sum((F.lit(w) * F.col(f) for w, f in zip(weights[1:], names[1:])), F.lit(weights[0]) * F.col(names[0]))
        parts = kept.withColumn("_p", mixed).agg(F.sum(F.col("n") * F.log2("_p")), *[F.sum(F.col("n") * F.col(f) / F.col("_p")) for f in names]).first()
        entropy, gains = -parts[0] / total, [g / total for g in parts[1:]]
        if (max(gains) - 1) / 0.6931471805599453 <= tolerance * entropy:
            break
        weights = [w * g for w, g in zip(weights, gains)]
        weights = [w / sum(weights) for w in weights]
    return Weights(tuple(weights), entropy, rounds)
