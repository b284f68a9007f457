"""How phrases are used: shares by decade, and words that keep company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twofold.operators.lookup import lookup_join
from twofold.session import write_table


def usage_by_decade(spark: SparkSession, records: DataFrame, run_dir: str) -> DataFrame:
    """Each n-gram's share of all occurrences of a decade, from ``ngram, year, occurrences``.

    ``smoothed_share`` takes the decades before and after into both sums.
    Records without a year are left out.  Shares are null where the
    occurrences they are divided by sum to 0.
    """
    decade = (F.col("year") - F.pmod("year", F.lit(10))).alias("decade")
    used = records.where(F.col("year").isNotNull()).groupBy("ngram", decade).agg(F.sum("occurrences").alias("occurrences"))
    used = write_table(spark, used, f"{run_dir}/by_decade")
    totals = used.groupBy("decade").agg(F.sum("occurrences").alias("_all"), F.count(F.lit(1)).alias("_rows"))
    totals = write_table(spark, totals, f"{run_dir}/decades")
    reached = F.explode(F.array(*[F.col("decade") + step for step in (-10, 0, 10)])).alias("decade")
    around = totals.select(reached, "_all").groupBy("decade").agg(F.sum("_all").alias("_all_around"))
    near = Window.partitionBy("ngram").orderBy("decade").rangeBetween(-10, 10)
    placed = lookup_join(
        used.withColumn("_around", F.sum("occurrences").over(near)), totals.join(around, "decade"), ["decade"], "_rows", totals.count()
    )
    share = lambda part, whole: F.when(F.col(whole) != 0, F.col(part) / F.col(whole))
    return placed.select(
        "ngram", "decade", "occurrences", share("occurrences", "_all").alias("share"), share("_around", "_all_around").alias("smoothed_share")
    )


def _surprise(seen: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio."""
    return F.when(seen > 0, seen * F.log(seen / (row * column / total))).otherwise(0.0)


def collocations(spark: SparkSession, counts: DataFrame, least_score: float, run_dir: str) -> DataFrame:
    """Word pairs that stand together more often than chance, from ``ngram, occurrences``.

    N-grams other than two words with a single space between them, and those
    without occurrences, are no pairs.  ``score`` is the log-likelihood ratio
    of the pair's 2x2 table of first and second words.
    """
    words = F.split("ngram", " ")
    pairs = counts.where((F.col("occurrences") > 0) & F.col("ngram").rlike(r"\A[^ ]+ [^ ]+\z"))
    pairs = write_table(spark, pairs.select(F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"), "occurrences"), f"{run_dir}/pairs")
    joined = pairs
    for word in ("w1", "w2"):
        sums = pairs.groupBy(word).agg(F.sum("occurrences").alias(f"_{word}"), F.count(F.lit(1)).alias("_rows"))
        sums = write_table(spark, sums, f"{run_dir}/{word}")
        joined = lookup_join(joined, sums, [word], "_rows", sums.count())
    total = pairs.agg(F.sum("occurrences")).first()[0] or 0
    n, k, a, b = (c.cast("double") for c in (F.lit(total), F.col("occurrences"), F.col("_w1"), F.col("_w2")))
    cells = [(k, a, b), (a - k, a, n - b), (b - k, n - a, b), (n - a - b + k, n - a, n - b)]
    score = 2 * sum((_surprise(*cell, n) for cell in cells), F.lit(0.0))
    scored = joined.select("w1", "w2", "occurrences", (a * b / n).alias("expected"), score.alias("score"))
    return scored.where((F.col("occurrences") > F.col("expected")) & (F.col("score") >= least_score))
