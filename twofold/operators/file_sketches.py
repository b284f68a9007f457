"""Small stored summaries of corpus files, merged into figures for each corpus.

A file's summary holds a HyperLogLog sketch of its n-grams, a KLL sketch of
its counts, and its heaviest two-word contexts.  A new file is summarised on
its own; older files are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators.context import with_context
from twofold.session import table_exists, write_table
from twofold.sources.corpus import corpus_of, parse_lines

#: Base-2 logarithm of a distinct sketch's registers: a standard error of 0.8%.
DISTINCT_BITS = 14
#: Size of a quantile sketch: ranks are off by about 0.2% of the records.
QUANTILE_SIZE = 2000
#: Share of its file from which a context is kept, and share of its corpus from which it is hot.
#: Merging misses less than the first share, so contexts are listed from the difference of the two.
KEPT_SHARE = 0.004
HOT_SHARE = 0.01
#: Files that are named to the scan; beyond that, the new files are found by a join.
MAX_NAMED_FILES = 10_000


def summarize_files(spark: SparkSession, lines: DataFrame, run_dir: str) -> DataFrame:
    """One summary for each file of the raw lines, also for files without a valid record.

    Negative counts have no weight among contexts.
    """
    parsed = parse_lines(lines, by_folder=True)
    record = F.col("passes") & ~F.col("malformed")
    weight = F.greatest("occurrences", F.lit(0)).cast("double")
    sizes = parsed.groupBy("source_file").agg(
        F.count(F.when(record, 1)).alias("records"),
        F.coalesce(F.sum(F.when(record, weight)), F.lit(0.0)).alias("weight"),
        F.hll_sketch_agg(F.when(record, F.col("ngram")), DISTINCT_BITS).alias("ngrams"),
        F.kll_sketch_agg_bigint(F.when(record, F.col("occurrences")), QUANTILE_SIZE).alias("counts"),
    )
    sizes = write_table(spark, sizes, f"{run_dir}/sizes")
    contexts = with_context(parsed.where(record)).where(F.col("w2").isNotNull())
    contexts = contexts.groupBy("source_file", F.concat_ws(" ", "w1", "w2").alias("context")).agg(F.sum(weight).alias("part"))
    heavy = contexts.join(sizes.select("source_file", "weight"), "source_file")
    heavy = heavy.where((F.col("part") > 0) & (F.col("part") >= KEPT_SHARE * F.col("weight")))
    heavy = heavy.groupBy("source_file").agg(F.collect_list(F.struct("context", "part")).alias("contexts"))
    return sizes.join(heavy, "source_file", "left")


def add_new_files(spark: SparkSession, lines: DataFrame, store: str, run_dir: str) -> DataFrame:
    """Summarise the files that ``store`` does not know yet, and return all its summaries.

    A file is known by its name: lines added to a known file are not seen.
    """
    if table_exists(spark, store):
        known = spark.read.parquet(store).select("source_file")
        new = lines.select("source_file").distinct().join(known, "source_file", "left_anti")
        names = [r[0] for r in new.limit(MAX_NAMED_FILES + 1).collect()]
        if len(names) <= MAX_NAMED_FILES:
            lines = lines.where(F.col("source_file").isin(names))
        else:
            lines = lines.join(new, "source_file", "left_semi")
        if not names:
            return spark.read.parquet(store)
    summarize_files(spark, lines, run_dir).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Size, typical counts and hot contexts of each corpus with a record."""
    summaries = summaries.withColumn("corpus", corpus_of(F.col("source_file"))).where("records > 0")
    whole = summaries.groupBy("corpus").agg(
        F.sum("weight").alias("weight"), F.hll_union_agg("ngrams").alias("ngrams"), F.kll_merge_agg_bigint("counts").alias("counts")
    )
    parts = summaries.select("corpus", F.inline("contexts")).groupBy("corpus", "context").agg(F.sum("part").alias("part"))
    hot = parts.join(whole.select("corpus", "weight"), "corpus").where(F.col("part") >= (HOT_SHARE - KEPT_SHARE) * F.col("weight"))
    hot = hot.groupBy("corpus").agg(F.collect_list("context").alias("hot_contexts"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("counts", F.lit(q))
    return whole.join(hot, "corpus", "left").select(
        "corpus",
        F.hll_sketch_estimate("ngrams").alias("distinct_ngrams"),
        quantile(0.5).alias("median_count"),
        quantile(0.99).alias("p99_count"),
        F.coalesce("hot_contexts", F.array().cast("array<string>")).alias("hot_contexts"),
    )
