"""Jobs over a corpus already converted to typed records (``ngram_records``).

The typed records skip text parsing: the n-gram and its count are columns.
A record passes when its n-gram passes the Hebrew filter; a passing row
with no count is malformed, quarantined and left out.  Rows appended twice
are copies of one record (same ``record_id``); the estimate counts every
row it reads, and the deduplicated variant counts each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import estimator as est
from twofold.plans.estimate import corpus_records, estimate_records
from twofold.plans.sql_parts import STATISTICS, raw_records, typed_records, with_ctes
from twofold.session import new_run_dir, write_table
from twofold.sources.corpus import read_typed_records
from twofold.sources.text_io import write_tsv

CONVERTED_TRIGRAMS = "conv/heb/3gram/"

# DuckDB statements computing what the jobs below return.
RECORDS_MODEL_SQL = with_ctes(typed_records(), STATISTICS) + "\nSELECT ngram, probability FROM model"
RECORDS_MODEL_AS_SHIPPED_SQL = (
    with_ctes(typed_records(), STATISTICS) + "\nSELECT ngram, probability_as_shipped AS probability FROM model"
)
RECORDS_MODEL_DEDUPLICATED_SQL = (
    with_ctes(typed_records(deduplicate=True), STATISTICS) + "\nSELECT ngram, probability FROM model"
)
MERGED_COUNTS_SQL = with_ctes(raw_records("heb/3gram/", "heb")) + """,
old AS (SELECT ngram, coalesce(sum(occurrences) FILTER (WHERE half = 0), 0)::BIGINT AS r0,
               coalesce(sum(occurrences) FILTER (WHERE half = 1), 0)::BIGINT AS r1 FROM recs GROUP BY ngram),""" + typed_records().replace("recs AS", "inc_recs AS", 1) + """,
inc AS (SELECT ngram, coalesce(sum(occurrences) FILTER (WHERE half = 0), 0)::BIGINT AS r0,
               coalesce(sum(occurrences) FILTER (WHERE half = 1), 0)::BIGINT AS r1 FROM inc_recs GROUP BY ngram)
SELECT coalesce(old.ngram, inc.ngram) AS ngram,
       (coalesce(old.r0, 0) + coalesce(inc.r0, 0))::BIGINT AS r0,
       (coalesce(old.r1, 0) + coalesce(inc.r1, 0))::BIGINT AS r1,
       CASE WHEN old.ngram IS NULL THEN 'inserted' WHEN inc.ngram IS NULL THEN 'unchanged' ELSE 'updated' END AS status
FROM old FULL OUTER JOIN inc ON old.ngram = inc.ngram"""


def passing_records(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Passing typed records ``record_id, ngram, occurrences``.

    With ``run_dir``, passing rows without a count are written to its
    ``quarantine`` folder first.
    """
    typed = read_typed_records(spark, tables_dir, CONVERTED_TRIGRAMS, "heb")
    if run_dir is not None:
        typed.where(F.col("malformed")).drop("passes", "malformed").write.mode("error").parquet(f"{run_dir}/quarantine")
    return typed.where(F.col("passes") & ~F.col("malformed")).select("record_id", "ngram", "occurrences")


def estimate_typed(spark: SparkSession, tables_dir: str, mode: str, deduplicate: bool, name: str) -> DataFrame:
    run_dir = new_run_dir(spark, name)
    records = passing_records(spark, tables_dir, run_dir)
    if deduplicate:
        # Copies share every column, so one row per record_id is exact.  The
        # shuffle is by record_id, which never has more than a few copies.
        records = records.dropDuplicates(["record_id"])
    return estimate_records(spark, records, (), mode, run_dir)


def estimate_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended model of the converted Hebrew trigrams, every row counted."""
    return estimate_typed(spark, tables_dir, est.INTENDED, False, "estimate-records")


def estimate_from_records_as_shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with the shipped divisor ``N0[r0] + N1[r0]``."""
    return estimate_typed(spark, tables_dir, est.AS_SHIPPED, False, "estimate-records-as-shipped")


def estimate_from_records_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended model counting each appended-twice record once."""
    return estimate_typed(spark, tables_dir, est.INTENDED, True, "estimate-records-deduplicated")


def merge_counts(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert two counts tables ``ngram, r0, r1``: sums, with a ``status``.

    Both sides have one row per n-gram, so the full outer join on the
    n-gram meets at most one row from each side per key.
    """
    old = existing.select("ngram", F.col("r0").alias("_r0"), F.col("r1").alias("_r1"), F.lit(True).alias("_old"))
    new = increment.select("ngram", F.col("r0").alias("_i0"), F.col("r1").alias("_i1"), F.lit(True).alias("_new"))
    joined = old.join(new, "ngram", "full_outer")
    status = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(
        "ngram",
        (F.coalesce("_r0", F.lit(0)) + F.coalesce("_i0", F.lit(0))).cast("long").alias("r0"),
        (F.coalesce("_r1", F.lit(0)) + F.coalesce("_i1", F.lit(0))).cast("long").alias("r1"),
        status.alias("status"),
    )


def merge_counts_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the converted records into the raw Hebrew trigram counts.

    The merged counts table is rewritten (Parquet and text lines).
    """
    run_dir = new_run_dir(spark, "merge-counts")
    existing = est.half_counts(corpus_records(spark, tables_dir))
    increment = est.half_counts(est.assign_half(passing_records(spark, tables_dir)))
    merged = write_table(spark, merge_counts(existing, increment), f"{run_dir}/counts")
    write_tsv(merged, ["ngram", "r0", "r1"], f"{run_dir}/counts_text")
    return merged
