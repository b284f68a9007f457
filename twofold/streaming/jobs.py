"""Streaming jobs over arriving corpus records and corpus lines.

Each job runs its stream until every file present has been processed
(``availableNow``) and returns the final table.  ``files_per_batch`` limits
how many new files one batch takes.  Checkpoints and tables
live in a fresh run folder under the output root; pointing a restarted job
at the same folder resumes it without losing or recounting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.operators import estimator as est
from twofold.plans.corpus_reports import quarantined_lines
from twofold.plans.records_jobs import RECORDS_MODEL_SQL
from twofold.plans.corpus_reports import QUARANTINED_LINES_SQL
from twofold.plans.sql_parts import STATISTICS, typed_records, with_ctes
from twofold.session import new_run_dir
from twofold.streaming.counts import (
    _run,
    model_of,
    read_latest,
    running_classes,
    running_counts,
    running_total,
    stream_table,
)

# DuckDB statements computing the final tables of the jobs below.
_RECORD_STATS = with_ctes(typed_records(), STATISTICS)
STREAMING_COUNTS_SQL = _RECORD_STATS + "\nSELECT ngram, r0, r1 FROM c"
STREAMING_TOTAL_SQL = _RECORD_STATS + "\nSELECT n AS n_total FROM tot"
STREAMING_CLASSES_SQL = _RECORD_STATS + """
SELECT 0 AS half, r, n AS value FROM h0 UNION ALL SELECT 1 AS half, r, n AS value FROM h1"""
STREAMING_MODEL_SQL = RECORDS_MODEL_SQL
STREAMING_QUARANTINE_SQL = QUARANTINED_LINES_SQL


def streaming_corpus_total(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A running ``N`` over the arriving converted Hebrew trigram records."""
    run_dir = run_dir or new_run_dir(spark, "stream-total")
    stream = stream_table(spark, tables_dir, "ngram_records", files_per_batch)
    return running_total(spark, stream, f"{run_dir}/total", f"{run_dir}/checkpoint")


def streaming_half_counts(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The counts table ``ngram, r0, r1``, updated after every batch."""
    run_dir = run_dir or new_run_dir(spark, "stream-counts")
    stream = stream_table(spark, tables_dir, "ngram_records", files_per_batch)
    return running_counts(spark, stream, f"{run_dir}/counts", f"{run_dir}/checkpoint")


def streaming_frequency_of_frequencies(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``N0`` and ``N1`` kept current; emptied classes disappear."""
    run_dir = run_dir or new_run_dir(spark, "stream-classes")
    stream = stream_table(spark, tables_dir, "ngram_records", files_per_batch)
    _, classes = running_classes(spark, stream, f"{run_dir}/tables", f"{run_dir}/checkpoint")
    return est.frequency_of_frequencies(classes)


def streaming_model_refresh(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The intended model, republished after every batch."""
    run_dir = run_dir or new_run_dir(spark, "stream-model")
    folder = f"{run_dir}/tables"

    def publish(version: int) -> None:
        counts = spark.read.parquet(f"{folder}/counts/v={version}")
        classes = spark.read.parquet(f"{folder}/classes/v={version}")
        model_of(counts, classes).write.mode("overwrite").parquet(f"{folder}/model/v={version}")

    stream = stream_table(spark, tables_dir, "ngram_records", files_per_batch)
    running_classes(spark, stream, folder, f"{run_dir}/checkpoint", on_version=publish)
    return read_latest(spark, folder, "ngram string, probability double", "model")


def streaming_line_quarantine(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Quarantine malformed corpus lines as corpus files arrive.

    The file sink commits each batch once, so a restart never appends a
    line twice.
    """
    run_dir = run_dir or new_run_dir(spark, "stream-quarantine")
    stream = stream_table(spark, tables_dir, "ngram_lines", files_per_batch).select("record_id", "line", "source_file")
    table = f"{run_dir}/quarantine"
    _run(quarantined_lines(stream).writeStream.format("parquet").option("path", table), f"{run_dir}/checkpoint")
    return spark.read.parquet(table).select("record_id", "source_file", "line", "reason")
