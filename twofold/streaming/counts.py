"""Keeping the counts, class statistics and model current as records arrive.

Converted records (``ngram_records``) are read as a stream of files.  Rows
of interest pass the folder prefix, the Hebrew filter and have a count;
every such row counts, late or not, in the half of its record key's parity.

Each job keeps a checkpoint, so a restart after a stop neither loses nor
double-counts rows:

* the running total ``N`` is a stateful streaming aggregation;
* each batch's counts are added to the counts table, which is the only
  place that holds every n-gram;
* the class statistics and the model are kept by a batch function that
  joins the batch's changes to the counts once (a full outer join by
  n-gram), moves each touched n-gram out of its old class and into its new
  one, and writes new versions of the counts and class tables.  Versions
  are numbered by batch, so a batch that is run again after a failure
  rewrites the same version from the same previous one.  The last two
  versions stay; a run deletes the older ones that it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from twofold.functions.scripts import passes_script
from twofold.operators import estimator as est
from twofold.session import delete_table
from twofold.sources.corpus import table_path

CONVERTED_TRIGRAMS = "conv/heb/3gram/"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files.

    The path is given as a glob naming exactly the table, so a table stored
    as a single file streams like a folder of files.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def records_of_interest(stream: DataFrame, folder: str = CONVERTED_TRIGRAMS, script: str | None = "heb") -> DataFrame:
    """Passing rows with a count: ``record_id, ngram, occurrences, half``."""
    rows = stream.where(F.col("source_file").startswith(folder) & F.col("occurrences").isNotNull())
    rows = rows.where(passes_script(F.col("ngram"), script))
    return est.assign_half(rows.select("record_id", "ngram", "occurrences"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Highest committed version of a versioned table, optionally below ``before``.

    A version is committed once its number is appended to the table's
    ``commits`` folder, which happens after all of its data is written.
    """
    try:
        commits = spark.read.parquet(f"{folder}/commits")
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("version") < before)
    value = commits.agg(F.max("version").alias("v")).first()["v"]
    return None if value is None else int(value)


def commit_version(spark: SparkSession, folder: str, version: int) -> None:
    """Mark a version of a versioned table as complete."""
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{folder}/commits")


class OldVersions:
    """Deletes versions that a run wrote, once two later ones are committed.

    The version before the latest stays, since a batch that is run again
    starts from it.  Versions of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, tables: Sequence[str]):
        self.spark, self.tables = spark, tables
        self.written: list[int] = []

    def committed(self, version: int) -> None:
        self.written = [v for v in self.written if v != version] + [version]
        while len(self.written) > 2:
            old = self.written.pop(0)
            for table in self.tables:
                delete_table(self.spark, f"{table}/v={old}")


def running_total(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep ``n_total``, the sum of all counts, in a one-row table."""
    total = records_of_interest(stream).agg(F.sum("occurrences").alias("n_total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total")).write.mode("overwrite").parquet(table)

    _run(total.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(table).agg(F.coalesce(F.sum("n_total"), F.lit(0)).cast("long").alias("n_total"))


def running_counts(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the counts table ``ngram, r0, r1`` current, updating it per batch.

    Each batch is counted once and added to the table's previous version,
    so no n-gram is held in streaming state.
    """

    versions = OldVersions(spark, [table])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, table, before=batch_id)
        merged = est.half_counts(batch)
        if previous is not None:
            both = spark.read.parquet(f"{table}/v={previous}").unionByName(merged)
            merged = both.groupBy("ngram").agg(*[F.sum(c).cast("long").alias(c) for c in ("r0", "r1")])
        merged.write.mode("overwrite").parquet(f"{table}/v={batch_id}")
        commit_version(spark, table, batch_id)
        versions.committed(batch_id)

    _run(records_of_interest(stream).writeStream.foreachBatch(upsert), checkpoint)
    return read_latest(spark, table, "ngram string, r0 bigint, r1 bigint")


def read_latest(spark: SparkSession, folder: str, schema: str, table: str | None = None) -> DataFrame:
    """The latest committed version of a versioned table (or of ``table`` in it)."""
    version = latest_version(spark, folder)
    if version is None:
        return spark.createDataFrame([], schema)
    inner = f"{folder}/{table}" if table else folder
    return spark.read.parquet(f"{inner}/v={version}")


def class_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Class changes ``r, n0, n1, t01, t10`` of n-grams moving from old to new.

    Each touched n-gram leaves the classes of its old counts (if it had any)
    and joins those of its new counts.
    """
    return est.class_statistics(new).unionByName(
        est.class_statistics(old).select("r", *[(-F.col(c)).alias(c) for c in ("n0", "n1", "t01", "t10")])
    )


def maintain_classes(spark: SparkSession, folder: str, on_version: Callable[[int], None] | None = None):
    """Batch function keeping ``counts`` and ``classes`` versions in ``folder``."""
    counts_dir, classes_dir = f"{folder}/counts", f"{folder}/classes"
    versions = OldVersions(spark, [counts_dir, classes_dir, f"{folder}/model"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = est.half_counts(batch).select(
            "ngram", F.col("r0").alias("_d0"), F.col("r1").alias("_d1")
        )
        previous = latest_version(spark, folder, before=batch_id)
        if previous is None:
            current = spark.createDataFrame([], "ngram string, r0 bigint, r1 bigint")
            old_classes = spark.createDataFrame([], "r bigint, n0 bigint, n1 bigint, t01 bigint, t10 bigint")
        else:
            current = spark.read.parquet(f"{counts_dir}/v={previous}")
            old_classes = spark.read.parquet(f"{classes_dir}/v={previous}")
        # One join gives every n-gram's old counts and its change in this batch.
        joined = current.join(delta, "ngram", "full_outer").select(
            "ngram",
            "r0",
            "r1",
            (F.coalesce("r0", F.lit(0)) + F.coalesce("_d0", F.lit(0))).cast("long").alias("_n0"),
            (F.coalesce("r1", F.lit(0)) + F.coalesce("_d1", F.lit(0))).cast("long").alias("_n1"),
            F.col("_d0").isNotNull().alias("_touched"),
        ).persist()
        touched = joined.where("_touched")
        old = touched.where(F.col("r0").isNotNull()).select("ngram", "r0", "r1")
        new = touched.select("ngram", F.col("_n0").alias("r0"), F.col("_n1").alias("r1"))
        classes = (
            old_classes.unionByName(class_moves(old, new))
            .groupBy("r").agg(*[F.sum(c).cast("long").alias(c) for c in ("n0", "n1", "t01", "t10")])
            .where((F.col("n0") != 0) | (F.col("n1") != 0))
        )
        joined.select("ngram", F.col("_n0").alias("r0"), F.col("_n1").alias("r1")).write.mode("overwrite").parquet(
            f"{counts_dir}/v={batch_id}"
        )
        classes.write.mode("overwrite").parquet(f"{classes_dir}/v={batch_id}")
        joined.unpersist()
        if on_version is not None:
            on_version(batch_id)
        commit_version(spark, folder, batch_id)
        versions.committed(batch_id)

    return apply


def running_classes(spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str,
                    on_version: Callable[[int], None] | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep counts and class statistics current; return the latest of each."""
    rows = records_of_interest(stream)
    _run(rows.writeStream.foreachBatch(maintain_classes(spark, folder, on_version)), checkpoint)
    counts = read_latest(spark, folder, "ngram string, r0 bigint, r1 bigint", "counts")
    classes = read_latest(spark, folder, "r bigint, n0 bigint, n1 bigint, t01 bigint, t10 bigint", "classes")
    return counts, classes


def model_of(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """The intended model ``ngram, probability`` of a counts and class table."""
    rows, n_total = est.class_table_size(classes)
    lookup = est.class_lookup(counts, classes, (), rows, n_total)
    return est.with_probability(est.direction_sums(lookup)).select("ngram", "probability")
