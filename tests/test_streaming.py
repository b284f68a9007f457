"""Streaming jobs give the batch result whatever the batches, and resume."""
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from twofold.streaming import jobs


def arriving_records(spark, data_dir, folder, parts):
    """Copy ngram_records into ``parts`` files in arrival order."""
    records = spark.read.parquet(f"{data_dir}/sf0.001/ngram_records.parquet")
    ordered = records.withColumn("_slot", F.ntile(parts).over(Window.orderBy("ingested_at", "record_id")))
    target = f"{folder}/ngram_records.parquet"
    for slot in range(1, parts + 1):
        ordered.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.mode("append").parquet(target)
    return target


def test_counts_do_not_depend_on_batches(spark, data_dir, scratch):
    arriving_records(spark, data_dir, scratch, 4)
    streamed = jobs.streaming_half_counts(spark, scratch, f"{scratch}/run", files_per_batch=1)
    want = duck_rows(f"{data_dir}/sf0.001", jobs.STREAMING_COUNTS_SQL, streamed.columns)
    assert_same_rows([tuple(r) for r in streamed.collect()], want)
    # the latest version and the one before it stay
    assert sorted(d for d in os.listdir(f"{scratch}/run/counts") if d.startswith("v=")) == ["v=2", "v=3"]


def test_classes_and_model_do_not_depend_on_batches(spark, data_dir, scratch):
    arriving_records(spark, data_dir, scratch, 3)
    classes = jobs.streaming_frequency_of_frequencies(spark, scratch, f"{scratch}/a", files_per_batch=1)
    want = duck_rows(f"{data_dir}/sf0.001", jobs.STREAMING_CLASSES_SQL, classes.columns)
    assert_same_rows([tuple(r) for r in classes.collect()], want)
    model = jobs.streaming_model_refresh(spark, scratch, f"{scratch}/b", files_per_batch=1)
    want = duck_rows(f"{data_dir}/sf0.001", jobs.STREAMING_MODEL_SQL, model.columns)
    assert_same_rows([tuple(r) for r in model.collect()], want, rel=1e-12)


def test_restart_neither_loses_nor_recounts(spark, data_dir, scratch):
    source = spark.read.parquet(f"{data_dir}/sf0.001/ngram_records.parquet")
    target = f"{scratch}/tables/ngram_records.parquet"
    first, second = source.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(target)
    run = f"{scratch}/run"
    partial = jobs.streaming_corpus_total(spark, f"{scratch}/tables", run).first().n_total
    second.coalesce(1).write.mode("append").parquet(target)
    total = jobs.streaming_corpus_total(spark, f"{scratch}/tables", run).first().n_total
    again = jobs.streaming_corpus_total(spark, f"{scratch}/tables", run).first().n_total
    want = duck_rows(f"{data_dir}/sf0.001", jobs.STREAMING_TOTAL_SQL, ["n_total"])[0][0]
    assert partial <= total == again == want
    counts_run = f"{scratch}/counts"
    jobs.streaming_half_counts(spark, f"{scratch}/tables", counts_run)
    rerun = jobs.streaming_half_counts(spark, f"{scratch}/tables", counts_run)
    want_counts = duck_rows(f"{data_dir}/sf0.001", jobs.STREAMING_COUNTS_SQL, rerun.columns)
    assert_same_rows([tuple(r) for r in rerun.collect()], want_counts)
    assert os.path.isdir(f"{counts_run}/checkpoint")


def test_line_quarantine_once(spark, data_dir, scratch):
    run = f"{scratch}/q"
    first = jobs.streaming_line_quarantine(spark, f"{data_dir}/sf0.001", run).count()
    second = jobs.streaming_line_quarantine(spark, f"{data_dir}/sf0.001", run).count()
    assert first == second
