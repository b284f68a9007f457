"""A stored model that answers lookups by context without being read whole.

The contexts are dealt over folders by a hash of their two words, and each
folder's files are sorted by context.  A lookup opens the folders of the
contexts it asks for and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: N-grams that a folder should hold, and the most and fewest folders of a model.
ROWS_PER_FOLDER = 2_000_000
MOST_FOLDERS, FEWEST_FOLDERS = 4096, 16
#: Tasks that may share the writing of one folder, so that a hot context is not one task's work.
WRITERS = 4


def _folder(folders: int) -> Column:
    return F.pmod(F.xxhash64("w1", "w2"), F.lit(folders)).cast("int")


def store_by_context(model: DataFrame, path: str) -> int:
    """Write a model with ``w1, w2`` to a new folder; returns over how many folders it was dealt."""
    folders = min(MOST_FOLDERS, max(FEWEST_FOLDERS, model.count() // ROWS_PER_FOLDER))
    placed = model.withColumn("folder", _folder(folders))
    writer = F.pmod(F.xxhash64("ngram"), F.lit(WRITERS))
    placed.repartition("folder", writer).sortWithinPartitions("folder", "w1", "w2").write.partitionBy("folder").parquet(path)
    return folders


def stored_contexts(spark: SparkSession, path: str, requests: DataFrame, folders: int) -> DataFrame:
    """The stored rows of the folders in which the contexts ``w1, w2`` of the requests can be."""
    wanted = [r[0] for r in requests.select(_folder(folders)).distinct().collect()]
    return spark.read.parquet(path).where(F.col("folder").isin(wanted))


def continuations(spark: SparkSession, path: str, requests: DataFrame, folders: int) -> DataFrame:
    """``request, ngram, probability``: all stored n-grams of each request's context.

    ``requests`` has ``request, w1, w2``, with one row per context.  A request
    without any n-gram keeps one row of nulls.
    """
    stored = stored_contexts(spark, path, requests, folders).select("w1", "w2", "ngram", "probability")
    return requests.join(stored, ["w1", "w2"], "left").select("request", "ngram", "probability")
