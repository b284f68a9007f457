"""SequenceFile corpora: the storage format of the public n-gram corpus.

A corpus SequenceFile holds one record per line: a ``LongWritable`` key
(the row number, whose parity picks the half) and a ``Text`` value (the
line).  Hadoop's own classes read and write them inside the JVM, so no row
passes through Python.

PySpark's ``saveAsSequenceFile`` cannot be used for writing: it stores every
key that fits in 32 bits as an ``IntWritable``.  Here the keys and lines are
typed on the way, by the converters that Spark's Scala interface uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _types(spark: SparkSession):
    """Dataset encoder of ``(long, string)`` pairs and the class tags of both."""
    jvm = spark._jvm
    encoders, tag = jvm.org.apache.spark.sql.Encoders, jvm.scala.reflect.ClassTag
    string = jvm.java.lang.Class.forName("java.lang.String")
    return encoders.tuple(encoders.LONG(), encoders.STRING()), tag.Long(), tag.apply(string)


def write_sequencefile(lines: DataFrame, path: str) -> str:
    """Write ``record_id, line`` rows as a new SequenceFile folder.

    A null line is stored as an empty one; a null ``record_id`` stops the job.
    """
    spark = lines.sparkSession
    jvm = spark._jvm
    encoder, key, value = _types(spark)
    no_key = F.raise_error(F.lit("a SequenceFile record needs a record_id")).cast("long")
    stored = lines.select(F.coalesce(F.col("record_id").cast("long"), no_key).alias("_1"), F.coalesce("line", F.lit("")).alias("_2"))
    pairs = getattr(stored._jdf, "as")(encoder).rdd()
    writable = jvm.org.apache.spark.WritableFactory
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        pairs, key, value, writable.longWritableFactory(), writable.stringWritableFactory()
    )
    writer.saveAsSequenceFile(path, jvm.scala.Option.empty())
    return path


def read_sequencefile(spark: SparkSession, path: str, min_partitions: int = 2) -> DataFrame:
    """Read a corpus SequenceFile folder as ``record_id long, line string``.

    Hadoop splits large files at their sync markers into at least
    ``min_partitions`` pieces.
    """
    encoder, key, value = _types(spark)
    converter = spark._jvm.org.apache.spark.WritableConverter
    pairs = spark.sparkContext._jsc.sc().sequenceFile(
        path, min_partitions, key, value, converter.longWritableConverterFn(), converter.stringWritableConverterFn()
    )
    return DataFrame(spark._jsparkSession.createDataset(pairs, encoder).toDF(), spark).toDF("record_id", "line")
