"""Tables written to the shared folder to cut lineage between steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twofold.session import new_run_dir


class Scratch:
    """A fresh shared folder for one run of a job; each table is written once.

    The folder lies under ``spark.checkpoint.dir`` (or the output folder the
    session names), so every executor can read it and a lost executor costs
    only the tasks it was running.
    """

    def __init__(self, spark, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.folder}/{self._count:03d}-{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a frame and return the stored table."""
        where = self.path(name)
        df.write.parquet(where)
        return self.spark.read.schema(df.schema).parquet(where)
