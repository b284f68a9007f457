"""Session settings and the shared folders jobs write to.

Jobs write their tables (counts, class statistics, quarantines, results)
under one output root on shared storage.  The root is, in order:

1. the session setting ``twofold.output.dir``;
2. ``<spark.checkpoint.dir>/twofold``, the shared folder the cluster names
   for checkpoints.

On a local master with neither setting, a fresh folder under the system
temporary directory is made and registered as the checkpoint directory.  On
a cluster that fallback is refused, since a machine-local folder is not
visible to executors.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "twofold.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally if missing."""
    value = _conf(spark, CHECKPOINT_DIR_KEY)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    folder = tempfile.mkdtemp(prefix="twofold-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    value = _conf(spark, OUTPUT_DIR_KEY)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/twofold"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: ``<root>/<job>/<time>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(spark: SparkSession, df: DataFrame, path: str, **options) -> DataFrame:
    """Write a Parquet table, with any options of the writer, and read it back, cutting the lineage."""
    df.write.mode("error").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to the folder."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete the folder of a table that the running job wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def build_session(master: str = "local[*]", app: str = "twofold", partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_parallelism(spark: SparkSession) -> int:
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(_conf(spark, "spark.sql.shuffle.partitions") or 8)


def spread(df):
    """Spread a frame over the cluster when it has fewer partitions than cores.

    A small table stored in a few large row groups is read by a few tasks,
    which then do all of the per-row work (parsing, tokenizing) alone.
    Inputs that already arrive in enough partitions are left as they are,
    so large inputs are never shuffled here.
    """
    wanted = default_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
