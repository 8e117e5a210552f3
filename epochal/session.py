"""Spark session settings the jobs are written for, and the shared working folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC dates and timestamps, ANSI casts, adaptive execution with
# partition coalescing and skew-join splitting, and Arrow for the few pandas conversions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "epochal", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir` as the session names it.

    When the session names none, a local session gets a fresh local folder, which later calls agree
    on. On a cluster that is an error, as executors would each write to their own disk."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not spark.sparkContext.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            configured = tempfile.mkdtemp(prefix="epochal-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_run_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def fresh_warehouse_root(spark: SparkSession, label: str = "warehouse") -> str:
    """A new, empty warehouse folder under the shared folder."""
    return f"{shared_dir(spark)}/epochal-{label}-{new_run_id()}"


class Scratch:
    """Intermediate tables of one job, as Parquet under the shared folder.

    Saving a table computes it once, keeps the plans built on it small, and survives the loss of
    an executor. Used in a `with` block, everything goes at its end. A job that returns a lazy
    DataFrame leaves its tables until the Python process ends."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{shared_dir(spark)}/epochal-scratch/{new_run_id()}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        self._folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
        self._count = 0
        atexit.register(self.close)

    def save(self, df: DataFrame) -> DataFrame:
        self._count += 1
        name = f"{self._count:04d}"
        df.write.parquet(f"{self.root}/{name}")
        saved = self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")
        saved._scratch_name = name
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Deletes tables that `save` returned and nothing reads any more."""
        fs, root = self._folder
        for df in saved:
            fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, df._scratch_name), True)

    def close(self) -> None:
        atexit.unregister(self.close)
        fs, root = self._folder
        try:
            fs.delete(root, True)
        except (Py4JError, OSError):  # the JVM has ended before this process
            pass

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """`df` written once and read back, for results that several lazy tables start from."""
    return Scratch(df.sparkSession).save(df)
