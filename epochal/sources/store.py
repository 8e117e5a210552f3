"""Where the warehouse keeps its tables, and how many of them change at once.

Layout under a root folder (any Hadoop-compatible URI):

    data/<run id>/<table>/        what one job wrote; a folder is never written to again
    versions/<number>.json        which folder each table is read from; the greatest number counts

A job writes everything it builds into folders of its own, and then adds one new version that names them.
Readers see all of its tables or none: a job that fails or is stopped leaves every table as it was.
A version is written aside and renamed, which fails if another job was faster; the change is then made
on top of that job's version.

A job may keep what it had finished when it stopped (`Run.take_up`). The next job of the same `Warehouse` object either
goes on from there or deletes it, and so does the end of the process.

Tables are named `<table>`, `current/<feed>` for the batch loaded last, `archive/<feed>/<date>`,
`quarantine/<feed>` for lines that don't load, and `kept/...` for tables that are updated in parts.
"""

from __future__ import annotations

import atexit
import datetime as dt
import json

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.session import new_run_id


KEPT = "kept"

# Most of a stored table is keys of hexadecimal digits. They halve in size under an entropy coder, which the default lacks.
COMPRESSION = "zstd"


def current_name(feed: str) -> str:
    return f"current/{feed}"


def quarantine_name(feed: str) -> str:
    return f"quarantine/{feed}"


def archive_name(feed: str, batch_date: dt.date | str) -> str:
    return f"archive/{feed}/{batch_date}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        context = spark.sparkContext
        self._jvm, self._hadoop = context._jvm, context._jsc.hadoopConfiguration()  # also after the session has stopped
        self._made: set[str] = set()  # what this object wrote, and so may delete
        self._unfinished: tuple[object, dict[str, tuple[str, DataFrame]]] = (None, {})  # what a stopped run left: its inputs and tables

    # ------------------------------------------------------------ file system
    def fs(self, path: str):
        """The file system that holds `path`, and the path as it wants it."""
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._hadoop), p

    def exists(self, path: str) -> bool:
        fs, p = self.fs(path)
        return bool(fs.exists(p))

    def list(self, path: str) -> list[str]:
        """Names in a folder, none if there is no such folder."""
        fs, p = self.fs(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def read_text(self, path: str) -> str:
        fs, p = self.fs(path)
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> bool:
        """Makes a small file, whole or not at all. False if there is one already."""
        context = self.spark.sparkContext
        fs, aside = self.fs(f"{path}.{new_run_id()}.tmp")
        stream = fs.create(aside)
        stream.write(bytearray(text.encode()))
        stream.close()
        hadoop = context._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(aside.toUri(), context._jsc.hadoopConfiguration())
        try:
            files.rename(aside, hadoop.Path(path), context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError:
            if not fs.exists(aside) or not self.exists(path):
                raise
            fs.delete(aside, False)
            return False
        return True

    def delete_made(self, path: str) -> None:
        """Deletes a folder that this object wrote."""
        if path not in self._made:
            raise ValueError(f"{path} was not written here")
        fs, p = self.fs(path)
        fs.delete(p, True)
        self._made.discard(path)

    # ------------------------------------------------------------ versions
    def _versions(self) -> list[str]:
        return [n for n in self.list(f"{self.root}/versions") if n.endswith(".json")]

    def tables(self) -> dict[str, str]:
        """The folder of every table, as the newest version has it."""
        names = self._versions()
        return json.loads(self.read_text(f"{self.root}/versions/{names[-1]}")) if names else {}

    def publish(self, changes: dict[str, str | None]) -> None:
        """Makes all `changes` (table name to folder, None to drop it) visible at once."""
        while True:
            names = self._versions()
            now = self.tables() | changes
            number = int(names[-1].removesuffix(".json")) + 1 if names else 1
            if self.write_new_text(f"{self.root}/versions/{number:012d}.json", json.dumps({k: v for k, v in now.items() if v}, indent=1, sort_keys=True)):
                return

    def superseded(self) -> list[str]:
        """Folders that an older version names and the newest doesn't, and that still exist."""
        now = set(self.tables().values())
        before = {path for n in self._versions() for path in json.loads(self.read_text(f"{self.root}/versions/{n}")).values()}
        return sorted(path for path in before - now if self.exists(path))

    def drop_superseded(self) -> list[str]:
        """Deletes the superseded folders that this object wrote; returns those that others wrote, which stay."""
        left = []
        for path in self.superseded():
            if path in self._made:
                self.delete_made(path)
            else:
                left.append(path)
        return left

    def run(self) -> Run:
        return Run(self)

    def _drop_unfinished(self) -> None:
        atexit.unregister(self._drop_unfinished)
        (_, left), self._unfinished = self._unfinished, (None, {})
        try:
            for path, _ in left.values():
                self.delete_made(path)
        except (Py4JError, OSError):  # the JVM has ended before this process
            pass

    # ------------------------------------------------------------ reading
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table; with a schema, an empty one if there is none."""
        path = self.tables().get(name)
        if path is None:
            if schema is None:
                raise KeyError(f"{self.root} has no table {name}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path) if schema else self.spark.read.parquet(path)

    def archive_dates(self, feed: str) -> list[dt.date]:
        """Dates that have an archive partition, including partitions with no rows."""
        start = archive_name(feed, "")
        return sorted(dt.date.fromisoformat(n.removeprefix(start)) for n in self.tables() if n.startswith(start))

    def read_archive(self, feed: str, schema: T.StructType) -> DataFrame:
        """Every archived line of a feed, with its batch's `input_data_date`."""
        tables = self.tables()
        paths = [tables[archive_name(feed, d)] for d in self.archive_dates(feed)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def archive_partition_rows(self, feed: str) -> DataFrame:
        """One row per archive partition, with its line count (0 for an emptied partition)."""
        listed = self.spark.createDataFrame([(d,) for d in self.archive_dates(feed)], "input_data_date date")
        lines = self.read_archive(feed, T.StructType([T.StructField("input_data_date", T.DateType())]))
        counts = lines.groupBy("input_data_date").agg(F.count(F.lit(1)).alias("rows"))
        return listed.join(counts, "input_data_date", "left").select("input_data_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


class Run:
    """The tables that one job builds. They become visible together by `publish`; what was written
    and not published is deleted when the `with` block ends, except what `take_up` keeps."""

    def __init__(self, wh: Warehouse) -> None:
        self.wh = wh
        self.folder = f"{wh.root}/data/{new_run_id()}"
        self.written: dict[str, str | None] = {}
        self._published: set[str | None] = set()
        self._inputs: object = None
        self._finished: dict[str, tuple[str, DataFrame]] = {}

    def take_up(self, inputs: object) -> None:
        """Goes on from the tables that the run before this one had finished when it stopped, if it had equal `inputs`.
        Should this run stop too, its finished tables are kept likewise."""
        self._inputs = inputs
        before, left = self.wh._unfinished
        if before == inputs:
            self._finished, self.wh._unfinished = left, (None, {})

    def finish(self, name: str, written: DataFrame) -> None:
        """Notes that a written table is whole and has passed its checks."""
        self._finished[name] = self.written[name], written

    def finished(self, name: str) -> DataFrame | None:
        """A table that needs no writing, as it is finished."""
        if name not in self._finished:
            return None
        self.written[name], table = self._finished[name]
        return table

    def start_over(self) -> None:
        """Nothing of this run is kept if it stops."""
        self._inputs = None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a table and returns it as written. Nobody else sees it yet."""
        path = f"{self.folder}/{name}"
        self.wh._made.add(path)
        df.write.parquet(path, compression=COMPRESSION)
        self.written[name] = path
        return self.wh.spark.read.schema(df.schema).parquet(path)

    def write_parts(self, name: str, df: DataFrame, column: str) -> set[str]:
        """Writes each value of `column` as a table of its own, `<name>/<value>`; returns their names."""
        path = f"{self.folder}/{name}"
        self.wh._made.add(path)
        df.write.partitionBy(column).parquet(path, compression=COMPRESSION)
        start = f"{column}="
        parts = {f"{name}/{f.removeprefix(start)}": f"{path}/{f}" for f in self.wh.list(path) if f.startswith(start)}
        if parts:
            self.wh._made.discard(path)
            self.wh._made |= set(parts.values())
        self.written |= parts
        return set(parts)

    def drop(self, name: str) -> None:
        """The table goes when this run is published."""
        self.written[name] = None

    def reuse(self, name: str, written: str) -> None:
        """Lets a further table name stand for a table of this run."""
        self.written[name] = self.written[written]

    def leave_out(self, name: str) -> None:
        del self.written[name]

    def publish(self) -> None:
        self.wh.publish(self.written)
        self._published = set(self.written.values())

    def __enter__(self) -> Run:
        return self

    def __exit__(self, *_) -> None:
        self.wh._drop_unfinished()
        kept = set(self._published)
        taken = {path for path, _ in self._finished.values()}
        if self._inputs is not None and not self._published:
            self.wh._unfinished = self._inputs, self._finished
            atexit.register(self.wh._drop_unfinished)
            kept |= taken
        for path in [p for p in self.wh._made if p.startswith(f"{self.folder}/") or p in taken]:
            if path not in kept:
                self.wh.delete_made(path)
