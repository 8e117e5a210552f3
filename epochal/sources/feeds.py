"""The three raw feeds: their columns, cell kinds, mandatory columns and readers.

A raw feed line is text exactly as received, plus `batch_date`, the extract date of the file it
came in. Columns are always bound by name, never by position.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.functions.cells import SPARK_TYPES


@dataclass(frozen=True)
class FeedColumn:
    name: str
    kind: str  # text, int, decimal or date
    mandatory: bool


@dataclass(frozen=True)
class FeedSpec:
    feed: str  # short name used in reports: registry, finance, headcount
    table: str  # table name of the raw lines
    columns: tuple[FeedColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def mandatory(self) -> list[str]:
        return [c.name for c in self.columns if c.mandatory]

    def typed_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(SPARK_TYPES[c.kind])) for c in self.columns]
            + [
                T.StructField("input_data_date", T.DateType()),
                T.StructField("load_ts", T.TimestampType()),
            ]
        )

    def text_schema(self) -> T.StructType:
        """The raw cells only, all text."""
        return T.StructType([T.StructField(n, T.StringType()) for n in self.names])

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("batch_date", T.DateType())]
            + [T.StructField(n, T.StringType()) for n in self.names]
        )


def _cols(*spec: tuple[str, str, bool]) -> tuple[FeedColumn, ...]:
    return tuple(FeedColumn(*s) for s in spec)


REGISTRY = FeedSpec(
    "registry",
    "registry_feed",
    _cols(
        ("tin", "text", True),
        ("reg_number", "text", False),
        ("category", "int", True),
        ("org_name", "text", True),
        ("org_short_name", "text", False),
        ("activity_code_main", "text", True),
        ("region", "text", True),
        ("area", "text", False),
        ("settlement", "text", False),
        ("settlement_type", "text", False),
        ("oktmo", "text", False),
        ("lat", "decimal", False),
        ("lon", "decimal", False),
        ("address_raw", "text", True),
        ("start_date", "date", True),
        ("end_date", "date", True),
    ),
)

FINANCE = FeedSpec(
    "finance",
    "finance_feed",
    _cols(
        ("tin", "text", True),
        ("year", "int", True),
        ("revenue", "decimal", True),
        ("expenditure", "decimal", True),
    ),
)

HEADCOUNT = FeedSpec(
    "headcount",
    "headcount_feed",
    _cols(
        ("tin", "text", True),
        ("year", "int", True),
        ("employees_count", "int", False),
    ),
)

FEEDS = {s.feed: s for s in (REGISTRY, FINANCE, HEADCOUNT)}

# The registry's columns that identify a line; address_raw is free text and is left out.
REGISTRY_LINE_COLUMNS = [n for n in REGISTRY.names if n != "address_raw"]
LOCATION_COLUMNS = ["region", "area", "settlement", "settlement_type", "oktmo", "lat", "lon"]


def read_feed_table(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Raw lines of a feed stored as a Parquet table `<tables_dir>/<table>.parquet`."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{spec.table}.parquet")
    return df.select("batch_date", *spec.names)


class MissingColumns(ValueError):
    """An extract file's header lacks columns of its feed, or names one twice."""


def extract_files(spark: SparkSession, path: str) -> list[str]:
    """The files of an extract: `path` itself, or what the folder holds, hidden files aside."""
    context = spark.sparkContext
    p = context._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(f.getPath().toString() for f in files if f.isFile() and f.getPath().getName()[0] not in "._")


def read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a delimited file's first line; none if the file is empty."""
    context = spark.sparkContext
    p = context._jvm.org.apache.hadoop.fs.Path(file)
    stream = p.getFileSystem(context._jsc.hadoopConfiguration()).open(p)
    try:
        lines = context._jvm.org.apache.commons.io.IOUtils.lineIterator(stream, "UTF-8")
        first = lines.next().lstrip("\ufeff") if lines.hasNext() else ""
    finally:
        stream.close()
    return tuple(next(csv.reader([first], delimiter=";"), ()))


def read_feed_csv(spark: SparkSession, path: str, spec: FeedSpec, batch_date: str | None = None) -> DataFrame:
    """Raw lines of `;`-delimited extract files with a header line; every cell stays text, exactly as given.

    `path` is a file or a folder. Columns bind by the header of each file, so files may order them differently
    and have further ones; files with equal headers are read together. A file that lacks a column of the
    feed raises MissingColumns before any line is read. Cells may be quoted with `"`, doubled inside
    quotes, and then hold `;` and line breaks. An empty cell is NULL. A line with too few or too many
    cells fails the job that reads it. Since a quoted cell may span lines, a file is read by one task:
    large extracts are best delivered in several files."""
    files = extract_files(spark, path)
    with ThreadPoolExecutor(16) as pool:
        headers = dict(zip(files, pool.map(lambda f: read_header(spark, f), files)))
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers.items():
        wrong = [n for n in spec.names if header.count(n) != 1]
        if wrong:
            raise MissingColumns(f"{spec.feed} extract {file} lacks columns {wrong}, or names them twice")
        alike.setdefault(header, []).append(file)
    lines = None
    for header, same in alike.items():
        # further columns get names of their own, as they may repeat
        names = [n if n in spec.names else f"_other_{i}" for i, n in enumerate(header)]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = spark.read.schema(schema).csv(same, sep=";", header=True, quote='"', escape='"', multiLine=True, mode="FAILFAST", encoding="UTF-8")
        lines = part.select(*spec.names) if lines is None else lines.union(part.select(*spec.names))
    if lines is None:
        raise MissingColumns(f"{spec.feed} extract {path} has no files")
    return lines.select(F.lit(batch_date).cast("date").alias("batch_date"), *spec.names)
