"""Helpers comparing a Spark result with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_TABLES = ("registry_feed", "finance_feed", "headcount_feed")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    # dates may lie past year 9999, so every value is compared as text
    casted = ", ".join(
        f'CAST("{c}" AS VARCHAR) AS "{c}"' if str(t).upper() in ("DATE", "TIMESTAMP") else f'"{c}"'
        for c, t in zip(cols, rel.types)
    )
    return con.sql(f"SELECT {casted} FROM ({sql})").df()


def spark_frame(df: DataFrame) -> pd.DataFrame:
    if "load_ts" in df.columns:
        df = df.drop("load_ts")
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType)):
            out.append(F.regexp_replace(F.col(f.name).cast("string"), r"^\+", "").alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out).toPandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    recs = [tuple(_norm(v) for v in r) for r in frame.astype(object).where(frame.notna(), None).itertuples(index=False)]
    return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df: DataFrame, tables_dir: str, sql: str) -> None:
    got = spark_frame(spark_df)
    want = duckdb_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
