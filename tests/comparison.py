"""Runs plain SQL over a folder of tables and compares its result with Spark's."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def assert_frames_equal(spark_pdf, duck_pdf, key):
    a = spark_pdf.sort_values(key).reset_index(drop=True)
    b = duck_pdf[list(a.columns)].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_datetime64_any_dtype(x) or pd.api.types.is_datetime64_any_dtype(y):
            x, y = pd.to_datetime(x, utc=True), pd.to_datetime(y, utc=True)
        same = (x == y) | (x.isna() & y.isna())
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            same = same | np.isclose(x.astype(float), y.astype(float), equal_nan=True)
        assert same.all(), f"column {c}: {(~same).sum()} rows differ"
