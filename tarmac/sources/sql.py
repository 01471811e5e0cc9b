"""Named SQL queries over the source tables.

A template is a Spark SQL file shipped in ``tarmac/sources/templates`` that
refers to the source tables by name and takes its values (dates, keys) as
``:name`` parameter markers. Values are bound by Spark, never pasted into the
text, so the optimizer sees one plan with literals (filters still reach the
Parquet scan) and a value cannot change the statement.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import TABLES, path_exists, table


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> list[str]:
    """Register each source table found in ``root`` as a temporary view under its name."""
    found = []
    for name in names:
        if path_exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
            table(spark, root, name).createOrReplaceTempView(name)
            found.append(name)
    return found


def load_sql_template(name: str) -> str:
    """The text of template ``name``; an unknown name raises FileNotFoundError."""
    f = resources.files("tarmac.sources").joinpath("templates", f"{name}.sql")
    if not f.is_file():
        raise FileNotFoundError(f"no SQL template named {name!r}")
    return f.read_text()


def run_sql(spark: SparkSession, root: str, text: str, **params) -> DataFrame:
    """Run Spark SQL ``text`` over the tables of ``root`` with ``:name`` markers bound to ``params``."""
    register_tables(spark, root)
    return spark.sql(text, args=params or None)


def run_sql_template(spark: SparkSession, root: str, name: str, **params) -> DataFrame:
    """Run the named template with its parameters, for example ``start_date`` and ``end_date``."""
    return run_sql(spark, root, load_sql_template(name), **params)
