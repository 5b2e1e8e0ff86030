"""Parquet sinks and the SQL catalog: publish, register, query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the folder with unpartitioned Parquet; safe to run again."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet, replacing only the partitions present in `df`.

    Other partitions' files are left untouched (dynamic partition overwrite).
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Publish a Parquet folder under a table name, in place of what the name stood for.

    The entry is made anew each time, so that it has the folder's present columns
    and files. Dropping the old entry leaves its files alone.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table with files of its own; choose another name")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def sql_query(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Ad-hoc SQL over registered tables, with named parameters (:name)."""
    return spark.sql(sql, args=dict(args) if args else None)
