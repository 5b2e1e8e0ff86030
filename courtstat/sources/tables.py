"""Reading the project's Parquet tables from a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """`<data_dir>/<name>.parquet` as a DataFrame (scan pruned and filtered lazily)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_scores")


def box_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_score_lines")


def salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salaries")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by spark.checkpoint.dir.

    Jobs that must write intermediate tables (to cut lineage or keep state) write
    below it, since every executor has to reach them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def work_area(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the shared folder, for the tables of one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read again: lineage is cut, and Spark knows their size when it plans joins."""
    path = work_area(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
