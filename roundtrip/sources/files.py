"""Locating landed tables. A data folder holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))
