"""Readers and small column helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.session import fresh_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name``; any file system that Spark reads will do."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, under these names, with null texts empty."""
    return docs.select(F.col(id_col).alias("doc_id"), filled(text_col).alias("text"))


def filled(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written below ``spark.checkpoint.dir`` and read back.

    Later plans start from the files: they are computed once, outlive lost
    executors, and joins on them are free to split skewed partitions.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_check(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.crc32(text.cast("binary"))


def with_marks(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Each row of ``docs``, whole in the struct ``row``, with its ``marks``.

    ``marks`` has ``doc_id``, ``check`` (see ``text_check``) and one more
    column, for at most one row per document; rows without marks get null.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                       filled(text_col).alias("text"))
    rows = rows.withColumn("check", text_check(F.col("text")))
    right = marks.withColumnsRenamed({"doc_id": "marked_id", "check": "marked_check"})
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("check") == F.col("marked_check"))
    return rows.join(right, same, "left").drop("marked_id", "marked_check", "check", "doc_id")


def replaced(row: DataFrame, columns: list[str], new: dict[str, Column]) -> list[Column]:
    """The fields of ``row`` as columns, some of them replaced."""
    return [new.get(name, F.col("row").getField(name)).alias(name) for name in columns]
