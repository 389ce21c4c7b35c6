"""Stored tables: parquet folders written insert-if-absent.

Parquet has no keys or transactions, so a load inserts only rows whose key
is not stored yet (an anti-join against the stored keys) and counts what it
wrote through an ``Observation`` on the same pass. A ``VersionedTable`` holds
what must be restated: each write replaces all rows of the accounts it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType
from pyspark.sql.window import Window

# Folders that a version's rows are split into by key, so that reading a few keys prunes the scan.
PARTS = 64


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` before its first load."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def insert_if_absent(spark: SparkSession, path: str, rows: DataFrame, key: list[str],
                     schema: StructType, partition_by: list[str] | None = None) -> int:
    """Append the rows whose key is not stored yet; returns how many.

    Within ``rows`` the first row per key wins (rows should already be one
    per key). Stored rows are never changed.
    """
    stored = read_table(spark, path, schema).select(*key)
    new = rows.join(stored, key, "left_anti").select(*schema.fieldNames())
    observed = Observation("inserted")
    new = new.observe(observed, F.count(F.lit(1)).alias("n"))
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observed.get["n"])


def insert_surplus(spark: SparkSession, path: str, rows: DataFrame, schema: StructType) -> int:
    """Append copies of rows that the table holds fewer of; returns how many.

    For tables without a key: exact copies are kept, nulls count as equal, and
    the same rows inserted again add nothing.
    """
    names = schema.fieldNames()
    copies = Window.partitionBy(*names).orderBy(F.lit(0))
    numbered = rows.select(*names).withColumn("copy", F.row_number().over(copies))
    held = read_table(spark, path, schema).groupBy(*[F.col(n).alias(f"held_{n}") for n in names]).agg(
        F.count(F.lit(1)).alias("held"))
    same = [F.col(n).eqNullSafe(F.col(f"held_{n}")) for n in names]
    new = numbered.join(held, same, "left").where(F.col("copy") > F.coalesce("held", F.lit(0)))
    observed = Observation("inserted")
    (new.select(*names).observe(observed, F.count(F.lit(1)).alias("n"))
     .write.mode("append").parquet(path))
    return int(observed.get["n"])


def count_rows(spark: SparkSession, path: str, schema: StructType) -> int:
    return read_table(spark, path, schema).count()


class VersionedTable:
    """A stored table in which all rows of a key are replaced together.

    A version holds the new rows of some keys and the list of these keys, so
    that keys left without rows are replaced too. Readers take each key's rows
    from its latest version. Nothing stored is changed: a version that was
    written in part counts only once its keys are listed, and writing it again
    overwrites it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str = "account_number",
                 parts: int = PARTS):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path, schema, key, parts
        self._keys_schema = StructType([schema[key]]).add("version", LongType())

    def keys(self, version: int | None = None, before: int | None = None) -> DataFrame:
        """Keys and their latest ``version``, or only those that ``version`` replaced."""
        keys = read_table(self.spark, f"{self.path}/keys", self._keys_schema)
        if version is not None:
            keys = keys.where(F.col("version") == version)
        if before is not None:
            keys = keys.where(F.col("version") < before)
        return keys.groupBy(self.key).agg(F.max("version").alias("version"))

    def read(self, of: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """Current rows, or those before a version; of all keys, or those in ``of``."""
        latest = self.keys(before=before)
        if of is not None:
            wanted = of.select(F.col(self.key).alias("wanted")).distinct()
            latest = latest.join(wanted, F.col(self.key).eqNullSafe(F.col("wanted")), "left_semi")
        found = latest.agg(F.min("version").alias("oldest"), F.collect_set(self._part()).alias("parts")).first()
        if found.oldest is None:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields]).add("version", LongType()).add("part", IntegerType())
        rows = self.spark.read.schema(stored).parquet(f"{self.path}/rows").where(
            (F.col("version") >= found.oldest) & F.col("part").isin(found.parts))
        latest = latest.withColumnsRenamed({self.key: "latest_key", "version": "latest_version"})
        current = F.col(self.key).eqNullSafe(F.col("latest_key")) & (F.col("version") == F.col("latest_version"))
        return rows.join(latest, current, "left_semi").select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, keys: DataFrame, version: int) -> None:
        """Make ``rows`` all that the table holds for ``keys``."""
        # Rebalancing keeps files few and splits the rows of a busy key.
        (rows.select(*self.schema.fieldNames()).withColumn("part", self._part()).hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
         .partitionBy("part").parquet(f"{self.path}/rows/version={version}"))
        keys.select(self.key).distinct().write.mode("overwrite").parquet(f"{self.path}/keys/version={version}")

    def compact(self, version: int) -> None:
        """Write all current rows as one version, so that none before it is read again."""
        self.replace(self.read(before=version), self.keys(before=version), version)

    def _part(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
