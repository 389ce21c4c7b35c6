"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "roundtrip", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``conf`` entries override the defaults (for example shuffle partitions
    sized for the cluster, or ``spark.checkpoint.dir`` where it is unset).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write stored tables, streaming checkpoints and lineage cuts below
    it, so the folder must be visible to every executor (HDFS, S3, a shared
    mount). Raises when the setting is missing instead of falling back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that store tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/roundtrip-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, enabled: bool = True):
    """Materialise ``df`` as a parquet table in the shared checkpoint folder.

    Used for stages that feed several branches or loops: the rows are
    computed once, written columnar below ``spark.checkpoint.dir`` and read
    back, so later plans start from them, are not recomputed per branch and
    survive the loss of an executor. Most of their bytes are ids in hexadecimal
    text, which zstd stores in about two thirds of the space that the default takes.
    """
    if not enabled:
        return df
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
