"""Prepare a corpus of documents for training, stage by stage.

Toxic documents go, repeated passages are cut, of near copies one document
stays, documents with benchmark items go, and the rest is packed into training
sequences. Each stage works on what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.llm import queries, tables
from roundtrip.llm.decontamination import benchmark_matches
from roundtrip.llm.line_dedup import remove_repeated_lines
from roundtrip.llm.packing import pack_documents
from roundtrip.llm.simhash import near_copies
from roundtrip.llm.toxicity import score_texts


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` of id and text, as ids may be null or repeated."""
    return docs.withColumn("key", F.struct("doc_id", tables.text_check(tables.filled("text")).alias("check")))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` whose id and text aren't among ``keys`` (``doc_id``, ``check``)."""
    gone = keys.select(F.col("doc_id").alias("gone_id"), F.col("check").alias("gone_check")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("key.check") == F.col("gone_check"))
    return _keyed(docs).join(gone, same, "left_anti").drop("key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    It is trained on the labelled documents of the landed table, the held-out
    third left out.
    """
    model = queries.toxicity_model(tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "labels"))
    scores = score_texts(_keyed(docs), model, id_col="key")
    return _without(docs, scores.where(F.col("score") >= queries.TOXIC).select("doc_id.*"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    kept = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, the document with the smallest id; of equal rows, one."""
    groups = near_copies(_keyed(docs), shingle_words=3, max_bits=3, id_col="key")
    left = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id.*"))
    # Few ids and texts occur in several rows, so only these rows are brought together.
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id.*")
    several = _keyed(left).join(repeated.select(F.struct("*").alias("again")), F.col("key").eqNullSafe(F.col("again")), "left_semi")
    return _without(left, repeated).unionByName(several.dropDuplicates(["key"]).drop("key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_matches(docs, tables.read(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    return pack_documents(docs, tables.tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages on the documents in ``sf_dir``, each stored for the next."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
