"""The corpus operators over the landed tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.llm import tables
from roundtrip.llm.chat_format import rotate_perspectives
from roundtrip.llm.decontamination import benchmark_matches
from roundtrip.llm.license_scan import scan_licenses
from roundtrip.llm.line_dedup import remove_repeated_lines
from roundtrip.llm.packing import pack_documents
from roundtrip.llm.periodic_runs import collapse_runs
from roundtrip.llm.ranked_search import search
from roundtrip.llm.repeated_strings import remove_repeated_strings
from roundtrip.llm.secret_scan import PATTERNS, scan_secrets
from roundtrip.llm.simhash import near_copies
from roundtrip.llm.toxicity import SubwordModel, score_texts, train
from roundtrip.llm.url_filter import Rule, judge_urls
from roundtrip.llm.vector_search import best_products

# Score from which a document counts as toxic.
TOXIC = 0.7
# Whole domains and sections of sites that are known to be wanted or not.
URL_RULES = [Rule("net/", block=True), Rule("example.net/en/", block=False),
             Rule("example.com/de/", block=True), Rule("org/fr/", block=False)]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = pack_documents(tables.read(spark, data_dir, "documents"),
                            tables.tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier one has."""
    return remove_repeated_lines(tables.read(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = scan_licenses(tables.read(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"n_names": "n_base", "name_labels": "base_labels"})


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    kept = remove_repeated_strings(tables.read(spark, data_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered for each of their participants."""
    return rotate_perspectives(tables.read(spark, data_dir, "conversations"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copies(tables.read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, positions, and who has them."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = scan_secrets(tables.read(spark, data_dir, "documents"))
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(pattern.kind) for pattern in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("found", "owned"))).alias("spans"), "n_live", "n_copied")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items that it holds."""
    docs = tables.read(spark, data_dir, "documents")
    found = benchmark_matches(docs, tables.read(spark, data_dir, "benchmark"))
    items = found.groupBy(F.col("doc_id").alias("found_id"), F.col("check").alias("found_check")).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("share"))
    checked = docs.select("doc_id", tables.text_check(tables.filled("text")).alias("check"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("check") == F.col("found_check"))
    return checked.join(items, same, "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), "share")


def held_out(doc_id: str | Column) -> Column:
    """The third of the documents that no classifier is trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """A model of ``labels.toxic``, without the held-out documents."""
    return train(docs, labels.where(~held_out("doc_id")), label_col="toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = tables.read(spark, data_dir, "documents")
    model = toxicity_model(docs, tables.read(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    vectors = tables.read(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(finite).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    best = best_products(whole, whole.where(F.col("id") % 50 == 0), k=5)
    return best.select("query_id", "rank", F.col("vector_id").alias("vec_id"), "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, by the rules or by pages like it."""
    judged = judge_urls(tables.read(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule",
                         F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"), "template", "purity")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"), k=50)


def run_summaries(docs: DataFrame) -> DataFrame:
    """For every document, its runs: how many, the longest, and checksums of all and of what is left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
