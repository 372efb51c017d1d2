"""Jobs ``job(spark, tables_dir) -> DataFrame`` that apply the text operators to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import byte_bpe, fingerprints, importance, language, near_duplicates, packing, repeated_passages, repetition, secrets, set_join, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and the toxic verdict for every document."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.severity(documents, toxicity.train(documents, _table(spark, tables_dir, "labels")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials.  A repository is one language's part of a source, its owner the source."""
    found = secrets.scan(_table(spark, tables_dir, "documents"), "concat_ws('/', source, lang)", "source")
    base = F.filter("secrets", lambda x: x["kind"] != "owned")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.BASE),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text encoded and decoded again."""
    return byte_bpe.round_trip(_table(spark, tables_dir, "documents"), byte_bpe.default_ranks())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their runs of three words."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edit that ends it with the next document's beginning, and their likeness."""
    return fingerprints.compared_with_next(_table(spark, tables_dir, "documents"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document and whether it stays."""
    return repetition.judge(_table(spark, tables_dir, "documents"))


def importance_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents like those labelled good; as large a share as is good among the labelled."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return importance.resample_like_good(documents, labels)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without runs of 13 words that an earlier document holds."""
    left = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("remaining", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select(F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_set_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their runs of four words, found exactly."""
    return set_join.similar_sets(_table(spark, tables_dir, "documents"), width=4, percent=85)
