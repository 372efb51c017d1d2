"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept.  All but the last return the
columns of ``documents``.  Between stages the documents are written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import near_duplicates, packing, repeated_passages, secrets, toxicity
from tempora.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their runs of five words, the one with the lowest id stays."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Runs of 50 words and more that an earlier document holds are cut out of the text."""
    left = repeated_passages.without_repeats(docs, width=50)
    changed = {"text": F.col("remaining")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("remaining").cast(docs.schema["n_chars"].dataType)
    return left.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Credentials that only a few owners have are replaced; examples that many share stay."""
    return secrets.redacted(docs, "concat_ws('/', source, lang)", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, laid end to end in sequences of 2048 tokens."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
