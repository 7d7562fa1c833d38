"""Turn raw documents into token ids for training, one stored table after another.

Each stage takes (spark, docs, sf_dir) and works on all rows its predecessor
kept.  Every result is written as Parquet to the shared checkpoint folder and
read back, so a lost executor or a rerun never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm import bpe, exact_dups, mixing, near_dups, quality
from skyrank.llm.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that the quality classifier rejects."""
    return quality.drop_low_quality(spark, docs, sf_dir)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dups.drop_exact_duplicates(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dups.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight; shuffle them all."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of what they decode to.

    The ids are stored before they are decoded, so that a core never runs the
    Python workers of both steps at once.
    """
    path = bpe.vocabulary_path()
    encoded = stored(bpe.encode(docs, path).select("doc_id", "lang", "source", "ids"), "ids")
    return bpe.decode(encoded, path).select(
        "doc_id", "lang", "source", "ids",
        F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_variant),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the token table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
