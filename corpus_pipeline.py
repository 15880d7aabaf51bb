"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes all that the one before it kept, and its result is written to
the shared work folder, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.byte_pairs import encode_texts
from tributary.llm.kernel_quality import keep_good_texts
from tributary.llm.queries import documents, vocabulary
from tributary.llm.repeated_passages import remove_repeated_passages
from tributary.llm.shingle_links import keep_one_of_each
from tributary.llm.source_mixing import mix_sources
from tributary.llm.text import staged


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, taught by the labels table, accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", "quality as label")
    return keep_good_texts(docs, labels)


def different_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(spark, docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the passages that an earlier document holds too."""
    return remove_repeated_passages(docs).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the 5:2:1 mix of sources takes them."""
    return mix_sources(spark, docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, vocabulary())


STAGES = [
    ("quality classifier", good_texts),
    ("near duplicates", different_texts),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
