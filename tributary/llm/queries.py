"""The corpus operators applied to the landed tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.byte_pairs import round_trip_digests
from tributary.llm.fill_in_middle import fill_in_middle_digests, frame_texts
from tributary.llm.kernel_quality import fit_quality, quality_score, text_statistics
from tributary.llm.language_divergence import quality_rules
from tributary.llm.licence_notices import find_licences
from tributary.llm.maxent_model import score_texts
from tributary.llm.projected_neighbours import nearest_vectors
from tributary.llm.repeated_passages import remove_repeated_passages
from tributary.llm.sentence_pieces import piece_digests
from tributary.llm.shingle_links import link_similar_texts
from tributary.llm.source_mixing import copies_taken
from tributary.llm.text import staged, whole_text, words
from tributary.llm.token_files import token_file_digests, write_token_files
from tributary.session import run_dir


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated passages cost it and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = remove_repeated_passages(docs).select("doc_id", "n_removed", words(whole_text()).alias("kept"))
    return kept.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    return round_trip_digests(documents(spark, tables_dir), vocabulary())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where its ids lie in the token files and their checksum, as read back."""
    path = run_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), vocabulary(), path, end_id=2)
    return token_file_digests(spark, path)


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, repetition counts, distances from its language and the verdict."""
    return quality_rules(spark, documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words a 5:2:1 mix of the sources takes from it."""
    taken = copies_taken(spark, documents(spark, tables_dir))
    return taken.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licence notices it holds and where the first of each begins."""
    return find_licences(spark, documents(spark, tables_dir))


def text_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality score; a third of the labels, chosen by doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    statistics = staged(spark, text_statistics(docs, F.col("doc_id")), "text-statistics")
    model = fit_quality(statistics, labels.select("doc_id", F.col("quality").alias("label")))
    return statistics.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability; a seventh of the documents, chosen by doc_id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = documents(spark, tables_dir).select("doc_id", "text", (~held_out).alias("trained"))
    return score_texts(spark, docs).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the component of near-duplicate texts it belongs to."""
    return link_similar_texts(spark, documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how it is cut for infilling, and digests of the result and of the text restored from it."""
    return fill_in_middle_digests(frame_texts(documents(spark, tables_dir)), seed=7)


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its SentencePiece ids and of the text decoded from them."""
    return piece_digests(documents(spark, tables_dir), piece_model())
