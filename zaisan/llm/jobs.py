"""Named text preparation jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaisan.llm import (bpe, cover_tree, divergence, language, mixture, neighbours, pages, personal_data, simhash,
                        token_counts, token_files, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int, id_col: str = "doc_id"):
    """The fold of a document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' token ids and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of all documents, learned from four of five folds."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.where(id_remainder(5) != 0))
    return language.identify_languages(docs, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, and where each one lies in them."""
    docs = table(spark, folder, "documents")
    return token_files.read_documents(spark, token_files.write_token_files(docs, vocabulary("word_bpe_49k.json")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return pages.extract_pages(table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixture.mix_sources(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    rows = table(spark, folder, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two of three folds."""
    docs = table(spark, folder, "documents")
    score = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    return score.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.learn_from_labels(docs, table(spark, folder, "labels").where(id_remainder(3) != 1))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of all documents."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least 0.95."""
    return cover_tree.near_vectors(table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set them apart."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, by rules and by a tagger learned from what the rules find."""
    docs = table(spark, folder, "documents")
    tagger = personal_data.learn_tagger(personal_data.rule_labelled(docs))
    return personal_data.span_digests(personal_data.find_personal_data(docs, tagger))
