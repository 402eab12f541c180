"""Prepare a corpus for training: each stage works on all documents that the one before it
kept, and is written before the next one reads it.

Run it as ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.llm.language import UNKNOWN, identify_language, train_on
from wholesail.llm.packing import pack_documents
from wholesail.llm.secrets import mask_secrets
from wholesail.llm.simhash import near_duplicates
from wholesail.llm.suffix_dedup import remove_repeats
from wholesail.llm.tokens import read_definition, tokenizer_path
from wholesail.session import written

LEAST_LANGUAGE_SCORE = 0.35


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the rest have no letters or fit
    no language. Without any labelled document there is nothing to judge by, and all stay."""
    net = train_on(docs)
    if net is None:
        return docs
    found = identify_language(docs, net)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs, shingle_words=3, radius=2).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without passages that occur elsewhere. Characters that a
    removed passage cut in two go with it."""
    kept = F.col("kept").cast("string")
    left = F.when(F.col("n_removed") == 0, kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    found = remove_repeats(docs, carry=tuple(docs.columns)).select("row.*", left.alias("text"))
    return found.select(*map(new_text, docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, secrets in their texts masked."""
    return mask_secrets(docs).select(*map(new_text, docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces packed into training sequences."""
    return pack_documents(docs, read_definition(tokenizer_path("byte_bpe_50k.json")))


def new_text(column: str) -> Column:
    """A document's column after its text has changed."""
    return F.length("text").cast("long").alias(column) if column == "n_chars" else F.col(column)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("secret masking", without_secrets),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
