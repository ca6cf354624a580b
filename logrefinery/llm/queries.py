"""The operators applied to a folder of source tables, with their results as plain columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrefinery.llm import (
    language,
    licences,
    neighbours,
    packing,
    personal,
    quality,
    secret_scan,
    sentencepieces,
    sentences,
    simhash,
    substrings,
)
from logrefinery.llm.common import table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    hashed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    ids = sentencepieces.encode_texts(hashed.select(F.struct("doc_id", "text_hash").alias("doc"), "text"), model, key="doc")
    back = sentencepieces.decode_ids(ids.withColumn("kept", F.col("ids")), model)
    return back.select(
        "doc.doc_id", F.size("kept").cast("long").alias("n_pieces"), F.col("kept").alias("ids"),
        (F.xxhash64("text") == F.col("doc.text_hash")).alias("same_text"),
    )


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of pattern matches, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~language.held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every tokenised document in training sequences of 2,048 tokens."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without byte strings of 400 that also start anywhere else."""
    return substrings.remove_repeated_strings(table(spark, folder, "documents"), depth=400).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and the verdict of fixed and adaptive rules."""
    return quality.judge_documents(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return sentences.remove_repeated_passages(docs)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of pattern matches, and all spans."""
    found = personal.find_personal_data(table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def documents_with_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document: places of phrases, and blocks that hold most words of a notice."""
    return licences.find_licences(table(spark, folder, "documents"))
