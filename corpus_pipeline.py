"""From raw documents to packed training sequences, one stored table per stage.

``python corpus_pipeline.py FOLDER OUT`` runs the stages over the table
``documents`` of FOLDER and writes the packed sequences to OUT.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrefinery.llm import packing, personal, quality, sentences, simhash
from logrefinery.llm.common import stored, table


def _row() -> Column:
    """Tells documents apart even where ids repeat or are missing."""
    return F.struct(F.col("doc_id"), F.xxhash64("text"))


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the changed text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    named = docs.withColumn("_row", _row())
    kept = quality.judge_documents(named, key="_row").where("kept").select("_row")
    return named.join(kept, "_row", "left_semi").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    named = docs.withColumn("_row", _row())
    groups = simhash.near_duplicates(named, shingle_words=3, max_bits=2, key="_row")
    firsts = stored(groups.where("_row = component_id").groupBy("_row").count(), "first-copies")
    single = named.join(firsts.where("count = 1"), "_row", "left_semi")
    if not firsts.where("count > 1").isEmpty():  # the same row was given more than once
        again = named.join(firsts.where("count > 1"), "_row", "left_semi").dropDuplicates(["_row"])
        single = single.unionByName(again)
    return single.select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those left without any text go."""
    cut = sentences.remove_repeated_passages(docs)
    return _with_length(cut.where("n_removed = 0 OR trim(text) != ''").select(*docs.columns))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_length(personal.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens with their place in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("repeated passages", cut_repeats),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written once and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
