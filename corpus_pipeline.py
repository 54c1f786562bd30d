"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, source_dir)``.  :func:`run` writes
every stage's result as Parquet and hands the stored rows to the next one, so
a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm import jobs, line_dedup, mixing, sentencepiece, simhash, toxicity
from recurwise.sources.store import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.keep_clean(docs, jobs.toxicity_model(spark, source_dir), jobs.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Long lines that at least five documents share stay in one of them."""
    return line_dedup.apply_bitmaps(docs, line_dedup.repeated_line_bitmaps(docs, min_chars=40, min_docs=5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays: the one with the smallest id.

    Repeated rows of it go too, but another text under the same id stays, as
    do rows without an id, which can't be told apart.
    """
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("__id")).distinct()
    one_each = docs.join(kept, F.col("doc_id") == F.col("__id")).withColumn("__text", F.xxhash64("text"))
    one_each = one_each.dropDuplicates(["__id", "__text"]).drop("__id", "__text")
    return one_each.unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents are left out or repeated until the sources have their target shares."""
    return mixing.mix(docs, weights=(5, 2, 1), max_repeat=3)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, token_ids`` of every text in the mix."""
    return sentencepiece.encode(docs, sentencepiece.load(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; results are kept in a new folder of the cluster's shared one."""
    out = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
