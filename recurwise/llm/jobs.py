"""The operators applied to whole tables: functions of ``(spark, source_dir)``.

``source_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, ...),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm import code_search, language_model, line_dedup, line_rules, mixing, sentencepiece, sharding, simhash, token_counts, toxicity, vector_search

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.3
#: E-mail addresses and telephone-like numbers.
PERSONAL = r"[\w.+-]{1,64}+@[\w-]+\.[\w.-]+|\+?\b\d[\d ()-]{6,}\d"


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _id_remainder(divisor: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents, a quarter of which are held out to measure it."""
    labels = _read(spark, source_dir, "labels")
    return toxicity.fit(_read(spark, source_dir, "documents"), labels, usable=_id_remainder(4) != 2)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of being toxic, and whether its label was held out of training."""
    scored = toxicity.score(_read(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def piece_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them gives the text back."""
    model = sentencepiece.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return sentencepiece.encode(_read(spark, source_dir, "documents"), model, verify="round_trip")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, source_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses as copies, and a digest of the text that stays."""
    docs = _read(spark, source_dir, "documents")
    kept = line_dedup.apply_bitmaps(
        docs.select("doc_id", "text"), line_dedup.repeated_line_bitmaps(docs, min_chars=40, min_docs=5), counts=("n_lines", "n_dropped")
    )
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    plan = mixing.plan_mix(_read(spark, source_dir, "documents"), weights=(5, 2, 1), max_repeat=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards whose document counts differ by one at most, equal texts together where they fit."""
    placed = sharding.balanced_shards(_read(spark, source_dir, "documents"), shards=40)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability by a model of all documents but a held-out seventh."""
    found = language_model.score(_read(spark, source_dir, "documents"), learn_from=_id_remainder(7) != 2)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), *columns)


def nearest_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth embedding, the ten others whose sign bits differ least."""
    codes = _read(spark, source_dir, "embeddings").select("vec_id", code_search.sign_code(F.col("embedding")).alias("code"))
    found = code_search.nearest_codes(codes, F.col("vec_id") % 20 == 0, k=10)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("int").alias("bits_apart"))


def masked_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's tokens before and after its e-mail addresses and telephone numbers are masked."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS), "rb") as f:
        ranks = f.read()
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_counts.recount(token_counts.masking_edits(docs, PERSONAL, "[masked]"), ranks)
    return counted.select("doc_id", "n_tokens", "n_tokens_edited", "chars_encoded_again")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth embedding, its ten nearest others by Euclidean distance."""
    return vector_search.nearest(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality figures, and whether enough of it is left once its failing lines are gone."""
    return line_rules.measure(_read(spark, source_dir, "documents"))
