"""One query per operator over the input tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    context_mixing,
    exact_search,
    license_scan,
    mixture,
    packing,
    repetition,
    simhash,
    token_alignment,
    token_counts,
    token_files,
)
from skyledger.llm.staging import shared_folder


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence wordings in each document, with coverage and spans."""
    return license_scan.license_report(_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack_documents(_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, sf_dir), path, _tokenizer("word_bpe_49k.json"))
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-frequency and context-mixing scores; every tenth document by hash is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return context_mixing.model_scores(_documents(spark, sf_dir), held_out)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of repetition and the verdict on each document."""
    docs = _documents(spark, sf_dir)
    return docs.select("doc_id", repetition.quality_report("text").alias("report")).select("doc_id", "report.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    return simhash.near_duplicate_groups(_documents(spark, sf_dir))


def token_totals(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    counted = _documents(spark, sf_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixture.mixed_sizes(_documents(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth one, by inner product in steps of 1/256.

    Vectors that are null, or hold a null or a component that isn't finite, take no part.
    """
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", scaled.alias("vector"))
    found = exact_search.top_matches(vectors, "id % 50 = 0", 5, "vec_id")
    return found.withColumnRenamed("id", "vec_id")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and in how many documents."""
    return token_alignment.alignment_report(_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
