"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of the input
tables) and returns a DataFrame; its result is written as Parquet and read again as
the next step's documents. All steps but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.mixture import mix_sources
from skyledger.llm.packing import pack_documents, packed_sequences
from skyledger.llm.repetition import quality_report
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.staging import staged


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short texts and texts full of repeats, symbols or capitals."""
    return docs.where(quality_report(docs["text"])["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents until each source has its share of the words."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(pack_documents(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
