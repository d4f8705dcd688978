"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  The tables folder is there for stages that need other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.llm import exact, language, mixing, packing, simhash
from chorus.llm.queries import (MAX_BITS, MAX_EPOCHS, SEQUENCE_LENGTH, SHINGLE_WORDS, SOURCE_WEIGHTS, documents,
                                tokenizer_path)
from chorus.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents without a language: no text or no letters."""
    model = language.train(docs.where(~language.held_out("doc_id")))
    return docs.where(language.language("text", model)["lang_pred"] != language.UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=SHINGLE_WORDS, radius=MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return mixing.mix(docs, weights=SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(), SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table, each written and read again; return the last result."""
    docs, folder = documents(spark, tables_dir), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
