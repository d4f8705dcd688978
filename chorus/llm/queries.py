"""The training-data operators over the documents, pages and embeddings tables of a folder.

Each query takes ``(spark, tables_dir)`` and returns one row per input row, or
per piece or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import (alignment, archives, exact, html, language, lines, manifest, mixing, packing, quality, simhash,
                        topk, urls)
from chorus.llm.shared import in_small_batches
from chorus.session import run_dir
from chorus.sources.tables import table_path

SEQUENCE_LENGTH = 4096
SHINGLE_WORDS, MAX_BITS = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
NEIGHBOURS, QUERY_STEP = 5, 50
GOOD_SCORE = 0.3
URL_RULES = [
    urls.Rule(urls.ALLOW, "com"), urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"), urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "pages"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record in ZIP packages and list the records as read back."""
    packages = archives.write_archives(pages(spark, root), run_dir(spark, "archives"))
    page_id = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) AS bigint)")
    return archives.read_records(packages, payload=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "url")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(documents(spark, root), tokenizer_path(), SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; every fifth document is kept from training."""
    docs = documents(spark, root)
    model = language.train(docs.where(~language.held_out("doc_id")))
    return (docs.select("doc_id", language.held_out("doc_id").alias("held_out"), language.language("text", model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score", "p.ambiguous"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier one has."""
    return lines.drop_repeated_runs(documents(spark, root)).select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best other vectors for every fiftieth one, by integer inner product."""
    vectors = topk.quantised(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding")
    return topk.top_k(vectors, vectors.where(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_copies(documents(spark, root), shingle=SHINGLE_WORDS, radius=MAX_BITS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    counted = mixing.mix_counts(documents(spark, root), weights=SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)
    return counted.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                          "source", "copies")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact.find_copies(documents(spark, root))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    return urls.judge_urls(pages(spark, root), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return (in_small_batches(pages(spark, root)).select("page_id", "url", html.main_text_column("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; every fifth document is kept from training."""
    docs = documents(spark, root)
    labels = spark.read.parquet(table_path(root, "labels"))
    model = quality.train(docs.where(~language.held_out("doc_id")), labels)
    return (in_small_batches(docs)
            .select("doc_id", language.held_out("doc_id").alias("held_out"), quality.quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof of being in the dataset, with one tree per language and one over the languages.

    To show that a proof finds changed rows, documents whose id's CRC-32 is
    divisible by 7 are presented with one character more in ``n_chars``.
    """
    def leaf(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = documents(spark, root).select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), "doc_id", leaf(F.col("n_chars")).alias("digest"),
        F.when(changed, leaf(F.col("n_chars").cast("bigint") + 1)).alias("presented"))
    trees = manifest.build_manifest(rows, "doc_id")
    dataset = manifest.build_manifest(
        trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("root").alias("digest")), "language")
    root = dataset.roots().first()
    proofs = trees.proofs(dataset.proofs().select(F.col("language").alias("tree"), F.col("proof").alias("above")))
    checked = manifest.check_proofs(F.coalesce("presented", "digest"), F.col("proof"))
    return (proofs.withColumn("checked", checked).withColumn("root", F.lit(root and root["root"]).cast("string"))
            .select("doc_id", F.col("digest").alias("leaf"), F.col("tree_root").alias("subroot"), "root",
                    F.col("checked.siblings").alias("proof_sha256"), F.col("checked.root").alias("folded_root"),
                    (F.col("checked.root") == F.col("root")).alias("verified")))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return alignment.align_tokens(documents(spark, root), tokenizer_path("byte_bpe_50k.json"),
                                  tokenizer_path("piece_bpe_32k.model"))
