"""The corpus operators applied to whole tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.llm import language, line_crf, line_rules, minhash_groups, mixing, ngram_model, packing, page_text, repeats, url_rules, vector_links
from valustream.llm.shared import fold

TOKENIZER = "word_bpe_49k.json"
#: Hosts with paths whose pages a crawl takes or leaves; all others it takes.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def main_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    pages = _table(spark, tables_dir, "pages")
    text = page_text.main_text(pages, page_text.learn_labeller(pages))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is by a word-pair model of nine tenths of the documents."""
    held_out = fold(F.col("doc_id"), 10) == 0
    deleted = fold(F.col("doc_id"), 100) > 90
    role = F.when(held_out, ngram_model.SCORED).when(deleted, ngram_model.DELETED).otherwise(ngram_model.RETAINED)
    return ngram_model.score_texts(_table(spark, tables_dir, "documents"), role).withColumn("held_out", held_out)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that nearly point the same way."""
    return vector_links.similar_vectors(_table(spark, tables_dir, "embeddings"), 0.93)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.identify(docs.select("doc_id", "text"), language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their 3-word shingles."""
    return minhash_groups.near_duplicate_groups(_table(spark, tables_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    cut = repeats.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    placed = mixing.schedule(_table(spark, tables_dir, "documents"), keep=["doc_id", "source"])
    return placed.select("doc_id", "size", "source_size", "target", "taken", "virtual_finish")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is a good one, learned from four fifths of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = _table(spark, tables_dir, "documents")
    field = line_crf.learn_field(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = line_crf.score_quality(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def line_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of each document, and whether it is kept."""
    return line_rules.line_quality(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules allow each page's address, and by which rule."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
