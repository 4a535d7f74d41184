"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the last return
the columns of ``documents``; what a stage drops or cuts, later stages never see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.llm import line_crf, minhash_groups, mixing, packing, queries, repeats
from valustream.llm.shared import written

#: A document stays if its chance of being good is at least this.
LEAST_QUALITY = 0.3


#: Columns that the operators read.
READ = ("doc_id", "text", "source")


def _bare(docs: DataFrame) -> DataFrame:
    """Documents with all columns that no operator reads in one, so that names can't clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, *([F.struct(*others).alias("_others")] if others else []))


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result on :func:`_bare`."""
    columns = [F.col(f"`{c}`") if c in READ else F.col(f"_others.`{c}`").alias(c) for c in docs.columns]
    return result.select(*columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, accepts.

    Repeated rows are judged alike.  Null and empty texts get the share of good labels as their chance.
    """
    field = line_crf.learn_field(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _restored(line_crf.score_quality(_bare(docs), field).where(F.col("score") >= LEAST_QUALITY), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Repeated rows become one.  Documents without words or without a doc_id stay.
    """
    return _restored(minhash_groups.without_near_duplicates(_bare(docs)), docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go.

    Letters that a passage covers only in part stay whole.  Null, empty and short texts stay as they are.
    """
    cut = repeats.without_repeats(_bare(docs), PASSAGE_BYTES, whole_letters=True)
    changed = cut.where("n_removed = 0 OR n_removed < n_bytes").withColumn(
        "text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string")))
    return _counted(_restored(changed, docs))


#: About 50 words; passages this long that repeat are cut from all documents but the first.
PASSAGE_BYTES = 240


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources mixed to their target weights; a document can occur twice or be cut short.

    Null sources form a source of their own.  Documents without words have no part in the mix.
    """
    return _counted(_restored(mixing.mix(_bare(docs)), docs))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids.

    Repeated rows are packed as often as they occur; a null or empty text is its end token alone.
    """
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
