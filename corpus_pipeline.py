"""Prepare a text corpus for training: filter, remove near copies and benchmark leaks, pseudonymise, pack.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/path/to/tables")

The folder holds ``documents``, ``labels`` (quality of some documents) and ``benchmark``.
Each stage takes the documents that the one before it kept, with all their columns, and
its result is stored before the next one begins, so a lost executor costs no more than
the stage at work. Every stage keeps its operator's results for null, empty and repeated
rows and for empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.llm import decontamination, near_duplicates, packing, pii, quality
from sootcast.llm.queries import LEAST_SCORE, pseudonym_key, word_vocabulary
from sootcast.llm.store import stored


def _free_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    return max(docs.columns, key=len) + "_"


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored so that each row keeps a number of its own, and that column's name."""
    name = _free_name(docs)
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. Empty ones get the labels' mean and stay if most labels are good."""
    score = _free_name(docs)
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, score).where(F.col(score) >= LEAST_SCORE).drop(score)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies keep the row with the smallest id, one without an id only if none has any.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    rows, row = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, id_column=row).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.col(row).alias("row"))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, each row by its own text."""
    rows, row = _numbered(docs)
    leaks = decontamination.contaminated_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=row)
    return rows.join(leaks.select(row).distinct(), row, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pii.pseudonymise(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the pieces of the training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
