"""Corpus jobs over a folder of tables, each with production parameters over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.llm import (centroids, decontamination, language, main_text, near_duplicates, near_vectors, packing, pii, quality, sharding,
                          token_links, toxicity, url_rules)
from sootcast.llm.store import id_remainder

#: Rules as (host, path, verdict).
URL_RULES = (("com", "/", url_rules.ALLOW), ("example.com", "/en/", url_rules.BLOCK), ("www.example.com", "/en/", url_rules.ALLOW),
             ("net", "/es/", url_rules.BLOCK), ("net", "/fr/", url_rules.BLOCK))
#: From this score on, a text counts as labelled 1.
LEAST_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON text, from ``folder`` or that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_vocabulary(folder: str | None = None) -> str:
    """The JSON text of the tokenizer that packs documents."""
    return vocabulary("word_bpe_49k.json", folder)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of pseudonyms, from spark.sootcast.pseudonymKey; set it wherever results leave the house."""
    return spark.conf.get("spark.sootcast.pseudonymKey", "not a secret")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens, with a checksum of every piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), word_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contaminated_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), size=4, percent=80)


def _with_verdict(scored: DataFrame, folds: int, left_out: int) -> DataFrame:
    return scored.select("doc_id", (id_remainder("doc_id", folds) == left_out).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned on three quarters of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    lexicon = toxicity.fit_lexicon(docs, labels.where(id_remainder("doc_id", 4) != 2))
    return _with_verdict(toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon), 4, 2)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pii.pseudonymise(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL and the rule that gave it."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), least=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(_table(spark, data_dir, "pages"), main_text.fit_chain())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned on two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.fit_profiles(docs.where(id_remainder("doc_id", 3) != 1))
    judged = language.identify_language(docs.select("doc_id", "text"), profiles)
    return judged.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model trained on four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return _with_verdict(quality.score_quality(docs.select("doc_id", "text"), model), 5, 0)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, each with a checksum of its centroid."""
    found = centroids.cluster_vectors(_table(spark, data_dir, "embeddings"), dimension=64, centroids=16, rounds=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document, and the one it would have with one more shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, data_dir, "documents").select("doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = sharding.shard_records(docs, dict.fromkeys(range(shards), 1.0))
    grown = sharding.winning_shard(F.col("doc_id"), dict.fromkeys(range(shards + 1), 1.0))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual the pairs are in the corpus."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(pieces, "rb") as file:
        index = token_links.index_links(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), file.read(), groups=F.sha2("groups", 256))
    scores = token_links.document_scores(index).withColumnRenamed("groups", "groups_sha256")
    return scores.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.col("groups_sha256")).otherwise(""))
