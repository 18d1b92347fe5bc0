"""Corpus jobs over a folder of tables, each as ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm import bpe, decontamination, near_dedup, neighbours, ngram_trie, quality, substring_dedup, token_files, url_filters, warc
from staffscope.llm.tables import held_out, read_table
from staffscope.session import work_dir

# Which sections of the crawl to keep: host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, of which one is kept."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    cut = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    return ngram_trie.train_and_score(documents, held_out("doc_id", 7, 2)).withColumn("held_out", held_out("doc_id", 7, 2))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and check-sum each document's ids."""
    folder = work_dir(spark, "token-files")
    index = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return token_files.checksum(token_files.read_token_files(index, folder))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 4, 2))
    scored = quality.score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    folder = work_dir(spark, "archives")
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(index, folder).drop("payload", "url")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL and by what its host links to."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, url_filters.RULES))
