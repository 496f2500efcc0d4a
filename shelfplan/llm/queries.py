"""Each operator over a whole table of documents, pages or vectors, with the parameters used in production."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm import (
    extract, interpolation, mixing, neighbours, packing, phrases, quality, simhash, token_files, urls, vector_groups, warc,
)
from shelfplan.session import work_dir

#: A document is good from this score on.
GOOD = 0.3
SHINGLE, RADIUS = 4, 4
SAME_VECTOR = 0.93
SEQUENCE, END_ID = 1024, 2
WEIGHTS, BUDGET, REPEATS = (5, 2, 1), 1.5, 2
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(doc_id: Column) -> Column:
    """One of five folds of the documents, by a checksum of their id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = quality.learn_quality(docs, labels.where(_fold(F.col("doc_id")) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its url and the urls it redirects to or names as canonical."""
    pages = _table(spark, sf_dir, "pages")
    return urls.judge_urls(pages.select("page_id", "url"), urls.page_links(pages), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "reason")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"), SHINGLE, RADIUS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    mix = mixing.mix_sources(_table(spark, sf_dir, "documents"), WEIGHTS, BUDGET, REPEATS)
    return mix.groupBy("row_id", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("row_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), SEQUENCE, END_ID)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and report what they hold."""
    folder = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, sf_dir, "pages"), folder, date="2024-12-29T00:00:00Z")
    return warc.read_payloads(spark, folder).select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), warc.page_of(F.col("refers_to")).alias("refers_to"), "complete")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract.extract_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among the vectors of each label, and which vector of each group is kept."""
    groups = vector_groups.near_vectors(_table(spark, sf_dir, "embeddings"), SAME_VECTOR)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of each document; a fifth of the documents is held out from learning."""
    held_out = _fold(F.col("doc_id")) == 1
    scores = interpolation.score_texts(_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document to binary files, and look each document up by its id."""
    docs = _table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_documents(docs, folder, END_ID)
    return token_files.read_documents(spark, folder, docs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most strongly bound phrases of each language, of two to five words and a hundred occurrences."""
    return phrases.collocations(_table(spark, sf_dir, "documents"), least=100, top=2000)
