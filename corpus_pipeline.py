"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before
it kept, and returns a DataFrame.  ``run`` writes each result as Parquet and reads
it again, so a stage is computed once and a lost executor costs one stage at most.
``docs`` must be read straight from Parquet files: a row's place there tells it apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm import mixing, packing, quality, queries, simhash
from shelfplan.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), queries.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, queries.SHINGLE, queries.RADIUS, stored=True)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut off or leave out documents so that each source comes near its target."""
    mixed = mixing.mixed_documents(docs, queries.WEIGHTS, queries.BUDGET, queries.REPEATS, stored=True)
    return mixed.withColumn("n_chars", F.least("n_chars", F.char_length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of one length."""
    return packing.pack_documents(docs, queries.SEQUENCE, queries.END_ID)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
