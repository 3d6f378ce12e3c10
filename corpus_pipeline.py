"""Corpus pipeline: from raw documents to a mixed, tokenised training set.

Each stage takes the session, the documents its predecessor kept, and the folder of the input tables. NULL texts and
texts without words are too short for the first stage; the later ones pass them on as they are. Without documents every
stage gives an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campus_lake.llm import personal_data, quality_rules, sentencepiece_codec, simhash, source_mixing
from campus_lake.sources.lake import shared_root


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule. Rows are judged one by one, with or without a doc_id."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Of rows that repeat its id one stays.
    Documents without an id can't be told apart and stay."""
    groups = simhash.near_duplicates(docs.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id")
    first = docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by placeholders, in every row."""
    return personal_data.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated towards the target source weights, in random order. Rows with one doc_id, or none, are repeated
    alike."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each row; a NULL text has none."""
    return sentencepiece_codec.encode_documents(docs, sentencepiece_codec.load_codec())


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`. Each result is written under the shared folder and read again, so a
    stage starts from files and a lost executor repeats part of one stage only."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
