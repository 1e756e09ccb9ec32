"""A training corpus from raw documents, in five stages.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` that works on
everything its predecessor kept; its result is stored and read again before the
next one starts. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.byte_pairs import encode_texts, tokenizer_file
from concordia.llm.quality_trees import fit_quality_model, keep_good
from concordia.llm.shingle_join import one_of_each_group
from concordia.llm.source_mix import mixed_documents
from concordia.llm.storage import written
from concordia.llm.suffix_dedup import without_repeats
from concordia.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule or that the quality trees reject."""
    return keep_good(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document also holds out of the texts."""
    rest = without_repeats(docs)
    return (rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` in ``folder`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
