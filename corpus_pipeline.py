"""The corpus pipeline: from raw documents to token ids, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.boilerplate import drop_boilerplate_lines
from starload.llm.byte_bpe import encode_documents, read_ranks
from starload.llm.mixing import REST, WEIGHTS, mix_sources
from starload.llm.near_duplicates import near_duplicates
from starload.llm.quality import keep_good
from starload.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learnt on the labels in ``sf_dir``."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of them."""
    return drop_boilerplate_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``place`` in the mix, sorted by it.

    The sources' target weights hold until the first source runs out.
    """
    return mix_sources(docs.drop("place"), WEIGHTS, REST).sort("place").select("document.*", "place")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, and whether they decode to its text, sorted by ``place``.

    Partitions are even ranges of places, since a plain sort would encode twice to find its ranges.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    end = (docs.agg(F.max("place")).first()[0] or 0) + 1
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = encode_documents(docs, ranks, confirm=True).select(
        "document.doc_id", "document.source", "document.lang",
        F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", "exact", "document.place")
    return (found.repartitionById(parts, F.expr(f"cast(place * {parts} div {end} as int)"))
            .sortWithinPartitions("place"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", unique_documents),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
