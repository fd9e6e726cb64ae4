"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each is written as Parquet to the shared
folder and read again, so a lost executor never costs more than one stage.
All stages but the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import mixing, packing, quality, repeats, simhash
from crease.llm.queries import held_out, table, tokenizer_definition
from crease.llm.storage import small_batches, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the line classifier rejects."""
    small_batches(spark)
    return quality.keep_good(docs, table(spark, folder, "labels").filter(~held_out(5, 0)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return simhash.drop_near_copies(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand elsewhere too."""
    small_batches(spark)
    return repeats.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its share asks."""
    small_batches(spark)
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_near_copies),
    ("repeated-passage removal", drop_repeats),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents of the folder that pass the stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
