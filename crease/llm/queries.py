"""The operators applied to the tables of a landing folder.

Each function takes a SparkSession and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, and returns one row per
input row (or per piece or match of it) with compact columns.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import katz, manifest, mixing, order, packing, phrases, quality, repeats, repetition, search, simhash, urls, warc
from crease.llm.storage import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int, number: int) -> Column:
    """True for the documents that a model must not learn from: one part of so many, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == number, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good, by a model that four fifths of the labels teach."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = quality.fit_on(docs, table(spark, folder, "labels").filter(~held_out(5, 0)))
    return quality.score_documents(docs, field).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return (mixing.take_shares(stored(sizes, "document-sizes"), F.col("size"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    groups = simhash.group_documents(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages that stand elsewhere too are cut."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               F.sha2("rest", 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the rules keep it."""
    found = repetition.measure(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        repetition.base_failed().alias("base_failed"), repetition.kept().alias("kept"),
                        "n_repeat_chars", "longest_repeat")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read those back, and report each page's record."""
    chunks = warc.read_archives(warc.write_archives(table(spark, folder, "pages")))
    revisit = F.col("record_type") == "revisit"
    return chunks.filter("is_last").select(
        F.col("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("size_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", "refers_to", (F.col("chunk") + 1).alias("chunks"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    found = search.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by a language model that four fifths of the documents teach."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out(5, 1).alias("held_out"))
    model = katz.train(docs.filter(~F.col("held_out")))
    return katz.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences in a seeded training order; one row per slot."""
    return order.write_order(table(spark, folder, "documents"), tokenizer_definition())


def lower_ascii(text: Column) -> Column:
    """A-Z taken as a-z, all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree, and whether its witness exposes a changed copy of it.

    The copy has its text in lower case where 5 divides the checksum of the
    document's id, and is the document itself elsewhere.
    """
    def leaf(text: Column) -> Column:
        return manifest.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    records = table(spark, folder, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(chosen, leaf(lower_ascii(F.col("text")))).alias("changed"))
    found = manifest.build_manifest(records, F.col("source"), F.col("doc_id"), F.col("leaf"))
    copy = F.coalesce("record.changed", "leaf")
    return found.select(
        F.col("record.doc_id").alias("doc_id"), "leaf", "subroot", "root",
        manifest.siblings_digest(F.col("steps")).alias("proof_sha256"),
        manifest.folded(copy, F.col("steps")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language whose words seek each other most."""
    scored = phrases.score_phrases(table(spark, folder, "documents"))
    return phrases.best_phrases(scored, 2000).select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


# Host, path and verdict of the rules for pages.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow or block each page's URL, and which of them decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), F.col("url"), rules).select(
        F.col("record.page_id").alias("page_id"), "host", "path", "rule", "verdict")
