"""The whole way from documents to packed sequences, and the columns that queries return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import queries
from tests.conftest import data_dir

CLASHING = ["component_id", "fingerprint", "root", "score", "quality", "rest", "n_bytes", "n_removed", "n_spans", "source_size",
            "target", "taken", "copy", "size", "key", "runs"]


def test_documents_keep_columns_named_like_those_that_stages_add(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == docs.columns and kept.count() > 20, name
        assert kept.filter(F.array_contains(F.array(*[F.col(c) != F.concat(F.lit(c), "doc_id") for c in CLASHING]), True)).isEmpty(), name
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}


@pytest.mark.parametrize("name, table, columns", [
    ("language_model_scores", "documents", "doc_id held_out n_tokens n_known train_tokens base_score score"),
    ("repetition_rules", "documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    ("near_copy_groups", "documents", "doc_id fingerprint component_id"),
    ("archived_pages", "pages", "page_id payload_bytes payload_digest record_type refers_to"),
    ("document_quality", "documents", "doc_id held_out score predicted"),
    ("mixed_sources", "documents", "doc_id size source_size target taken"),
    ("repeated_passages", "documents", "doc_id n_bytes n_removed n_spans kept_sha256")])
def test_queries_return_a_row_per_row(spark, name, table, columns):
    folder = data_dir("sf0.001")
    found = getattr(queries, name)(spark, folder)
    key = columns.split()[0]
    assert set(columns.split()) <= set(found.columns)
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(
        r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect())
