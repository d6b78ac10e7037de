"""The corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import pyarrow as pa
from tables import write_tables

import corpus_pipeline
from tripmart.llm.common import TEXTS_AT_ONCE, small_batches, write_and_read
from tripmart.llm.source_mix import count_words, training_positions

# Extra columns carry names that the stages use for their own.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, positions string, _places int, _position int"


def made_up_corpus() -> list[tuple]:
    pick = random.Random(9)
    words = [a + b for a in ("sto", "ri", "clou", "pa", "gre", "se", "hou", "li") for b in ("ne", "ver", "ds", "per", "en", "ght")]

    def prose():
        return ". ".join(" ".join(pick.choice(words) for _ in range(9)).capitalize() for _ in range(12)) + "."

    texts = [prose() for _ in range(120)]
    texts += [texts[3], texts[4], None, "", "too short", "# # # $ $ " * 40]
    return [(i, text, "en", "abc"[i % 3], len(text or ""), "x", 1, 2) for i, text in enumerate(texts)]


def test_pipeline_keeps_clean_documents_in_training_order(spark, tmp_path):
    rows = made_up_corpus()
    folder = write_tables(spark, tmp_path, documents=spark.createDataFrame(rows, SCHEMA))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, write_and_read(stage(spark, docs, folder), f"test-{name}")
        if name == "near_duplicates":
            kept = {row.doc_id for row in docs.collect()}
            assert kept <= set(range(120)) and len(kept) > 100
        assert docs.columns == columns or name == "encode"
    # The mix is stored in the order of training, whatever order its files are read in.
    encoded = docs.orderBy("shard", "place").collect()
    assert len(encoded) == before.count()
    files = {}
    for row in before.selectExpr("doc_id", "_metadata.file_name AS file", "_metadata.row_index AS at").collect():
        files[row.file, row.at] = row.doc_id
    assert [row.doc_id for row in encoded] == [files[key] for key in sorted(files)]


def test_unused_documents_come_before_repeats(spark):
    pick = random.Random(1)
    rows = [(i, "word " * pick.choice([3, 40, 700]), "en", "abc"[i % 3], 1, "x", 1, 2) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = training_positions(docs).collect()
    assert docs.select(count_words("text").alias("n")).groupBy().sum().first()[0] == sum(row["size"] for row in found)
    for source in "abc":
        own = [row for row in found if rows[row.doc_id][3] == source]
        taken = sum(row["size"] * len(row.positions) for row in own)
        assert abs(taken - own[0].target) < 0.01 * own[0].target
        if own[0].target < own[0].source_size:
            repeated = [row["size"] for row in own if len(row.positions) > 1]
            unused = [row["size"] for row in own if not row.positions]
            assert not repeated or not unused or min(unused) > max(repeated)


def test_results_of_texts_are_passed_on_in_small_batches():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(2 * TEXTS_AT_ONCE + 1)]})
    parts = list(small_batches(iter([batch, batch.slice(0, 0)])))
    assert [part.num_rows for part in parts] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
