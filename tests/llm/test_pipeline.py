"""Tests for the corpus pipeline. All insults and personal data are synthetic."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from millrace.llm.frames import BATCH_BYTES_SETTING, BLOCK_BYTES, use_small_batches
from millrace.sources.tables import create_local_dataframe
from tests.llm.support import random_text, add_conflicting_columns
from tests.support import multiset, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, data_dir, docs, labels):
    df = create_local_dataframe(
        spark, [(*doc, None, "web", None) for doc in docs], DOCUMENTS_SCHEMA
    )
    df = add_conflicting_columns(df, "score", "fingerprint", "spans", "length")
    df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    rng = Random(1)
    clean = [(doc_id, random_text(rng, 40)) for doc_id in range(200)]
    toxic = [
        (doc_id, f"{random_text(rng, 30)} idiot moron") for doc_id in range(200, 240)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(240)]
    toxic.append((300, f"1d10t {random_text(rng, 30)} m o r o n"))
    edge_cases = [
        (301, None),
        (None, "a text without an id"),
        (302, random_text(rng, 5000)),
    ]
    duplicates = [(303, clean[0][1].upper()), clean[1], (304, "")]
    pii_docs = [(305, "a letter to kim@example.org again")]
    data_dir = write_data_dir(
        spark, tmp_path, clean + toxic + edge_cases + duplicates + pii_docs, labels
    )

    final_docs = [*clean, *edge_cases, (305, "a letter to [EMAIL] again")]
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = (
        clean + edge_cases + duplicates + pii_docs,
        clean + edge_cases + pii_docs,
        final_docs,
    )
    for (name, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.schema == source_df.schema
        assert rows(docs_df, "doc_id", "text") == multiset(*expected)

    assert rows(docs_df, "n_chars") == multiset(
        *((text and len(text),) for _, text in final_docs)
    )
    assert len(rows(docs_df, "source", "score", "fingerprint", "spans", "length")) == 1
    token_ids = {
        doc_id: np.array([*library.encode(text or "").ids, 0], "<u4")
        for doc_id, text in final_docs
    }
    segments = pack(spark, docs_df, data_dir).collect()
    assert sum(row.length for row in segments) == sum(map(len, token_ids.values()))
    for row in segments:
        assert (
            row.ids
            == token_ids[row.doc_id][row.start : row.start + row.length].tobytes()
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


@pytest.mark.parametrize("chosen", ["1m", None])
def test_uses_small_batches_unless_batch_size_is_configured(spark, chosen):
    spark.conf.unset(BATCH_BYTES_SETTING)
    if chosen:
        spark.conf.set(BATCH_BYTES_SETTING, chosen)
    use_small_batches(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == (chosen or str(BLOCK_BYTES))
