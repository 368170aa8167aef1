import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from millrace.llm.deobfuscation import CharacterModel
from millrace.llm.frames import (
    bounded_sample,
    split_batches,
    text_or_empty,
    with_computed_columns,
)
from millrace.llm.kd_tree import KdTree
from millrace.llm.ragged import RaggedArray
from millrace.llm.span_tagger import Example, Span, SpanTagger
from millrace.llm.toxicity import ToxicityModel
from tests.llm.support import create_documents_df, add_conflicting_columns
from tests.support import multiset, rows


def test_ragged_array_slicing_selection_and_concatenation():
    texts = RaggedArray.of_bytes(pa.array(["skipped", "ab", "", "c", "ab"])[1:])
    unique_texts, inverse_indices = texts.distinct()
    assert unique_texts.take(inverse_indices).to_binary().to_pylist() == [
        b"ab",
        b"",
        b"c",
        b"ab",
    ]
    assert texts.where(texts.values != ord("a")).to_binary().to_pylist() == [
        b"b",
        b"",
        b"c",
        b"b",
    ]
    assert texts.joined(np.array([0, 0, 3, 4])).to_binary().to_pylist() == [
        b"",
        b"abc",
        b"ab",
    ]


def test_split_batches_limits_block_size_without_splitting_texts():
    batch = pa.record_batch([pa.array(["aa", None, "bb", "c" * 20, "d"])], ["text"])
    blocks = [
        block["text"].to_pylist()
        for block in split_batches([batch, batch[:0]], block_bytes=4)
    ]
    assert blocks == [["aa", None, "bb"], ["c" * 20], ["d"]]


def test_computed_columns_replace_same_name_columns_and_preserve_others(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(1, "abc"), (None, None)]), "Size", "content", "a.b"
    )
    result_df = with_computed_columns(
        docs_df, text_or_empty(), lambda texts: [pc.utf8_length(texts)], "size long"
    )
    assert result_df.columns == ["doc_id", "text", "content", "a.b", "size"]
    assert rows(result_df) == multiset(
        (1, "abc", "content", "a.b", 3), (None, None, "content", "a.b", 0)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), 100))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100
    assert rows(bounded_sample(spark.range(3).union(spark.range(3)), 100)) == multiset(
        (0,), (1,), (2,)
    )


def test_models_unpickle_without_package_installed(tokenizer, tmp_path):
    models = [
        tokenizer,
        ToxicityModel(CharacterModel(np.zeros(1)), pd.Index([]), np.zeros(0), 0.0),
        SpanTagger.fit([Example("a b", [Span("word", 0, 1)])], steps=1),
        KdTree.build(np.zeros((1, 1)), 1),
    ]
    code = "import pickle, sys; sys.modules['millrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", code], input=cloudpickle.dumps(models), check=True
    )
