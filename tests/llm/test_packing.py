from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest

from millrace.llm import packing, queries
from millrace.sources.tables import create_local_dataframe, read_dataset
from tests.llm.support import create_documents_df, random_text, add_conflicting_columns
from tests.support import multiset, get_sample_data_dir


def best_fit_decreasing(lengths, capacity):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_validated_sequence_lengths(packed_rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return sorted(sequence_lengths.values())


def generate_expected_chunks(library, docs, capacity):
    for doc_id, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    rng = Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 25)), k=300)
    sequence_lengths = Counter()
    for run in packing.plan_runs(Counter(lengths), 40):
        for chunk_index in range(run.pieces):
            sequence_lengths[
                run.first_sequence + chunk_index // run.per_sequence
            ] += run.length
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(lengths, 40)


def test_plan_stays_small_for_billions_of_chunks():
    rng = Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    runs = packing.plan_runs(histogram, 2048)
    assert len(runs) < 10_000
    assert sum(run.pieces for run in runs) == sum(histogram.values())


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(
    spark, tokenizer, library
):
    long_text = random_text(Random(2), 3000)
    boundary_docs = [(100 + count, " a" * count) for count in (14, 15, 16, 31)]
    edge_case_docs = [
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, edge_case_docs + boundary_docs),
        "piece",
        "length",
        "ids",
    )
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs_df, tokenizer, capacity=16), capacity=16
    )

    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == multiset(
        *generate_expected_chunks(library, edge_case_docs + boundary_docs, 16)
    )
    assert get_validated_sequence_lengths(packed_rows) == best_fit_decreasing(
        [row.length for row in packed_rows], 16
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 11 + 1, 4) AS length"
    )
    chunks_df = add_conflicting_columns(
        chunks_df, "rank", "run", "slice", "digest", "count", "offset"
    )
    rows_a, rows_b = (
        packing.pack_chunks(chunks_df.repartition(n), 12).collect() for n in (1, 5)
    )
    assert sorted(rows_a) == sorted(rows_b)
    assert {row[2:7] for row in rows_a} == {("rank", "run", "slice", "digest", "count")}
    assert get_validated_sequence_lengths(rows_a) == best_fit_decreasing(
        [row.length for row in rows_a], 12
    )


def test_empty_input_produces_no_chunks(spark, tokenizer):
    assert packing.pack_chunks(
        packing.chunk_documents(create_documents_df(spark, []), tokenizer)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_chunks(
            create_local_dataframe(spark, [(length,)], "length long"), 8
        )


def test_sample_data_manifest_lists_every_chunk(spark, library):
    sample_dir = get_sample_data_dir("sf0.001")
    docs = (
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    manifest = queries.packed_chunks(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], crc32(chunk[4]))
        for chunk in generate_expected_chunks(library, docs, 2048)
    ]
    assert sorted(row[:5] for row in manifest) == sorted(expected)
    assert get_validated_sequence_lengths(manifest) == best_fit_decreasing(
        [row.length for row in manifest], 2048
    )
