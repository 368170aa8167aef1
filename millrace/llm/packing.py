"""Best-fit packing of documents into training sequences, planned from a length histogram.

Histogram-based planning follows Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Splitting only oversized documents follows Ding et al., "Fewer
Truncations Improve Language Modeling" (2024). Token ids are stored as ``binary``, encoded as
little-endian uint32.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.names import quoted
from millrace.llm.bpe import ByteBpe
from millrace.llm.frames import (
    content_hash,
    split_batches,
    unique_column_name,
    text_or_empty,
)
from millrace.llm.ragged import RaggedArray, positions_within_rows
from millrace.session import materialize
from millrace.sources.tables import create_local_dataframe

CAPACITY = 2048
END_OF_DOCUMENT = 0

_MIN_SLICES = 64
_ROWS_PER_SLICE = 100_000


class Run(NamedTuple):
    """Slots for ``pieces`` equal-length chunks across consecutive, equally full sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = CAPACITY,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are
    split, and every chunk after the first is full. Null or empty text yields one chunk containing
    ``eos_id``. Duplicate rows and rows with a null id are processed normally. Other columns are
    ignored.
    """
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([docs.select("doc_id").schema[0], *chunk_fields])

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_ids, texts = batch.columns
            tokens = tokenizer.encode(texts)
            doc_lengths = tokens.lengths() + 1
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            chunk_idx = positions_within_rows(counts)
            ends = doc_lengths[doc_idx] - capacity * (counts[doc_idx] - 1 - chunk_idx)
            starts = np.maximum(ends - capacity, 0)
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype("<u4")
            ids = (
                RaggedArray.of_lengths(ids, ends - starts).to_binary().cast(pa.binary())
            )
            columns = [
                doc_ids.take(doc_idx),
                chunk_idx.astype(np.int32),
                starts,
                ends - starts,
                ids,
            ]
            yield pa.record_batch(columns, schema.names)

    return docs.select("doc_id", text_or_empty()).mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit decreasing on ``length``.

    Only the length histogram is collected to the driver. Each chunk is joined to its planned slot
    by its rank among chunks of the same length. Ranks are based on a row hash, so the result is
    independent of input order, and duplicate rows each get a slot.

    Existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives empty output.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be between 1 and {capacity}")

    rank_col = unique_column_name(chunks, "rank")
    run_col = unique_column_name(chunks, "run")
    schema = ", ".join(f"{name} long" for name in Run._fields)
    runs = create_local_dataframe(
        chunks.sparkSession, plan_runs(histogram, capacity), schema
    )
    num_buckets = max(
        _MIN_SLICES, max(histogram.values(), default=0) // _ROWS_PER_SLICE
    )
    run = col(run_col)
    slot_idx = col(rank_col) - run.first_rank
    join_condition = (
        (col("length") == run.length) & (slot_idx >= 0) & (slot_idx < run.pieces)
    )
    return (
        _rank_within_length(chunks, rank_col, num_buckets)
        .join(broadcast(runs.select(struct("*").alias(run_col))), join_condition)
        .select(
            *map(quoted, chunks.columns),
            (run.first_sequence + floor(slot_idx / run.per_sequence)).alias(
                "sequence_id"
            ),
            (run.first_offset + slot_idx % run.per_sequence * run.length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and ``pieces`` metadata.

    Each aggregation group is bounded by the sequence length.
    """
    chunk = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        aggregate("all", lit(b""), lambda acc, x: concat(acc, x.ids)).alias("ids"),
        transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan a best-fit decreasing packing from a histogram of chunk lengths.

    Sequences with the same contents so far are grouped and filled in one step. Each length adds
    at most two groups, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths,
    so the bound on the plan size depends on the capacity, not on the number of chunks.
    """
    # Each group is (remaining capacity, first sequence id, number of sequences).
    groups = [(capacity, 0, sum(histogram.values()))]
    runs = []
    for length, count in sorted(histogram.items(), reverse=True):
        packed = 0
        while packed < count:
            free, first_seq, num_seqs = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free // length, count - packed)
            num_used = min(num_seqs, (count - packed) // per_seq)
            runs.append(
                Run(
                    length,
                    packed,
                    num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            packed += num_used * per_seq
            insort(groups, (free - per_seq * length, first_seq, num_used))
            if num_used < num_seqs:
                insort(groups, (free, first_seq + num_used, num_seqs - num_used))
    return runs


def _rank_within_length(
    chunks: DataFrame, rank_col: str, num_buckets: int
) -> DataFrame:
    """Add a zero-based rank within each length, salting the window partition to avoid skew."""
    hash_col = unique_column_name(chunks, "digest")
    salt_col = unique_column_name(chunks, "slice")
    salted = chunks.withColumn(hash_col, content_hash(chunks))
    salted = salted.withColumn(salt_col, pmod(hash_col, lit(num_buckets)))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy(salt_col)) - col(
        "count"
    )
    offsets = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, offset.alias(rank_col))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", salt_col).orderBy(hash_col)) - 1
    )
    return salted.join(offsets, ["length", salt_col]).withColumn(
        rank_col, col(rank_col) + local_rank
    )
