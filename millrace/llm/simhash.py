"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Fingerprints follow Charikar (2002). The search follows Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from millrace.functions.binding import typed_literal
from millrace.llm.frames import text_or_empty, with_computed_columns
from millrace.operators.graph import connected_components
from millrace.operators.insert_only import packed, unpack_rows
from millrace.operators.joins import (
    broadcast_if_small,
    join_group_summary,
    split_by_bloom_filter,
    union_by_name,
)
from millrace.session import ScratchTables, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_ALL_BITS = -1
_SIGN_BIT = -(2**63)
_BITS = (_SIGN_BIT, *(1 << position for position in reversed(range(63))))
_BUCKET_KEYS = ["free", "bucket"]
_EDGES_PER_TASK = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every ``doc_id, text`` row.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the document's connected component, including its own.
    Texts are fingerprinted in full, regardless of length.

    Null or blank text has fingerprint zero and is matched like any other. Duplicate rows and ids
    are preserved. A row with a null id still connects other rows; its ``component_id`` is null only
    if every id in its component is null. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    fingerprints_df = materialize(
        _with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    )
    representatives_df = _find_representatives(
        fingerprints_df, col("doc_id"), max_distance
    )
    return join_group_summary(
        fingerprints_df, representatives_df, "fingerprint"
    ).select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the minimum id is kept, with nulls ordered last. Ties on id are broken by row
    content, so the result does not depend on input order.

    A Bloom filter built from the rows to drop lets nearly all other rows pass through during the
    scan. Only the possible matches are shuffled for an exact check.
    """
    # A single scalar key lets the deduplication window and the join share one shuffle of the texts.
    dedup_key = concat_ws("/", col("doc_id").cast("string"), F.hex(xxhash64("text")))
    priority = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", dedup_key.alias("identity")
    )
    keyed_df = docs.select(priority.alias("priority"), "text")
    with ScratchTables() as scratch:
        keyed_df = scratch.save(_with_fingerprint(keyed_df, shingle_words))
        representatives_df = _find_representatives(
            keyed_df, col("priority"), max_distance
        )
        keep_keys_df = representatives_df.select("leader.identity").distinct()
        drop_keys_df = materialize(
            keyed_df.select("priority.identity").exceptAll(keep_keys_df)
        )
    candidates_df, passthrough_df = split_by_bloom_filter(
        packed(docs, dedup_key.alias("identity")), drop_keys_df, ["identity"]
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        to_json(col("packed").dropFields("text"))
    )
    deduped_df = candidates_df.withColumn(
        "copy", row_number().over(dedup_window)
    ).where("copy = 1")
    return unpack_rows(passthrough_df).union(
        unpack_rows(deduped_df.join(keep_keys_df, "identity", "left_semi"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    scratch: ScratchTables,
    max_bucket_rows: int = 256,
) -> DataFrame:
    """Find all ``source > target`` pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    The bits are split into segments, and each fingerprint is indexed in one bucket per segment. By
    the pigeonhole principle, close fingerprints are even closer in at least one segment, so each
    fingerprint probes a small Hamming ball around each of its buckets and verifies the full
    distance of the candidates.

    Buckets larger than ``max_bucket_rows`` are never scanned. Their entries and probes are
    re-bucketed on the remaining ``free`` bits until no bucket is oversized. An edge is emitted once
    per segment that finds it. The result reads from tables in ``scratch``.
    """
    index_df = fingerprints_df.select(
        lit(_ALL_BITS).cast("long").alias("free"), col("fingerprint").alias("target")
    )
    probes_df = index_df.selectExpr("free", "target AS source", "target AS probe")
    masks, edge_dfs = [_ALL_BITS], []
    while masks:
        index_df, probes_df = _bucket_by_segment(
            index_df, probes_df, masks, max_distance
        )
        bucket_sizes_df = index_df.groupBy(*_BUCKET_KEYS).count()
        oversized_df = scratch.save(
            bucket_sizes_df.where(col("count") > max_bucket_rows).select(*_BUCKET_KEYS)
        )
        masks = [row.free for row in oversized_df.select("free").distinct().collect()]
        oversized_df = broadcast_if_small(oversized_df)
        within_distance = _hamming_distance("source", "target") <= max_distance
        candidates_df = probes_df.join(
            index_df.join(oversized_df, _BUCKET_KEYS, "left_anti"), _BUCKET_KEYS
        )
        edge_dfs.append(
            candidates_df.where(within_distance & (col("source") > col("target")))
        )
        index_df = index_df.join(oversized_df, _BUCKET_KEYS, "left_semi")
        probes_df = probes_df.join(oversized_df, _BUCKET_KEYS, "left_semi")
        if masks:
            index_df, probes_df = (
                scratch.save(df.hint("rebalance")) for df in (index_df, probes_df)
            )
    return union_by_name(*edge_dfs).select("source", "target")


def _with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in encoded_texts], pa.int64()
            )
        ]

    return with_computed_columns(
        docs, text_or_empty(), compute_fingerprints, "fingerprint long", drop=["text"]
    )


def _find_representatives(
    fingerprints_df: DataFrame, priority: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row ``count`` and its component's representative.

    The representative (``leader``) is the minimum ``priority`` in the component. Identical
    fingerprints are collapsed into one node first, so duplicates add no search cost.
    """
    row_count = count("*").alias("count")
    with ScratchTables() as scratch:
        nodes_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(priority).alias("name"), row_count.alias("copies")
        )
        nodes_df = scratch.save(nodes_df.hint("rebalance"))
        edges_df = scratch.save(find_hamming_edges(nodes_df, max_distance, scratch))
        partitioned_edges_df = edges_df.repartition(
            edges_df.count() // _EDGES_PER_TASK + 1
        )
        roots_df = connected_components(
            partitioned_edges_df.mapInArrow(_contract_local_edges, edges_df.schema)
        )
        roots_df = broadcast_if_small(roots_df.toDF("fingerprint", "root"))
        components_df = nodes_df.join(roots_df, "fingerprint", "left")
        components_df = components_df.withColumn(
            "root", coalesce("root", "fingerprint")
        )
        representatives_df = scratch.save(
            components_df.groupBy("root").agg(F.min("name").alias("leader"), row_count)
        )
        joined_df = join_group_summary(components_df, representatives_df, "root")
        return materialize(
            joined_df.selectExpr("fingerprint", "copies AS count", "leader")
        )


def _bucket_by_segment(
    index_df: DataFrame, probes_df: DataFrame, masks: list[int], max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Assign index entries and probes a ``bucket`` for every segment of their free bits.

    The probe steps depend only on the masks and the distance, so they are embedded in the query
    plan as a literal, indexed by mask and then by the number of bits a probe has already flipped.
    """
    num_segments = max(2, max_distance // 2 + 1)
    flip_budgets = range(max_distance, -1, -1)
    steps_by_mask = {
        mask: [[*_probe_steps(mask, num_segments, budget)] for budget in flip_budgets]
        for mask in masks
    }
    steps = typed_literal(
        steps_by_mask, "map<string, array<array<struct<rest: long, flip: long>>>>"
    )
    steps = steps[col("free").cast("string")]
    bucketed_index_df = index_df.select(
        "target", explode(array_distinct(steps[0]["rest"])).alias("free")
    )
    bucketed_index_df = bucketed_index_df.withColumn("bucket", _bucket("target"))
    bucketed_probes_df = (
        probes_df.select(
            "source", "probe", inline(get(steps, _hamming_distance("source", "probe")))
        )
        .selectExpr("rest AS free", "source", "probe ^ flip AS probe")
        .withColumn("bucket", _bucket("probe"))
    )
    return bucketed_index_df, bucketed_probes_df.where(col("bucket") < col("source"))


def _probe_steps(
    mask: int, num_segments: int, distance: int
) -> Iterator[dict[str, int]]:
    """Yield each set of bits to ``flip`` in each segment of ``mask``, with the remaining mask as ``rest``.

    The sum of ``radius + 1`` over all segments exceeds ``distance``, so a value outside every
    segment's Hamming ball cannot be within ``distance``.
    """
    bits = [bit for bit in _BITS if bit & mask]
    for segment in range(num_segments):
        segment_bits = bits[
            len(bits)
            * segment
            // num_segments : len(bits)
            * (segment + 1)
            // num_segments
        ]
        radius = (distance - segment) // num_segments
        for num_flips in range(radius + 1):
            for flipped_bits in combinations(segment_bits, num_flips):
                yield {"rest": mask & ~sum(segment_bits), "flip": sum(flipped_bits)}


def _bucket(value_col: str) -> Column:
    """Return the smallest signed integer that matches ``value_col`` outside the ``free`` bits."""
    fixed_bits = col(value_col).bitwiseAND(bitwise_not("free"))
    return fixed_bits.bitwiseOR(col("free").bitwiseAND(lit(_SIGN_BIT)))


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the minimum node of its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch([nodes, nodes[roots]], ["source", "target"])
