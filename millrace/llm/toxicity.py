"""Toxicity scoring for text normalized by ``deobfuscation``.

The score comes from a logistic regression over word and word-prefix features of the deobfuscated
text. Predictive features are selected from labelled data; there is no built-in word list.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode_outer,
    get,
    log,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from millrace.functions.binding import bind_once
from millrace.llm.deobfuscation import BLOCK_BYTES, CharacterModel, deobfuscate_texts
from millrace.llm.frames import (
    bounded_sample,
    split_batches,
    unique_column_name,
    text_or_empty,
    with_computed_columns,
)
from millrace.llm.logistic import fit_logistic, sigmoid
from millrace.llm.ragged import RaggedArray, positions_within_rows
from millrace.session import ScratchTables

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_FEATURES = 20_000

_STEM_BYTES = (4, 5, 6, 7, 8)
_HASH_BASE = np.uint64(0x100000001B3)
# Feature selection thresholds: minimum toxic-to-clean frequency ratio and minimum G statistic.
_MIN_LIFT = 4
_MIN_SIGNIFICANCE = 12
# Term frequency cap: further occurrences of a feature in one text do not affect the score.
_MAX_FEATURE_REPEATS = 4
_PENALTY = 0.1
_SKETCH_HASHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus logistic regression weights for the selected features."""

    characters: CharacterModel
    features: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_features = _features_present(self.characters.restore(texts), self.features)
        weight_sums = np.bincount(
            text_features.owners(),
            self.weights[text_features.values],
            len(text_features),
        )
        return sigmoid(weight_sums + self.bias)


def fit_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on ``doc_id, text`` rows and ``doc_id, toxic`` labels of 0 or 1.

    The character model is fitted on all documents. The classifier is fitted on at most
    ``max_examples`` labelled ids, sampled by hash, and keeps at most ``max_features``; these limits
    bound how much data is broadcast and collected.

    Labels with a null id or value are ignored, and an id with conflicting labels counts as toxic.
    If an id has several texts, the lexicographically smallest is used. Without toxic examples, the
    model classifies no text as toxic.
    """
    char_model = CharacterModel.fit(docs)
    with ScratchTables() as scratch:
        examples_df = deobfuscate_texts(
            _sample_examples(docs, labels, max_examples), char_model
        )
        examples_df = scratch.save(examples_df.drop("text"))
        duplicate_ids_df = broadcast(
            scratch.save(_find_near_duplicate_ids(examples_df.where("toxic = 1")))
        )
        examples_df = examples_df.join(duplicate_ids_df, "doc_id", "left_anti").select(
            "toxic", "restored"
        )
        feature_counts = _select_features(examples_df, max_features)
        features, targets = _collect_features(examples_df, feature_counts.index)
    # Add the empty text as an extra non-toxic example.
    features = RaggedArray.of_lengths(features.values, [*features.lengths(), 0])
    targets = np.append(targets, 0)
    weights, bias = fit_logistic(
        features, targets, len(feature_counts), _PENALTY, _prior_weights(feature_counts)
    )
    return ToxicityModel(char_model, feature_counts.index, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``output_col``, computed solely from the full ``text``.

    Null or empty text scores the same as any text with no selected features. All rows, including
    duplicates, keep their other columns; an existing ``output_col`` is overwritten. Empty input
    returns an empty DataFrame.
    """

    def compute_scores(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(texts))]

    return with_computed_columns(
        docs,
        text_or_empty(),
        compute_scores,
        f"{output_col} double",
        block_bytes=BLOCK_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with all columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id, toxic, text`` for a sample of at most ``limit`` labelled ids."""
    valid_labels_df = labels.dropna(subset=["doc_id", "toxic"])
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_df = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(valid_labels_df, limit)), "doc_id"
    )
    return sampled_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _find_near_duplicate_ids(examples_df: DataFrame) -> DataFrame:
    """Return ids whose bottom-k MinHash sketch shares two or more hashes with sketches of smaller ids.

    These are excluded from training; otherwise every rare word in a heavily duplicated text would
    appear predictive.
    """

    def hash_shingles(words: Column) -> Column:
        return transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )

    hashes = sort_array(
        array_distinct(bind_once(split("restored", " "), hash_shingles))
    )
    min_hashes = F.slice(hashes, 1, _SKETCH_HASHES)
    sketches_df = examples_df.select("doc_id", explode_outer(min_hashes).alias("hash"))
    min_ids_df = sketches_df.groupBy("hash").agg(F.min("doc_id").alias("first"))
    shared_hashes_df = sketches_df.join(broadcast(min_ids_df), "hash").where(
        "first < doc_id"
    )
    return (
        shared_hashes_df.groupBy("doc_id").count().where("count >= 2").select("doc_id")
    )


def _prior_weights(feature_counts: pd.DataFrame) -> np.ndarray:
    """Compute prior weights favouring features common in toxic texts and almost absent from clean ones.

    Insults tend to co-occur, so without a prior each would get too little weight to classify a
    short text on its own.
    """
    odds = (feature_counts["toxic"] + 1) / (feature_counts["clean"] + 8)
    return 3 * np.clip(np.log(odds.to_numpy()), 0, 1)


def _select_features(examples_df: DataFrame, limit: int) -> pd.DataFrame:
    """Select the features most associated with toxic texts by G-test, with their per-class counts."""
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    toxic_total = class_counts.get(1, 0) + 1
    clean_total = class_counts.get(0, 0) + 1
    toxic_count = col("toxic")
    clean_count = col("clean")
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)

    def compute_g_term(observed: Column, class_total: int) -> Column:
        return when(
            observed > 0, observed * log(observed / (pooled_rate * class_total))
        ).otherwise(0)

    g_statistic = 2 * (
        compute_g_term(toxic_count, toxic_total)
        + compute_g_term(clean_count, clean_total)
    )
    selected_df = (
        examples_df.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(toxic_count / toxic_total >= _MIN_LIFT * clean_count / clean_total)
        .where(g_statistic >= _MIN_SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "feature")
        .limit(limit)
    )
    return selected_df.toArrow().to_pandas().set_index("feature")


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in toxic and clean texts, per block."""
    for block in split_batches(batches, BLOCK_BYTES):
        word_features, word_ids = _hash_word_features(block["restored"])
        feature_ids, hashes = pd.factorize(word_features.values)
        text_features = _group_features_by_text(
            RaggedArray(feature_ids, word_features.offsets), word_ids, repeats=1
        )
        is_toxic = block["toxic"].to_numpy()[text_features.owners()]
        ids_by_class = (text_features.values[is_toxic == label] for label in (1, 0))
        counts = (np.bincount(ids, minlength=len(hashes)) for ids in ids_by_class)
        yield pa.record_batch([hashes, *counts], ["feature", "toxic", "clean"])


def _collect_features(
    examples_df: DataFrame, vocabulary: pd.Index
) -> tuple[RaggedArray, np.ndarray]:
    """Collect the examples' features and labels to the driver, in an order independent of partitioning."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [_features_present(texts, vocabulary).to_lists()]

    features_df = with_computed_columns(
        examples_df,
        col("restored"),
        extract_features,
        "found array<int>",
        drop=["restored"],
    )
    table = (
        features_df.withColumn("order", xxhash64("toxic", "found"))
        .toArrow()
        .sort_by("order")
    )
    return (
        RaggedArray.of_lists(table["found"].combine_chunks()),
        table["toxic"].to_numpy(),
    )


def _features_present(texts: pa.Array, vocabulary: pd.Index) -> RaggedArray:
    """Return the ``vocabulary`` indices of the features present in each deobfuscated text."""
    word_features, word_ids = _hash_word_features(texts)
    feature_ids = vocabulary.get_indexer(word_features.values)
    return _group_features_by_text(
        RaggedArray(feature_ids, word_features.offsets).where(feature_ids >= 0),
        word_ids,
        _MAX_FEATURE_REPEATS,
    )


def _hash_word_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the hashes of each distinct word and its prefixes, and each deobfuscated text's word ids."""
    text_bytes = RaggedArray.of_bytes(texts)
    word_starts = np.append(0, np.flatnonzero(text_bytes.values == ord(" ")) + 1)
    words, word_ids = RaggedArray(text_bytes.values, word_starts).distinct()

    positions = positions_within_rows(words.lengths())
    powers = np.cumprod(np.full(positions.max(initial=0) + 1, _HASH_BASE))
    sums = np.cumulative_sum(words.values * powers[positions], include_initial=True)
    prefix_hashes = (
        sums[1:] - np.repeat(sums[words.offsets[:-1]], words.lengths())
    ).view(np.int64)
    is_feature = np.isin(positions + 1, _STEM_BYTES) | (words.values == ord(" "))
    word_features = RaggedArray(prefix_hashes, words.offsets).where(is_feature)
    return word_features, RaggedArray(
        word_ids, np.searchsorted(word_starts, text_bytes.offsets)
    )


def _group_features_by_text(
    word_features: RaggedArray, word_ids: RaggedArray, repeats: int
) -> RaggedArray:
    """Return the feature ids of each text's words, capped at ``repeats`` occurrences per feature."""
    text_features = word_features.take(word_ids.values).joined(word_ids.offsets)
    pairs = np.sort(text_features.owners() << 32 | text_features.values)
    lagged_pairs = np.append(np.full(repeats, -1), pairs)[: len(pairs)]
    return RaggedArray(pairs & 0xFFFFFFFF, text_features.offsets).where(
        pairs != lagged_pairs
    )
