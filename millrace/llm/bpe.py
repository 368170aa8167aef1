"""Byte-level BPE encoding and decoding, with texts split at forced token boundaries.

A merge cannot span two bytes that are never adjacent in any token. Texts are split at all such
positions and at the boundaries of the pre-tokenizer pattern. The resulting fragments are short and
mostly duplicates, so each distinct fragment is encoded once and the results are concatenated.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from millrace.llm.frames import text_or_empty, with_computed_columns
from millrace.llm.pretokenize import piece_starts
from millrace.llm.ragged import RaggedArray

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Longer fragments are merged with a heap, since the vectorized merge is quadratic in the length.
_LOCK_STEP_BYTES = 64
_REMOVED_TOKEN = -1


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer whose output matches the ``tokenizers`` library.

    As in that library, a special token's string within a text is encoded as that token. An instance
    is about the size of the vocabulary (a few megabytes) and is serialized with every task.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    # Mergeable pairs in rank order, packed as ``left << 32 | right``, and their merged token ids.
    pairs: pd.Index
    merged_ids: np.ndarray
    # Indexed by ``first byte << 8 | second byte``.
    forced_cuts: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_bytes())
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in special_ids.values()
        }

        non_special = RaggedArray.of_bytes(pa.array(id_to_bytes.values(), pa.binary()))
        forced_cuts = np.ones(2**16, bool)
        forced_cuts[
            _byte_pairs(non_special.values)[np.diff(non_special.owners()) == 0]
        ] = False

        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        merges = config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        return cls(
            tokens=RaggedArray.of_bytes(pa.array(tokens, pa.binary())),
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            forced_cuts=forced_cuts,
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        text_bytes = RaggedArray.of_bytes(texts)
        fragments = self.fragments(text_bytes)
        unique_fragments, inverse = fragments.distinct()
        ids = self._encode_fragments(unique_fragments).take(inverse)
        return ids.joined(np.searchsorted(fragments.offsets, text_bytes.offsets))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_idx = np.flatnonzero(
            (ids.values < 0) | (ids.values >= len(self.tokens))
        )
        offsets = ids.offsets - np.searchsorted(unknown_idx, ids.offsets)
        binary = (
            self.tokens.take(np.delete(ids.values, unknown_idx))
            .joined(offsets)
            .to_binary()
        )
        return pa.array(
            [row.decode(errors="replace") for row in binary.to_pylist()], pa.string()
        )

    def fragments(self, texts: RaggedArray) -> RaggedArray:
        """Split the bytes of ``texts`` at every guaranteed token boundary."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.offsets] = True
        special_spans = self._find_special_tokens(texts)
        for start, end in special_spans:
            is_boundary[start] = is_boundary[end] = True
        split_mask = piece_starts(texts.values, is_boundary)
        split_mask[1:-1] |= self.forced_cuts[_byte_pairs(texts.values)]
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        return RaggedArray(texts.values, np.flatnonzero(split_mask))

    def _find_special_tokens(self, texts: RaggedArray) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        present = sorted(
            (tok for tok in self.special_ids if tok in data), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        text_spans = zip(texts.offsets[:-1], texts.offsets[1:])
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def _encode_fragments(self, fragments: RaggedArray) -> RaggedArray:
        """Encode each fragment into a buffer at its byte offset, then drop the unused slots."""
        ids = np.full(len(fragments.values), _REMOVED_TOKEN, np.int32)
        starts = fragments.offsets[:-1]
        lengths = fragments.lengths()
        for token, token_id in self.special_ids.items():
            if (row := fragments.to_binary().index(token).as_py()) >= 0:
                ids[starts[row]], lengths[row] = token_id, 0
        for row in np.flatnonzero(lengths > _LOCK_STEP_BYTES):
            merged = self._merge_with_heap(self.byte_ids[fragments.row(row)].tolist())
            ids[starts[row] : starts[row] + len(merged)], lengths[row] = merged, 0
        self._merge_in_lock_step(self.byte_ids[fragments.values], starts, lengths, ids)
        return RaggedArray(ids, fragments.offsets).where(ids != _REMOVED_TOKEN)

    def _merge_in_lock_step(
        self,
        unmerged: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Encode fragments into ``ids``, batched as one matrix per width, widest first.

        Each row merges its lowest-rank pair and moves to the next narrower matrix. A row with no
        mergeable pair is written to the output.
        """
        initial_ranks = self._ranks(unmerged[:-1], unmerged[1:])
        symbols = unmerged[:0]
        ranks = initial_ranks[:0]
        offsets = starts[:0]
        for width in range(lengths.max(initial=0), 1, -1):
            input_idx = starts[lengths == width][:, None] + np.arange(width)
            offsets = np.append(offsets, input_idx[:, 0])
            symbols = np.append(symbols, unmerged[input_idx]).reshape(-1, width)
            ranks = np.append(ranks, initial_ranks[input_idx[:, :-1]]).reshape(
                -1, width - 1
            )

            best_cols = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(best_cols)), best_cols]
            can_merge = best_ranks < len(self.pairs)
            ids[offsets[~can_merge][:, None] + np.arange(width)] = symbols[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != best_cols[:, None])
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask[:, :-1]]
            offsets = offsets[can_merge]
            best_cols = best_cols[can_merge]
            rows = np.arange(len(best_cols))
            symbol_idx = rows * (width - 1) + best_cols
            rank_idx = rows * (width - 2) + best_cols
            symbols[symbol_idx] = self.merged_ids[best_ranks[can_merge]]
            for shift, has_pair in ((-1, best_cols > 0), (0, best_cols < width - 2)):
                left = symbol_idx[has_pair] + shift
                ranks[rank_idx[has_pair] + shift] = self._ranks(
                    symbols[left], symbols[left + 1]
                )
        single_byte_idx = starts[lengths == 1]
        ids[offsets], ids[single_byte_idx] = symbols, unmerged[single_byte_idx]

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Encode one long fragment using a linked list, merging by rank and then left to right."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or next_idx[left] == end or symbols[left] == _REMOVED_TOKEN:
                return None
            pair = symbols[left] << 32 | symbols[next_idx[left]]
            return self.pairs.get_loc(pair) if pair in self.pairs else None

        heap = sorted(
            (rank, idx) for idx in range(end) if (rank := get_rank(idx)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = int(self.merged_ids[rank]), _REMOVED_TOKEN
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for idx in (prev_idx[left], left):
                if (rank := get_rank(idx)) is not None:
                    heapq.heappush(heap, (rank, idx))
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, unsigned so that unmergeable pairs sort last."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def encode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without adding tokens, truncating or padding.

    Null or empty text yields an empty list, and text of any length is encoded in full. Each input
    row, including duplicates, produces one output row. Other columns are preserved, except that an
    existing ``ids`` column is overwritten. An empty input returns an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts).to_lists()]

    return with_computed_columns(
        df, text_or_empty(), encode_batch, "ids array<int>", drop=["text"]
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped. Other columns are
    handled as in ``encode``.
    """

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [tokenizer.decode(RaggedArray.of_lists(ids))]

    ids = coalesce(array_compact("ids"), array()).cast("array<long>")
    return with_computed_columns(df, ids, decode_batch, "text string", drop=["ids"])


def round_trip(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode as in ``encode``, and decode the ids into a ``decoded`` column in the same pass."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids.to_lists(), tokenizer.decode(ids)]

    schema = "ids array<int>, decoded string"
    return with_computed_columns(
        df, text_or_empty(), round_trip_batch, schema, drop=["text"]
    )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern is supported"
        )
