"""Noisy-channel deobfuscation of words such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Each input character may be kept, replaced with a letter it resembles, or deleted. These candidates
form a lattice. Viterbi decoding finds the lowest-cost path under the channel model plus a character
language model of the corpus. Costs are negative log probabilities, in nats.

The output consists of lowercase words, each followed by one space; punctuation is a word break.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import split_batches, text_or_empty, with_computed_columns
from millrace.llm.ragged import RaggedArray, positions_within_rows

# Maps digits, symbols and Cyrillic letters to the Latin letters they are substituted for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
}

# Smaller than the default block size, since deobfuscation uses a lot of temporary memory per byte.
BLOCK_BYTES = 3 * 2**19

# Channel model: the cost of each type of obfuscation.
_HOMOGLYPH_COST = 1.5
_DOUBLING_COST = 6.0
_ELONGATION_COST = 1.0
_SPACING_COST = 0.5
_INSERTED_PUNCTUATION_COST = 6.0
# Clean text rarely has word breaks without whitespace, or consecutive one-letter words.
_IRREGULAR_BREAK_COST = 3.0

# Language model symbols: a word break, a-z, any digit, and four buckets for other letters.
_BREAK, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_NUM_SYMBOLS = 32
_CONTEXT_LENGTH = 3
_NUM_STATES = _NUM_SYMBOLS**_CONTEXT_LENGTH

_BLANK, _NOTHING = ord(" "), 0
# The soft hyphen and zero-width characters.
_INVISIBLE = re.compile(r"[\xad\u200b-\u200d\u2060\ufeff]")
_MAX_SEGMENT_LENGTH = 256


@dataclass(frozen=True)
class CharacterModel:
    """A within-word character 4-gram language model. It takes 4 MB regardless of corpus size."""

    costs: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit on all character 4-grams in ``text``. If there are none, the model is uniform."""
        counts_df = df.select(text_or_empty()).mapInArrow(
            _count_ngrams, "gram long, n double"
        )
        ngrams, totals = counts_df.groupBy("gram").agg(F.sum("n")).toArrow().columns
        counts = np.zeros(_NUM_STATES * _NUM_SYMBOLS)
        counts[ngrams.to_numpy()] = totals.to_numpy()
        return cls.of_counts(counts)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing (1991)."""
        probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
        for context_length in range(_CONTEXT_LENGTH + 1):
            freqs = counts.reshape(
                -1, _NUM_SYMBOLS**context_length, _NUM_SYMBOLS
            ).sum(axis=0)
            num_types = np.maximum(np.count_nonzero(freqs, axis=1, keepdims=True), 1)
            backoff = np.tile(probs, (len(freqs) // len(probs), 1))
            probs = (freqs + num_types * backoff) / (
                freqs.sum(axis=1, keepdims=True) + num_types
            )
        costs = -np.log(probs).astype(np.float32).ravel()
        # Consecutive word breaks collapse into one, so repeats have zero cost.
        costs[_BREAK] = 0
        return cls(costs)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text."""
        units, ids = _distinct_units(texts)
        decoded = _decode(_Lattice.of_units(units), self.costs)
        restored = _to_utf8(
            RaggedArray(decoded, units.offsets).where(decoded != _NOTHING)
        )
        return (
            restored.take(ids.values)
            .joined(ids.offsets)
            .to_binary()
            .view(pa.large_string())
        )


def deobfuscate_texts(df: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``, the deobfuscated ``text``; it is empty if ``text`` is null or has no words."""

    def restore_batch(texts: pa.Array) -> list[pa.Array]:
        return [model.restore(texts)]

    return with_computed_columns(
        df, text_or_empty(), restore_batch, "restored string", block_bytes=BLOCK_BYTES
    )


@dataclass(frozen=True)
class _Lattice:
    """Decoding candidates for a sequence of characters.

    Every character has a ``literal`` candidate. Each ambiguous position, listed in ``doubtful``,
    has a row of candidates in ``readings``, with the literal one first. The corresponding ``costs``
    are infinite for candidates that do not apply.
    """

    literal: np.ndarray
    doubtful: np.ndarray
    readings: np.ndarray
    costs: np.ndarray

    @classmethod
    def of_units(cls, units: RaggedArray) -> Self:
        observed = units.values
        literal = _literal(units.values)
        is_sep = literal == _BLANK
        is_letter = ~np.isin(_symbols(literal), (_BREAK, _DIGIT))
        is_end = np.zeros(len(observed), bool)
        is_end[units.offsets[1:] - 1] = True
        # A unit without letters is a number or a separator line, not an obfuscated word.
        letter_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_letter), units.offsets)
        )
        in_word = np.repeat(letter_counts > 0, units.lengths())
        is_homoglyph = np.isin(observed, [*map(ord, HOMOGLYPHS)]) & in_word
        is_repeat = (observed == np.roll(observed, 1)) & (is_letter | is_homoglyph)
        is_inner_sep = (
            is_sep & ~(is_end | np.roll(is_end, 1) | np.roll(is_end, -1)) & in_word
        )
        is_gap = is_sep & ~is_homoglyph
        is_isolated = ~is_gap & np.roll(is_gap, 1) & np.roll(is_gap, -1)

        idx = np.flatnonzero(is_homoglyph | is_repeat | is_inner_sep)
        candidates = np.full((len(idx), 4), _NOTHING, np.uint32)
        costs = np.full(candidates.shape, np.inf, np.float32)
        candidates[:, 0] = literal[idx]
        costs[:, 0] = _IRREGULAR_BREAK_COST * (is_inner_sep[idx] & ~is_sep[idx + 1])
        costs[:, 1] = np.select(
            [
                is_repeat[idx] & is_repeat[idx - 1],
                is_repeat[idx] & is_repeat[idx + 1],
                is_repeat[idx],
                is_inner_sep[idx] & is_isolated[idx - 1] & is_isolated[idx + 1],
                is_inner_sep[idx],
            ],
            [
                0,
                _ELONGATION_COST,
                _DOUBLING_COST,
                _SPACING_COST,
                _INSERTED_PUNCTUATION_COST,
            ],
            np.inf,
        )
        glyph_rows = np.flatnonzero(is_homoglyph[idx])
        for glyph, letters in HOMOGLYPHS.items():
            rows = glyph_rows[observed[idx[glyph_rows]] == ord(glyph)]
            cols = slice(2, 2 + len(letters))
            candidates[rows, cols], costs[rows, cols] = [
                *map(ord, letters)
            ], _HOMOGLYPH_COST
        return cls(literal, idx, candidates, costs)


def _decode(lattice: _Lattice, model_costs: np.ndarray) -> np.ndarray:
    """Return the candidate chosen for each character on the lowest-cost path.

    All paths converge at an unambiguous word break or after three unambiguous letters, so only the
    segments between those points are searched, each independently. Segments longer than
    ``_MAX_SEGMENT_LENGTH`` are split into chunks, each of which uses the preceding literal
    characters as its initial context.
    """
    symbols = _symbols(lattice.literal)
    needs_search = np.zeros(len(symbols), bool)
    needs_search[lattice.doubtful] = True
    next_idx = lattice.doubtful
    for _ in range(_CONTEXT_LENGTH):
        next_idx = next_idx + 1
        needs_search[next_idx] = True
        next_idx = next_idx[symbols[next_idx] != _BREAK]
    search_idx = np.flatnonzero(needs_search)
    starts = np.flatnonzero(np.diff(search_idx, prepend=-2) > 1)
    steps = (
        positions_within_rows(np.diff(starts, append=len(search_idx)))
        % _MAX_SEGMENT_LENGTH
    )

    candidates = np.repeat(
        lattice.literal[search_idx, None], lattice.readings.shape[1], axis=1
    )
    costs = np.full(candidates.shape, np.inf, np.float32)
    costs[:, 0] = 0
    ambiguous_rows = np.searchsorted(search_idx, lattice.doubtful)
    candidates[ambiguous_rows], costs[ambiguous_rows] = lattice.readings, lattice.costs

    starts = np.flatnonzero(steps == 0)
    states = _encode_ngrams(symbols)[search_idx[starts]] // _NUM_SYMBOLS
    best_cols = _viterbi(_symbols(candidates), costs, starts, states, model_costs)
    decoded = lattice.literal.copy()
    decoded[search_idx] = candidates[np.arange(len(search_idx)), best_cols]

    emitted_idx = np.flatnonzero(decoded != _NOTHING)
    is_space = decoded[emitted_idx] == _BLANK
    decoded[emitted_idx[is_space & np.roll(is_space, 1)]] = _NOTHING
    return decoded


def _viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    states: np.ndarray,
    model_costs: np.ndarray,
) -> np.ndarray:
    """Run Viterbi decoding on a batch of segments and return the best column for each row.

    Segment ``i`` begins at row ``starts[i]`` with initial model state ``states[i]``.
    """
    is_last = np.zeros(len(symbols), bool)
    is_last[starts - 1] = True
    rows = starts
    totals = np.zeros(len(starts), np.float32)
    active, trellis = np.arange(len(starts)), []
    while len(active):
        parents, cols = np.nonzero(np.isfinite(costs[rows[active]]))
        parents = active[parents]
        rows = rows[parents]
        emitted = symbols[rows, cols]
        ngrams = states[parents] * _NUM_SYMBOLS + emitted
        totals = (
            totals[parents]
            + costs[rows, cols]
            + np.where(emitted < 0, 0, model_costs[ngrams])
        )
        states = np.where(
            emitted < 0, states[parents], ngrams % _NUM_STATES * (emitted != _BREAK)
        )

        # Keep only the lowest-cost path to each state, and to the end of each segment.
        state_keys = rows * _NUM_STATES + np.where(is_last[rows], 0, states)
        order = np.lexsort((totals, state_keys))
        best = order[np.diff(state_keys[order], prepend=-1) > 0]
        trellis.append((rows[best], cols[best], parents[best]))
        active = np.flatnonzero(~is_last[rows[best]])
        rows = rows[best] + 1
        states = states[best]
        totals = totals[best]

    best_cols = np.zeros(len(symbols), np.intp)
    path_idx = active
    for rows, cols, parents in reversed(trellis):
        path_idx = np.append(path_idx, np.flatnonzero(is_last[rows]))
        best_cols[rows[path_idx]] = cols[path_idx]
        path_idx = parents[path_idx]
    return best_cols


def _distinct_units(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the distinct units as lowercase code points, and each text as a row of unit ids.

    A unit is a token, or a run of single-character tokens, with a trailing space appended. Units
    are independent of each other, so each distinct unit is processed only once.
    """
    data = RaggedArray.of_bytes(texts)
    starts = _unit_starts(data)
    raw_units, unit_ids = RaggedArray(data.values, starts).distinct()
    sanitized = np.maximum(raw_units.values, _BLANK)
    lines = np.insert(sanitized, raw_units.offsets[1:], ord("\n")).tobytes().decode()
    lines = _INVISIBLE.sub("", unicodedata.normalize("NFKC", lines)).lower()

    code_points = RaggedArray.of_code_points([lines]).values
    code_points = code_points[
        (code_points != _BLANK) | (np.roll(code_points, -1) > _BLANK)
    ]
    offsets = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
    units = RaggedArray(np.maximum(code_points, _BLANK), offsets)
    return units, RaggedArray(unit_ids, np.searchsorted(starts, data.offsets))


def _unit_starts(texts: RaggedArray) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the end offset of the last."""
    data = np.append(texts.values, np.uint8(_BLANK))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[texts.offsets] = True
    is_space = data <= _BLANK
    starts = np.flatnonzero(is_boundary | (~is_space & np.roll(is_space, 1)))

    # Ignore one trailing punctuation mark when detecting single-character tokens.
    next_idx = starts + np.searchsorted(
        [0, 0xC0, 0xE0, 0xF0], data[starts], side="right"
    )
    next_idx += np.isin(data.take(next_idx, mode="clip"), list(b".,;:!?"))
    is_single_char = (is_space | is_boundary).take(next_idx, mode="clip") & ~is_space[
        starts
    ]
    return starts[is_boundary[starts] | ~(is_single_char & np.roll(is_single_char, 1))]


def _literal(code_points: np.ndarray) -> np.ndarray:
    """Keep letters, combining marks and digits, and replace everything else with a space."""
    lookup = np.bincount(code_points).astype(np.uint32)
    for code in np.flatnonzero(lookup):
        lookup[code] = code if unicodedata.category(chr(code))[0] in "LMN" else _BLANK
    return lookup[code_points]


def _symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to language model symbols, with -1 for a deletion."""
    lookup = (
        _OTHER_LETTERS + np.arange(code_points.max(initial=128) + 1, dtype=np.int32) % 4
    )
    lookup[ord("a") : ord("z") + 1] = range(1, 27)
    lookup[ord("0") : ord("9") + 1] = _DIGIT
    lookup[_BLANK], lookup[_NOTHING] = _BREAK, -1
    return lookup[code_points]


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols of the same word into one integer."""
    ngrams, in_word = symbols.copy(), True
    for lag in range(1, _CONTEXT_LENGTH + 1):
        prev_symbols = np.roll(symbols, lag) * in_word
        ngrams += prev_symbols * _NUM_SYMBOLS**lag
        in_word = prev_symbols != _BREAK
    return ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_STATES * _NUM_SYMBOLS)
    for block in split_batches(batches, BLOCK_BYTES):
        units, unit_ids = _distinct_units(block.column(0))
        weights = np.repeat(
            np.bincount(unit_ids.values, minlength=len(units)), units.lengths()
        )
        counts += np.bincount(
            _encode_ngrams(_symbols(_literal(units.values))), weights, len(counts)
        )
    counts[_BREAK] = 0
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch([ngrams, counts[ngrams]], ["gram", "n"])


def _to_utf8(code_points: RaggedArray) -> RaggedArray:
    text = code_points.values.astype("<u4").tobytes().decode("utf-32-le")
    data = np.frombuffer(text.encode(), np.uint8)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return RaggedArray(data, char_offsets[code_points.offsets])
