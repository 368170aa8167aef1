"""Span tagging for texts of any length with a character-level BiLSTM-CRF."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.lstm_crf import Network
from millrace.llm.ragged import RaggedArray, positions_within_rows

TRAINING_STEPS = 400

# Each window predicts spans for its core, with a margin of overlapping context on either side.
_CORE, _MARGIN = 448, 32
_WINDOWS_PER_BATCH = 1500
_TRAINING_WIDTH, _TRAINING_BATCH = 72, 48

# The vocabulary is the ASCII characters plus one symbol shared by all non-ASCII characters.
_NOT_ASCII = 128
_PADDING = np.full(_CORE + 2 * _MARGIN, ord("\n"), np.uint8)


class Span(NamedTuple):
    """A labelled range of text, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger: tag 0 is outside; kind ``k`` uses ``2k + 1`` for begin and ``2k + 2`` for inside."""

    kinds: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls, examples: Sequence[Example], steps: int = TRAINING_STEPS, seed: int = 0
    ) -> Self:
        """Train on windows randomly sampled from the examples, which must contain at least one span."""
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        if not kinds:
            raise ValueError("there are no labelled spans to learn from")
        rng = np.random.default_rng(seed)
        prev_tag, next_tag = np.indices((2 * len(kinds) + 1,) * 2)
        transition_mask = (
            (next_tag == 0)
            | (next_tag % 2 == 1)
            | (next_tag == prev_tag)
            | (next_tag == prev_tag + 1)
        )
        network = Network.untrained(_symbol_families(), transition_mask, rng)
        return cls(
            kinds, network.trained(_training_batches(examples, kinds, rng), steps)
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the non-overlapping spans in each full text, sorted by position."""
        symbols = _symbols(texts)
        lengths = symbols.lengths().tolist()
        windows, text_indices, offsets = _windows(symbols)
        candidates = defaultdict(list)
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            for window_index, span, score in self._decode(
                windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            ):
                text_index = text_indices[batch_start + window_index]
                offset = int(offsets[batch_start + window_index])
                start = max(offset + span.start, 0)
                end = min(offset + span.end, lengths[text_index])
                if start < end and span.end > _MARGIN and span.start < _MARGIN + _CORE:
                    candidates[text_index].append((Span(span.kind, start, end), score))
        return [reconcile_spans(candidates.get(row, ())) for row in range(len(symbols))]

    def _decode(self, windows: np.ndarray) -> Iterator[tuple[int, Span, float]]:
        """Yield ``(window index, span, score)``, scoring each span's emissions against the outside tag."""
        emissions = self.network.emissions(np.ascontiguousarray(windows.T))
        paths = self.network.best_tags(emissions)
        for window_index in np.flatnonzero(paths.any(axis=0)):
            tags = paths[:, window_index]
            scores = emissions[:, :, window_index]
            gains = scores[np.arange(len(tags)), tags] - scores[:, 0]
            boundaries = np.union1d(
                np.flatnonzero((tags == 0) | (tags % 2 == 1)), [0, len(tags)]
            )
            for i in np.flatnonzero(tags[boundaries[:-1]]):
                start, end = boundaries[i : i + 2].tolist()
                kind = self.kinds[(tags[start] - 1) // 2]
                yield window_index, Span(kind, start, end), float(
                    gains[start:end].sum()
                )


def reconcile_spans(candidates: Iterable[tuple[Span, float]]) -> list[Span]:
    """Resolve the scored candidate spans from a text's windows into non-overlapping spans.

    Overlapping spans of the same kind refer to the same entity and are merged. Conflicts between
    kinds are resolved by selecting the disjoint spans with the highest total score (weighted
    interval scheduling).
    """
    merged = []
    for span, score in sorted(candidates):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_score = merged.pop()
            uncovered_fraction = max(span.end - prev_span.end, 0) / (
                span.end - span.start
            )
            span = prev_span._replace(end=max(prev_span.end, span.end))
            score = prev_score + uncovered_fraction * score
        merged.append((span, score))

    merged.sort(key=lambda candidate: candidate[0].end)
    ends = [span.end for span, _ in merged]
    best_scores = [0.0]
    for span, score in merged:
        best_scores.append(
            max(best_scores[-1], best_scores[bisect_right(ends, span.start)] + score)
        )
    selected, remaining = [], len(merged)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(merged[remaining - 1][0])
            remaining = bisect_right(ends, selected[-1].start)
        else:
            remaining -= 1
    return selected[::-1]


def _symbols(texts: pa.Array) -> RaggedArray:
    """Encode each text as one vocabulary symbol per code point."""
    utf8 = RaggedArray.of_bytes(texts)
    continuation_indices = np.flatnonzero(utf8.values & 0xC0 == 0x80)
    symbols = np.minimum(np.delete(utf8.values, continuation_indices), _NOT_ASCII)
    return RaggedArray(
        symbols, utf8.offsets - np.searchsorted(continuation_indices, utf8.offsets)
    )


def _symbol_families() -> np.ndarray:
    """Map each symbol to the representative of its character class, whose initial weights it shares."""

    def get_representative(character: str) -> str:
        if character.isdigit():
            return "0"
        if character.isalpha() or not character.isascii():
            return "a"
        return character if character.isprintable() else " "

    return np.array(
        [ord(get_representative(chr(symbol))) for symbol in range(_NOT_ASCII + 1)]
    )


def _windows(symbols: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping windows over all rows, with each window's row index and start offset."""
    window_counts = -(-symbols.lengths() // _CORE)
    parts = [_PADDING[:_MARGIN]]
    for row, length in enumerate(symbols.lengths()):
        parts += symbols.row(row), _PADDING[: -length % _CORE + _MARGIN]
    padded = np.concatenate([*parts, _PADDING])
    text_indices = np.repeat(np.arange(len(symbols)), window_counts)
    starts = np.arange(len(text_indices)) * _CORE + text_indices * _MARGIN
    windows = sliding_window_view(padded, len(_PADDING))[starts]
    return windows, text_indices, positions_within_rows(window_counts) * _CORE - _MARGIN


def _training_batches(
    examples: Sequence[Example], kinds: Sequence[str], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of symbols and tags indefinitely, sampling half of the windows around spans."""
    separators = [
        "\n" * length for length in rng.choice([1, 2, 4, _MARGIN], len(examples))
    ]
    symbols = _symbols(
        pa.array(
            [
                example.text + separator
                for example, separator in zip(examples, separators)
            ]
        )
    )
    stream = np.append(symbols.values, _PADDING[:_TRAINING_WIDTH])
    tags = np.zeros(len(stream), np.intp)
    midpoints = []
    for example, offset in zip(examples, symbols.offsets):
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
            midpoints.append(offset + (start + end) // 2)
    midpoints = np.array(midpoints)
    half_batch = _TRAINING_BATCH // 2
    while True:
        positive_starts = rng.choice(midpoints, half_batch) - rng.integers(
            _TRAINING_WIDTH, size=half_batch
        )
        starts = np.append(positive_starts, rng.integers(len(stream), size=half_batch))
        indices = (np.arange(_TRAINING_WIDTH)[:, None] + starts) % len(stream)
        yield stream[indices], tags[indices]
