r"""Vectorized pre-tokenization for byte-level BPE.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Each
split depends on only a few neighbouring characters, so array operations can find all splits in a
batch of texts.
"""

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_OUTSIDE_CLASS = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _SPACE: r"\S+"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def piece_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a pre-token.

    ``boundaries`` marks where matching restarts, such as between texts. Both masks have one more
    element than ``data`` to represent the end position.
    """
    classes = _byte_classes(data)
    starts = boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1])
    starts[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    starts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], start=1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1] = False
        starts[matches + len(contraction)] = True
    return starts


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_lookup = _classify(np.arange(256)).tobytes()
    classes = np.frombuffer(bytearray(data).translate(byte_lookup), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        positions = lead_positions[widths == width]
        code_points = data[positions].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[positions + offset] & 0x3F
        code_point_lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(code_point_lookup)
        code_point_lookup[unique_code_points] = _classify(unique_code_points)
        classes[positions + np.arange(width)[:, None]] = code_point_lookup[code_points]
    return classes


def _classify(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, whose Unicode version differs from Python's."""
    characters = "".join(map(chr, code_points))
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, negated_pattern in _OUTSIDE_CLASS.items():
        members = Replace(Regex(negated_pattern), "").normalize_str(characters)
        classes[np.isin(code_points, [ord(member) for member in members])] = char_class
    return classes
