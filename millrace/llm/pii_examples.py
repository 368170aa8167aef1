"""Synthetic PII training examples for an unlabelled corpus.

Corpus snippets are labelled with the regex patterns, then augmented with synthetic values. These
include PII in formats the regexes match, PII in formats they miss, and non-PII hard negatives.
"""

import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

import pyarrow as pa

from millrace.llm.pii_patterns import find_pattern_spans
from millrace.llm.span_tagger import Example, Span

# Templates per PII kind. "#" is a digit, "%" a hex digit, "^" an uppercase letter or digit,
# "B" a number up to 255, "W" a word, "N" a mailbox name, "H" a hostname, "T" a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "N@H.T",
        "N@H.T",
        "N @ H.T",
        "N[at]H[dot]T",
        "N [at] H [dot] T",
        "N(at)H.T",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "0## #### ####",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##.",
    "####",
    "######",
    "#.#.",
    "#.##.#",
    "$#,###.##",
    "####-##-##",
    "##/##/####",
    "##:##:##",
    "(####)",
    "[##]",
    "###-###",
    "@W",
    "(W)",
    "H.T",
    "www.H.T",
    "https://H.T/W",
    "W.W",
    "W=%%%%%%%%%%%%%%%%%%",
    '"%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%"',
    "^^^^^^^^^^^^^^^^",
)


def generate_synthetic_examples(
    snippets: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, each with one injected value; a third are hard negatives."""
    rng = Random(seed)
    snippets = list(snippets) or [""]
    labelled = zip(snippets, find_pattern_spans(pa.array(snippets), checksums=False))
    return [
        _inject_value(text, spans, rng)
        for text, spans in islice(cycle(labelled), count)
    ]


def _inject_value(text: str, spans: list[Span], rng: Random) -> Example:
    kind = rng.choice([*_PII_TEMPLATES, None, None])
    words = re.findall("[A-Za-z]+", text)
    value = _generate_value(
        rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)), words, rng
    )
    insertion = value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    boundaries = (0, *(match.end() for match in re.finditer(r"\s", text)))
    offset = rng.choice(
        [pos for pos in boundaries if not any(s.start < pos < s.end for s in spans)]
    )
    shifts = (len(insertion) if s.start >= offset else 0 for s in spans)
    shifted_spans = [
        Span(s.kind, s.start + shift, s.end + shift) for s, shift in zip(spans, shifts)
    ]
    injected_spans = [Span(kind, offset, offset + len(value))] if kind else []
    return Example(
        text[:offset] + insertion + text[offset:], shifted_spans + injected_spans
    )


def _generate_value(template: str, words: Sequence[str], rng: Random) -> str:
    def generate_word() -> str:
        if words and rng.random() < 0.5:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "B": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "W": generate_word,
        "N": lambda: _generate_value(
            rng.choice(("W", "W.W", "W_W", "W##", "W.##")), words, rng
        ),
        "H": lambda: _generate_value(
            rng.choice(("W", "W", "W-W", "W.W", "W#.W")), words, rng
        ),
        "T": lambda: rng.choice(("com", "org", "net", "edu", "de", "io")),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
