"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A character-level BiLSTM-CRF also scans the full text to catch
what they miss, such as ``name [at] host [dot] org``, national phone numbers and mistyped cards.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_instr,
    substring,
)

from millrace.functions.names import quoted
from millrace.llm.frames import bounded_sample, text_or_empty, with_computed_columns
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.pii_patterns import find_pattern_spans
from millrace.llm.span_tagger import TRAINING_STEPS, Example, Span, SpanTagger

MAX_EXAMPLES = 8000

_SNIPPET_CHARACTERS = 120
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

# A span's kind, start and end, and whether it came from a regex match.
Finding = tuple[str, int, int, bool]


def fit_tagger(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = TRAINING_STEPS
) -> SpanTagger:
    """Train a tagger on at most ``max_examples`` rows of ``text`` and ``spans``.

    Each span has ``kind, start, end``, and ``kind`` can be any entity type, such as names. Spans
    with a null field or out-of-bounds offsets are ignored.
    """
    valid_spans = F.filter(
        coalesce("spans", array()),
        lambda span: span.kind.isNotNull()
        & span.start.between(0, span.end - 1)
        & (span.end <= length("text")),
    )
    sample = bounded_sample(
        labelled.select("text", "spans"), max_examples, text_or_empty(), valid_spans
    )
    examples = [
        Example(text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample.collect()
    ]
    return SpanTagger.fit(examples, steps)


def bootstrap_tagger(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanTagger:
    """Train a tagger on one snippet from each of at most ``max_examples`` unlabelled documents.

    Snippets are taken around the first digit or ``@``, where the hard cases are, falling back to
    the start of the text. Labels are generated by ``pii_examples``.
    """
    text = text_or_empty()
    start = greatest(
        regexp_instr(text, lit("[0-9@]")) - _SNIPPET_CHARACTERS // 3, lit(1)
    )
    snippet = substring(text, start, _SNIPPET_CHARACTERS).alias("snippet")
    sample = bounded_sample(docs.select("text"), max_examples, snippet)
    return SpanTagger.fit(
        generate_synthetic_examples(
            [row.snippet for row in sample.collect()], max_examples
        )
    )


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace ``text`` with ``spans``, an array of detected PII: ``kind, start, end, by_pattern``.

    Offsets are in code points with an exclusive end, and spans are sorted by start. All regex
    matches are included. Tagger spans are added only if they do not overlap a regex match.

    Null or empty text has no spans, and long text is never truncated. All rows, including
    duplicates, keep their other columns, but an existing ``spans`` column is overwritten. Empty
    input gives empty output.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_detect_spans(texts, tagger), pa.list_(_SPAN_ARROW_TYPE))]

    return with_computed_columns(
        docs, text_or_empty(), detect_batch, _SPANS_SCHEMA, drop=["text"]
    )


def redact_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null, and
    all rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        findings = _detect_spans(texts.fill_null(""), tagger)
        return [pa.array(map(_redact_text, texts.to_pylist(), findings), pa.string())]

    redacted = with_computed_columns(
        docs, make_valid_utf8("text"), redact_batch, "text string"
    )
    return redacted.select(*map(quoted, docs.columns))


def _detect_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[Finding]]:
    return list(map(_merge_findings, find_pattern_spans(texts), tagger.find(texts)))


def _merge_findings(
    pattern_spans: Sequence[Span], tagger_spans: Sequence[Span]
) -> list[Finding]:
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    disjoint = (
        span
        for span in tagger_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    )
    findings = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in disjoint),
    ]
    return sorted(findings, key=lambda finding: finding[1])


def _redact_text(text: str | None, findings: Sequence[Finding]) -> str | None:
    if not findings:
        return text
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
