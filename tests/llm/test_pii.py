"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from functools import partial
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import pii, queries
from millrace.llm.lstm_crf import Network
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.pii_patterns import KINDS, PATTERNS, find_pattern_spans
from millrace.llm.span_tagger import Span, reconcile_spans
from millrace.sources.tables import create_local_dataframe, read_dataset
from tests.llm.support import create_documents_df, random_text, add_conflicting_columns
from tests.support import rows, get_sample_data_dir


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return pii.bootstrap_tagger(
        create_documents_df(spark, ((n, random_text(rng, 25)) for n in range(2000)))
    )


@pytest.fixture
def network():
    """An untrained network in double precision, with random transitions between three tags."""
    rng = np.random.default_rng(2)
    untrained = Network.untrained(np.arange(5), np.ones((3, 3), bool), rng)
    return Network(
        *(weights.astype(float) for weights in untrained[:3]), rng.normal(size=(3, 3))
    )


def plain_matches(text):
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit << pos % 2))) for pos, digit in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = (
        (match.start(), KINDS.index(kind), match.end())
        for kind in KINDS
        for match in re.finditer(PATTERNS[kind], text)
        if is_valid_match(kind, match[0])
    )
    return [(KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def path_score(network, emissions, path):
    return (
        emissions[range(len(path)), path].sum()
        + network.transitions[path[:-1], path[1:]].sum()
    )


def test_pattern_spans_match_reference_regex_search():
    rng = Random(3)
    fragments = [
        *"a.@-+ (é0",
        "1.",
        "25.",
        "256",
        "x.org",
        "4111 1111",
        "11111111",
        "+1 555",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    actual = find_pattern_spans(pa.array(texts))
    assert actual == list(map(plain_matches, texts))
    assert {span.kind for spans in actual for span in spans} == set(KINDS)


def test_patterns_do_not_hang_on_very_long_words_and_numbers():
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 5000}1.2.3.4"
    assert find_pattern_spans(pa.array([text])) == [[("ip", 1_000_002, len(text))]]


def test_gradient_matches_finite_difference_of_brute_force_loss(network):
    symbols = np.array([[0, 3, 1, 4]]).T
    tags = np.array([[0, 2, 2, 1]]).T

    def compute_loss():
        emissions = network.emissions(symbols)[:, :, 0]
        scores = [
            path_score(network, emissions, path) for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(scores) - path_score(network, emissions, tags[:, 0])

    rng = np.random.default_rng(4)
    for weights, gradient in zip(network, network.gradient(symbols, tags)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_decoding_finds_highest_scoring_path(network):
    emissions = np.random.default_rng(5).normal(size=(5, 3, 40))
    emissions[:, 0, :10] += 6
    paths = list(product(range(3), repeat=5))
    for seq_emissions, tags in zip(
        np.moveaxis(emissions, 2, 0), network.best_tags(emissions).T
    ):
        assert tuple(tags) == max(
            paths, key=partial(path_score, network, seq_emissions)
        )


@pytest.mark.parametrize("head_start", [1, 2, 3, 50])
def test_decoding_is_exact_when_emissions_favor_background_tag(network, head_start):
    emissions = np.random.default_rng(head_start).normal(size=(4, 3, 150))
    emissions[:, 0] += head_start
    paths = list(product(range(3), repeat=4))
    for seq_emissions, tags in zip(
        np.moveaxis(emissions, 2, 0), network.best_tags(emissions).T
    ):
        assert tuple(tags) == max(
            paths, key=partial(path_score, network, seq_emissions)
        )


def test_reconcile_spans_merges_overlaps_and_resolves_conflicts_by_score():
    candidates = [
        (Span("card", 0, 10), 4.0),
        (Span("card", 5, 15), 4.0),
        (Span("phone", 12, 22), 7.0),
        (Span("ip", 20, 30), 2.0),
        (Span("ip", 30, 35), 1.0),
    ]
    assert reconcile_spans(candidates) == [
        ("card", 0, 15),
        ("ip", 20, 30),
        ("ip", 30, 35),
    ]


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    rng = Random(6)
    examples = generate_synthetic_examples(
        [random_text(rng, 25) for _ in range(600)], 600, seed=7
    )
    predictions = tagger.find(pa.array([example.text for example in examples]))
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives / sum(map(len, predictions)) > 0.9
    assert true_positives / sum(len(example.spans) for example in examples) > 0.9


def test_detects_spans_across_window_boundaries(tagger):
    filler = "é " + random_text(Random(8), 300)
    phone = "(415) 555-0199"
    texts = [f"{filler[:pos]} {phone} {filler[2:]}" for pos in range(400, 500)]
    expected = [[("phone", pos + 1, pos + 1 + len(phone))] for pos in range(400, 500)]
    assert tagger.find(pa.array(texts)) == expected


def test_redacts_edge_case_rows_and_preserves_rows_without_pii(spark, tagger):
    long_text = random_text(Random(9), 100_000)
    cases = {
        None: None,
        "": "",
        f"{long_text} kim@mail.example.org": f"{long_text} [EMAIL]",
        "😀 to kim[at]example[dot]org or 10.0.0.7 now": "😀 to [EMAIL] or [IP] now",
        "the 4111 1111 1111 1112 is mistyped": "the [CARD] is mistyped",
        "at root@10.0.0.7": "at [EMAIL]",
    }
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in cases] * 2),
        "spans",
        "content",
    )
    assert rows(pii.redact_pii(docs_df, tagger)) == {
        (None, redacted, "spans", "content"): 2 for redacted in cases.values()
    }
    overlapping_spans = (
        pii.find_pii(docs_df.where("text = 'at root@10.0.0.7'"), tagger).first().spans
    )
    assert overlapping_spans == [("email", 3, 16, True), ("ip", 8, 16, True)]
    assert pii.find_pii(create_documents_df(spark, []), tagger).isEmpty()


def test_learns_custom_entity_types_from_annotated_spans(spark):
    def make_example():
        prefix = random_text(rng, 6) + " "
        name = random_text(rng, 2).title()
        span = {"kind": "name", "start": len(prefix), "end": len(prefix + name)}
        return f"{prefix}{name} {random_text(rng, 6)}", [span]

    rng = Random(10)
    invalid_rows = [(None, None), ("x", [None, {"kind": "name", "start": 0, "end": 9}])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = create_local_dataframe(
        spark, [*(make_example() for _ in range(300)), *invalid_rows], schema
    )
    predictions = pii.fit_tagger(labelled_df, steps=120).find(
        pa.array(["a letter from Robin Miller again"])
    )
    assert predictions == [[("name", 14, 26)]]


def test_sample_data_retains_pattern_spans_and_leaves_plain_text_untagged(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    texts = dict(
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    results = queries.pii_spans(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        matches = plain_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in matches]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in matches) for kind in KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
