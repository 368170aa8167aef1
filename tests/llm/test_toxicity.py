"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import deobfuscation, queries, toxicity
from millrace.llm.logistic import fit_logistic, sigmoid
from millrace.llm.ragged import RaggedArray
from millrace.sources.tables import create_local_dataframe, read_dataset
from tests.llm.support import create_documents_df, random_text, add_conflicting_columns
from tests.support import multiset, rows, get_sample_data_dir

INSULTS = ["idiot", "moron", "loser", "stupid", "trash"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus with many near-duplicates of one toxic text containing "walrus"."""
    rng = Random(1)
    clean = [random_text(rng, 30) for _ in range(500)]
    toxic = [
        f"{random_text(rng, 20)} {' '.join(rng.sample(INSULTS, 2))}" for _ in range(100)
    ]
    near_duplicates = [
        f"idiot moron walrus tusk {clean[0]} {clean[1]} {i}" for i in range(300)
    ]
    labels = [(doc_id, int(doc_id >= 500)) for doc_id in range(900)]
    labels += [(None, 1), (0, None), (500, 0), (500, 1), (10**6, 1)]
    docs_df = create_documents_df(
        spark,
        [*enumerate(clean + toxic + near_duplicates), (None, None), (0, clean[0])],
    )
    return toxicity.fit_model(
        add_conflicting_columns(docs_df, "toxic"),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("You 1d10t, M0R0N!!", "you idiot moron "),
        ("$tup!d tr@sh", "stupid trash "),
        ("i d i o t. l.o.s.e.r t-r-a-s-h", "idiot loser trash "),
        ("m o r o n l o s e r", "moron loser "),
        ("stuuuuupid iddiot", "stupid idiot "),
        ("5 7 u p 1 d l0000s3r", "stupid loser "),
        ("m\N{CYRILLIC SMALL LETTER O}ron idi\N{ZERO WIDTH SPACE}ot", "moron idiot "),
        ("A little yellow street, 2024!", "a little yellow street 2024 "),
        ("", ""),
        (" \n... ", ""),
    ],
)
def test_deobfuscates_text_and_preserves_clean_words(model, written, restored):
    batched_result = model.characters.restore(pa.array(["x", written, "y"]))[1].as_py()
    assert (
        model.characters.restore(pa.array([written]))[0].as_py()
        == batched_result
        == restored
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(2)
    model_costs = rng.random(32**4).astype(np.float32)
    symbols = rng.integers(-1, 4, (60, 3))
    costs = rng.random((60, 3)).astype(np.float32)
    starts = np.array([0, 1, *range(6, 60, 6)])

    def compute_path_cost(start, columns):
        state, total = 0, 0.0
        for row, column in enumerate(columns, start):
            total += costs[row, column]
            if (symbol := symbols[row, column]) >= 0:
                total += model_costs[state * 32 + symbol]
                state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total

    decoded_path = deobfuscation._viterbi(
        symbols, costs, starts, np.zeros_like(starts), model_costs
    )
    for start, end in zip(starts, [*starts[1:], 60]):
        min_cost = min(
            compute_path_cost(start, path)
            for path in product(range(3), repeat=end - start)
        )
        assert compute_path_cost(start, decoded_path[start:end]) == pytest.approx(
            min_cost
        )


def test_deobfuscation_is_independent_of_other_texts_in_batch(model):
    rng = Random(3)
    alphabet = "aai 10!.$\n\x00é😀ﬁİ"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(300)]
    unbatched_results = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == unbatched_results


def test_logistic_regression_recovers_positive_rate_per_group():
    labels = np.array([1, 1, 1, 0] * 50 + [1, 0, 0, 0, 0] * 40)
    groups = RaggedArray.of_lengths(np.repeat([0, 1], 200), np.ones(400, int))
    weights, bias = fit_logistic(groups, labels, 2, penalty=1e-4)
    assert sigmoid(weights + bias) == pytest.approx([0.75, 0.2], abs=0.005)


def test_edge_case_rows_are_scored_on_full_text_only(spark, model):
    long_text = random_text(Random(4), 200_000)
    clean = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "the walrus tusk"),
        (5, "a1" * 20_000),
    ]
    toxic = [
        (6, "1d10t m o r o n"),
        (6, "1d10t m o r o n"),
        (None, f"{long_text} stupid loser"),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, clean + toxic), "score", "restored"
    )

    scores = dict(
        toxicity.score_toxicity(docs_df, model).select("doc_id", "score").collect()
    )
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    expected = ((*row, "score", "restored") for row in clean)
    assert rows(toxicity.drop_toxic(docs_df, model)) == multiset(*expected)


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = toxicity.fit_model(
        create_documents_df(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).isEmpty()
    assert model.score(pa.array(["idiot"])) < toxicity.THRESHOLD


def test_meets_recall_and_precision_targets_on_held_out_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).collect()
    labels = dict(
        read_dataset(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in scores
    )

    confusion_matrix = multiset(
        *((labels.get(row.doc_id), row.predicted) for row in scores if row.held_out)
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )
