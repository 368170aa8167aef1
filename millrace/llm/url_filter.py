"""Classify URLs as allowed or blocked using rules, with logistic regression as the fallback.

The model's features are hashed character n-grams of the host and path. Parsing, hashing and
scoring use only Spark SQL functions and require no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    ifnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    size,
    split,
    transform,
    translate,
    when,
)

from millrace.functions.binding import typed_literal, bind_once
from millrace.llm.frames import bounded_sample
from millrace.llm.logistic import fit_logistic
from millrace.llm.ragged import RaggedArray

BUCKETS = 2**16
MAX_EXAMPLES = 50_000
THRESHOLD = 0.5

_NGRAM_LENGTHS = (3, 4, 5)
_PENALTY = 1.0
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, so its size is fixed."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        buckets: int = BUCKETS,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Train on at most ``max_examples`` distinct rows of ``url`` and a boolean ``blocked``.

        Rows with a null label are ignored. With no training rows, every URL scores 0.5.
        """
        examples = labelled_df.select("url", col("blocked").cast("int")).dropna(
            subset="blocked"
        )
        hashed_ngrams = _hash_ngrams(extract_host("url"), extract_path("url"), buckets)
        sample = (
            bounded_sample(examples, max_examples)
            .select(hashed_ngrams, "blocked")
            .collect()
        )
        feature_indices = np.array(
            [bucket for ngrams, _ in sample for bucket in ngrams], np.intp
        )
        features = RaggedArray.of_lengths(
            feature_indices, [len(ngrams) for ngrams, _ in sample]
        )
        labels = np.array([row.blocked for row in sample])
        return cls(*fit_logistic(features, labels, buckets, _PENALTY))

    def score(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        ngrams = _hash_ngrams(host, path, len(self.weights))

        def logit(weights: Column) -> Column:
            return aggregate(
                ngrams, lit(self.bias), lambda acc, bucket: acc + weights[bucket]
            )

        weights = typed_literal(self.weights.round(6).tolist(), "array<double>")
        return 1 / (1 + exp(-bind_once(weights, logit)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``host, path, rule, score, verdict`` to a DataFrame with a ``url`` column.

    The matching rule with the longest host and path takes precedence; ties go to the first listed.
    If no rule matches, ``rule`` is null and the URL is blocked if ``score`` exceeds ``threshold``.

    A null URL, or one without ``://``, is scored with an empty host and path. URLs are never
    truncated. Duplicate rows and other columns are preserved, but the new columns overwrite any
    with the same names. Empty input produces empty output.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_conditions = [(_matches_rule(rule, host, path), rule) for rule in sorted_rules]
    rule_names = (
        when(matches, rule.host + rule.path) for matches, rule in rule_conditions
    )
    rule_verdicts = (when(matches, rule.verdict) for matches, rule in rule_conditions)
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("score", model.score(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def extract_host(url: str) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: str, group: int) -> Column:
    return regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH, group)


def _matches_rule(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
        rule.path
    )


def _hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return each n-gram's bucket. Host and path are hashed separately, with boundary markers."""

    def hash_ngrams_of_length(part: str, chars: Column, length: int) -> Column:
        def hash_ngram(_: Column, start: Column) -> Column:
            ngram = (chars[start + offset] for offset in range(length))
            return pmod(F.hash(lit(part), *ngram), lit(buckets))

        ngram_count = greatest(size(chars) - length + 1, lit(0))
        return transform(F.slice(chars, 1, ngram_count), hash_ngram)

    def hash_url_part(part: str, text: Column) -> Column:
        # Split once: substrings or slices would rescan the text from the start for every n-gram.
        characters = split(concat(lit("^"), text, lit("$")), "")
        return bind_once(
            characters,
            lambda chars: concat(
                *(hash_ngrams_of_length(part, chars, n) for n in _NGRAM_LENGTHS)
            ),
        )

    return concat(hash_url_part("host", host), hash_url_part("path", lower(path)))
