"""Data quality rules: named conditions that count invalid rows, drop them or fail the load."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit


class OnViolation(StrEnum):
    """The action to take when a row violates a rule. Violations are always counted."""

    KEEP = "keep"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True, eq=False)
class Rule:
    """A row passes if ``condition``, a Column or SQL expression, is true. False and null fail."""

    name: str
    condition: Column | str
    on_violation: OnViolation = OnViolation.KEEP

    def passes(self) -> Column:
        condition = (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )
        return coalesce(condition, lit(False))


@dataclass(frozen=True)
class AuditCounts:
    """Input and output row counts for one write, and the number of failures per rule."""

    input_rows: int
    output_rows: int
    failed: dict[str, int]

    @property
    def dropped_rows(self) -> int:
        return self.input_rows - self.output_rows


class RuleViolation(Exception):
    """Raised when rows violate a ``FAIL`` rule. No rows from the load are published."""


class Audit:
    """Applies rules to rows and collects metrics in the same pass that writes them.

    Write ``audit.rows`` without a further shuffle. Spark counts each task in a job's final stage
    only once, but would double-count an earlier stage that is recomputed after executor loss.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule] = ()) -> None:
        if len({rule.name for rule in rules}) < len(rules):
            raise ValueError("every rule needs a name of its own")
        self._rules = {f"passes_{uuid4().hex}": rule for rule in rules}
        self._observation = Observation()
        drop_rule_cols = [
            key
            for key, rule in self._rules.items()
            if rule.on_violation == OnViolation.DROP
        ]
        keep_condition = reduce(and_, map(col, drop_rule_cols), lit(True))
        self.rows = (
            rows.select(
                "*", *(rule.passes().alias(key) for key, rule in self._rules.items())
            )
            .observe(
                self._observation,
                count("*").alias("input_rows"),
                count_if(keep_condition).alias("output_rows"),
                *(count_if(~col(key)).alias(key) for key in self._rules),
            )
            .where(keep_condition)
            .drop(*self._rules)
        )

    def result(self) -> AuditCounts:
        """Return the counts after the write. Raises ``RuleViolation`` if a ``FAIL`` rule failed."""
        metrics = self._observation.get
        failure_counts = {rule.name: metrics[key] for key, rule in self._rules.items()}
        for rule in self._rules.values():
            if rule.on_violation == OnViolation.FAIL and failure_counts[rule.name]:
                failure_summary = (
                    f"{failure_counts[rule.name]} of {metrics['input_rows']} rows"
                )
                raise RuleViolation(f"{failure_summary} break the rule {rule.name}")
        return AuditCounts(
            metrics["input_rows"], metrics["output_rows"], failure_counts
        )


def count_rule_results(
    rows: DataFrame, rule: Rule, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``rule`` name, ``passed_records`` and ``failed_records`` for each group."""
    return (
        rows.select(*group_cols, rule.passes().alias("passes"))
        .groupBy(*group_cols)
        .agg(
            lit(rule.name).alias("rule"),
            count_if("passes").alias("passed_records"),
            count_if(~col("passes")).alias("failed_records"),
        )
    )
