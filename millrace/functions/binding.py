"""Helpers for evaluating an expensive expression, such as JSON parsing, once per row or plan."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, get, inline, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into one column per field. A null struct yields all nulls.

    Unlike ``struct_col.*`` this is a generator, so downstream filters reuse its output instead of
    being pushed down and re-evaluating the struct.
    """
    return inline(array(struct_col))


def typed_literal(value: list | dict, schema: str) -> Column:
    """Encode a small collection as one literal; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), schema)
