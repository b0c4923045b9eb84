"""Helpers for building column expressions with higher-order functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, lit


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it in `body`. Inside lambdas, Spark would re-evaluate it."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
