"""Helpers for building CASE WHEN expressions from mappings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def choose(
    selector: Column, choices: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Map the selector's value to a column or literal in ``choices``, defaulting to ``otherwise``."""
    case_expr = None
    for value, result in choices.items():
        case_expr = (F if case_expr is None else case_expr).when(
            selector == value, result
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def relabel(text: Column, labels: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``labels``, leaving other values unchanged."""
    return choose(text, labels, otherwise=text)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with one element per condition: its name if true, otherwise null."""
    return F.array(*(F.when(condition, name) for name, condition in conditions.items()))
