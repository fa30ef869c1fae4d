"""Rule-based labeling. Rules are a mapping from each label to its SQL condition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default``. A null condition is treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    fallback = "NULL" if default is None else f"'{default}'"
    return F.expr(f"CASE {branches} ELSE {fallback} END")


def all_matching_labels(rules: Mapping[str, str]) -> Column:
    """Return the labels of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*(first_matching_label({label: rule}) for label, rule in rules.items()))
    )
