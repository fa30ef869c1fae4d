"""Fencing tokens that order runs by when they started, and therefore by how recent their view of the data is.

A run that will modify the store or open revisions acquires the next token before reading anything, and keeps it across
restarts. Everything it writes is tagged with that token. A restarted run can therefore detect writes from newer runs,
even if they restored the exact bytes it originally compared against (the ABA problem).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.session import list_child_names, create_marker, path_exists
from almanac.sources.warehouse import Table, Warehouse


class FencingToken(NamedTuple):
    number: int
    is_latest: bool


def acquire_fencing_token(warehouse: Warehouse) -> FencingToken:
    """Return the run's fencing token, allocating it on the first call."""
    spark = warehouse.spark
    issued_dir = warehouse.path("turns/taken")
    run_dir = warehouse.path(f"turns/run-{warehouse.run_id}")
    if marker_names := list_child_names(spark, run_dir):
        number = min(map(int, marker_names))
    else:
        number = len(list_child_names(spark, issued_dir)) + 1
        while not create_marker(spark, f"{issued_dir}/{number}"):
            number += 1
        create_marker(spark, f"{run_dir}/{number}")
    return FencingToken(number, not path_exists(spark, f"{issued_dir}/{number + 1}"))


def with_fencing_token(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Set the ``turn`` column to the run's fencing token number."""
    return df.withColumn("turn", F.lit(acquire_fencing_token(warehouse).number))


def read_from_newer_runs(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows written by runs that started after this one. Skips the read if there are no such runs."""
    token = acquire_fencing_token(warehouse)
    return (
        warehouse.no_rows(table)
        if token.is_latest
        else warehouse.read(table).filter(F.col("turn") > token.number)
    )
