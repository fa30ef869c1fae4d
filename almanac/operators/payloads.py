"""Resolve the log of download attempts to one payload per asset and run.

A payload is the content of the first successful attempt among attempts 1 to 5, ordered by attempt number and then
download ID. An empty file is a valid payload, and the HTTP status is ignored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.scaling.joins import join_files
from almanac.scaling.ordering import WindowGroups, first_per_group
from almanac.schemas import ASSET_KEYS, FETCH_KEYS, RUN_KEYS
from almanac.session import checkpoint

MAX_ATTEMPTS = 5
IS_VALID_ATTEMPT = f"attempt BETWEEN 1 AND {MAX_ATTEMPTS}"
IS_SUCCESS = f"{IS_VALID_ATTEMPT} AND content IS NOT NULL"


def resolve_payloads(downloads: DataFrame, **measures: Column) -> DataFrame:
    """Return the first successful attempt per asset and run, or the last attempt, marked ``failed``, if none succeeded.

    Attempts outside the allowed range are ignored; a group with only such attempts yields nulls. ``measures`` are
    computed from ``content``, in order, before the shuffle, so selecting only measures avoids shuffling content.
    """
    return _select_final_attempts(_get_attempts_with_metrics(downloads, **measures))


def get_latest_payloads(
    downloads: DataFrame, datasets: DataFrame | None = None, **measures: Column
) -> DataFrame:
    """Resolve the payloads of each dataset's latest run. If given, ``datasets`` filters them and adds its columns."""
    runs = get_latest_runs(downloads)
    if datasets is not None:
        runs = runs.join(datasets, "dataset_name")
    runs = checkpoint(runs)
    pruned = prune_downloads(downloads, runs, "first_id", "last_id")
    attempts = join_files(
        pruned,
        runs.drop("first_id", "last_id"),
        RUN_KEYS,
        partial(_get_attempts_with_metrics, **measures),
    )
    return _select_final_attempts(attempts)


def prune_downloads(
    downloads: DataFrame, id_ranges: DataFrame, first_id_col: str, last_id_col: str
) -> DataFrame:
    """Filter the download log to a superset of ``id_ranges``, using predicate pushdown.

    The predicate has a literal ID range for each ``run_date``, however old, so the scan skips the files and row groups
    of other runs. Collects one row per date to the driver.
    """
    bounds = sorted(
        id_ranges.groupBy("run_date")
        .agg(F.min(first_id_col), F.max(last_id_col))
        .collect()
    )
    predicates = [
        f"run_date = DATE '{day}' AND download_id BETWEEN {low}L AND {high}L"
        for day, low, high in bounds
    ]
    # Combine the predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return downloads.filter(predicates[0] if predicates else "false")


def get_payload_history(downloads: DataFrame, **measures: Column) -> DataFrame:
    """Return the successful payloads of all runs, partitioned for window functions over each asset's runs."""
    attempts = WindowGroups.of(downloads, *ASSET_KEYS).gather(
        _get_attempts_with_metrics(downloads, **measures)
    )
    return _select_final_attempts(attempts).filter("NOT failed")


def get_latest_runs(downloads: DataFrame) -> DataFrame:
    """Return each dataset's latest ``run_date``, with that run's ``first_id`` and ``last_id``."""
    return downloads.groupBy("dataset_name").agg(
        F.expr("max(run_date) AS run_date"),
        F.expr("~max(struct(run_date, ~download_id AS id)).id AS first_id"),
        F.expr("max(struct(run_date, download_id AS id)).id AS last_id"),
    )


def last_run_date(downloads: DataFrame) -> Column:
    """Return the latest run date in the download log as a scalar subquery."""
    return downloads.select(F.max("run_date")).scalar()


def get_attempt_results(downloads: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``succeeded`` flag, so downstream steps don't sort or shuffle content."""
    return downloads.withColumn("succeeded", F.expr(IS_SUCCESS)).drop("content")


def aggregate_fetch_results(attempts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``get_attempt_results`` output per asset and run, setting ``failed`` if no attempt succeeded."""
    return attempts.groupBy(*FETCH_KEYS).agg(
        F.expr("NOT bool_or(succeeded) AS failed"), *aggregates
    )


def join_payload_content(targets: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payload ``content`` onto the materialized ``targets`` by ``download_id``.

    Jobs filter on checksums first and call this last, so the scan only emits the content they need.
    """
    return join_files(
        payloads.select("download_id", "content"), targets, ["download_id"]
    )


def join_download_content(targets: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join ``content`` from the raw download log and deduplicate. ``download_id`` must be unique in ``targets``."""
    return first_per_group(
        join_payload_content(targets, downloads), ["download_id"], "download_id"
    )


def _get_attempts_with_metrics(downloads: DataFrame, **measures: Column) -> DataFrame:
    masked_columns = {
        name: F.expr(f"CASE WHEN {IS_VALID_ATTEMPT} THEN {name} END")
        for name in ("download_id", "attempt", "content")
    }
    attempts = downloads.withColumns(
        {
            **masked_columns,
            "error": F.expr(
                f"CASE WHEN {IS_VALID_ATTEMPT} AND content IS NULL THEN error END"
            ),
            "failed": F.expr(f"NOT ({IS_SUCCESS})"),
        }
    )
    for name, measure in measures.items():
        attempts = attempts.withColumn(name, measure)
    return attempts


def _select_final_attempts(attempts: DataFrame) -> DataFrame:
    # Sort successes first, in ascending order, then failures in descending order.
    return first_per_group(
        attempts,
        FETCH_KEYS,
        "failed",
        F.expr("if(failed, -attempt, attempt)").asc_nulls_last(),
        F.expr("if(failed, ~download_id, download_id)"),
    )
