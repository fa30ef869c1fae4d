"""Observation-level comparison of series files, since a checksum only shows that their bytes differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.labels import first_matching_label
from almanac.functions.series_text import (
    last_line_per_date,
    observation_date,
    observation_lines,
    observation_value,
    observed_dates,
)
from almanac.operators.changes import detect_changes, due_payloads
from almanac.operators.payloads import (
    prune_downloads,
    join_payload_content,
    join_download_content,
)
from almanac.operators.versions import build_asset_versions
from almanac.scaling.joins import prepare_for_skew_join
from almanac.scaling.ordering import WindowGroups, previous
from almanac.schemas import ASSET_KEYS, OBJECT_KEYS
from almanac.series.reading import decode_files
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_table, read_current_tables
from almanac.sources.object_store import ObjectStore
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

CHANGE_TYPE_RULES = {
    "unreadable": "series_id IS NULL OR old_series_id IS NULL",
    "series_renamed": "series_id <> old_series_id",
    "shrunk": "n_removed > 0",
    "restated": "n_restated > 0",
    "appended": "n_added > 0",
}
PAYLOAD_VALIDATION_RULES = {
    "empty": "size = 0",
    "bad_file": "series_id IS NULL",
    "no_rows": "n_dates = 0",
    "other_series": "series_id <> stored_series_id",
    "shrunk": "n_lost > 0",
}

HELD_PAYLOADS = Table(
    "held_payloads",
    "dataset_name string, asset_name string, download_id bigint, verdict string, content binary",
    key=("download_id",),
)
CLEARED_DATASETS = Table("cleared_datasets", "dataset_name string")


def classify_content_changes(downloads: DataFrame) -> DataFrame:
    """Compare each version of an asset with the previous one, keeping the last line for a duplicate date.

    Only one download per version is read, and only the lines that differ between two versions are parsed.
    """
    versions = build_asset_versions(downloads).filter(
        "version_no > 1 OR valid_to IS NOT NULL"
    )
    versions = checkpoint(versions.select(*ASSET_KEYS, "version_no", "download_id"))
    files = (
        decode_files(join_download_content(versions, downloads))
        .select(
            *ASSET_KEYS,
            "version_no",
            "series_id",
            observation_lines("text").alias("lines"),
        )
        .withColumn("lines", last_line_per_date(F.col("lines")))
    )
    version_pairs = WindowGroups.of(versions, *ASSET_KEYS).in_order(
        files,
        ["version_no"],
        old_series_id=previous("series_id"),
        old_lines=previous("lines"),
    )
    return (
        version_pairs.filter("version_no > 1")
        .withColumns(
            {
                "gained": _diff_lines("lines", "old_lines"),
                "lost": _diff_lines("old_lines", "lines"),
            }
        )
        .withColumns(
            {
                "n_added": F.expr(
                    "bigint(array_size(array_except(gained.day, lost.day)))"
                ),
                "n_removed": F.expr(
                    "bigint(array_size(array_except(lost.day, gained.day)))"
                ),
            }
        )
        .withColumn(
            "n_restated",
            F.expr(
                "array_size(array_except(gained.observation, lost.observation)) - n_added"
            ),
        )
        .withColumn("kind", first_matching_label(CHANGE_TYPE_RULES, "format_only"))
        .select(*ASSET_KEYS, "version_no", "kind", "n_added", "n_removed", "n_restated")
    )


def screen_payloads(
    warehouse: Warehouse, catalog: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Validate each new or modified payload against the stored file it would replace."""
    changes = detect_changes(
        due_payloads(catalog, downloads), ObjectStore(warehouse).index()
    )
    changed_payloads = checkpoint(changes.filter("has_changes"))
    pruned_downloads = prune_downloads(
        downloads, changed_payloads, "download_id", "download_id"
    )
    files = join_download_content(
        changed_payloads.select(*ASSET_KEYS, *OBJECT_KEYS, "download_id", "size"),
        pruned_downloads,
    )
    verdicts = quarantine_invalid_payloads(warehouse, checkpoint(files))
    dataset_status = verdicts.groupBy("dataset_name").agg(
        F.expr("bool_or(verdict <> 'pass') AS dataset_held")
    )
    warehouse.replace(CLEARED_DATASETS, dataset_status.filter("NOT dataset_held"))
    return verdicts.join(prepare_for_skew_join(dataset_status), "dataset_name").drop(
        "download_id"
    )


def quarantine_invalid_payloads(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Validate each changed asset's ``content``, copy failures to ``held_payloads`` and return every ``verdict``."""
    verdicts = checkpoint(
        _validate_payloads(
            files, ObjectStore(warehouse).fetch(files.select(*OBJECT_KEYS).distinct())
        )
    )
    warehouse.write(
        HELD_PAYLOADS, join_payload_content(verdicts.filter("verdict <> 'pass'"), files)
    )
    return verdicts


def _diff_lines(left_col: str, right_col: str) -> Column:
    """Return the lines in ``left_col`` but not ``right_col``, as structs of ``day`` and normalized ``observation``."""

    def parse_line(line: Column) -> Column:
        obs_date = observation_date(line)
        return F.struct(
            obs_date.alias("day"),
            F.concat_ws(",", obs_date, observation_value(line)).alias("observation"),
        )

    return F.transform(F.array_except(left_col, right_col), parse_line)


def _validate_payloads(payloads: DataFrame, stored_objects: DataFrame) -> DataFrame:
    incoming = (
        decode_files(payloads).withColumn("dates", observed_dates("text")).drop("text")
    )
    stored = decode_files(stored_objects).select(
        *OBJECT_KEYS,
        F.col("series_id").alias("stored_series_id"),
        observed_dates("text").alias("stored_dates"),
    )
    return (
        incoming.join(stored.hint("merge"), OBJECT_KEYS, "left")
        .withColumns(
            {
                "n_dates": F.expr("coalesce(array_size(dates), 0L)"),
                "n_lost": F.expr(
                    "coalesce(array_size(array_except(stored_dates, coalesce(dates, array()))), 0L)"
                ),
            }
        )
        .select(
            *ASSET_KEYS,
            "download_id",
            "n_dates",
            "n_lost",
            first_matching_label(PAYLOAD_VALIDATION_RULES, "pass").alias("verdict"),
        )
    )


def classify_content_changes_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Classify each checksum change: new months, restated values, removed months, an unreadable file or formatting.

    Returns one row per asset and version after the first, counting the dates added, removed and restated since the
    previous version.
    """
    return classify_content_changes(
        read_current_table(spark, data_dir, root, "downloads")
    )


@with_own_run_ids
def screen_payloads_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Quarantine changed downloads that are empty, error pages, the wrong series or truncated.

    Returns one row per new or modified payload. Invalid payloads are written unmodified to the held_payloads table and
    block their whole dataset. Changed datasets with no invalid payloads are listed in cleared_datasets. A refresh runs
    the same validation when given --screen.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return screen_payloads(
        warehouse,
        *read_current_tables(spark, data_dir, root, "dataset_catalog", "downloads"),
    )
