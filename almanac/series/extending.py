"""Incremental load of the release archive from the download log.

The job stores a metadata row for every download it has processed. A run reads the content of new downloads only, then
reprocesses just the affected series from the earliest affected run date, however old. Most of a series' weekly files
are identical to the previous one and are skipped. The rest are deduplicated before parsing.

A file is much smaller than its lines exploded into rows. Files are therefore repartitioned by series before parsing,
so their lines are compared within the same task and are never shuffled or materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.digests import byte_count, content_id
from almanac.functions.labels import first_matching_label
from almanac.functions.series_text import decode_utf8, header_series_id
from almanac.operators.payloads import (
    IS_VALID_ATTEMPT,
    prune_downloads,
    join_download_content,
)
from almanac.scaling.joins import (
    join_files,
    prefilter_by_bitmap,
    with_join_hint,
    prepare_for_skew_join,
)
from almanac.scaling.ordering import first_per_group, last_per_group
from almanac.schemas import FETCH_KEYS
from almanac.series.archive import SERIES_MONTH_KEYS, get_valid_observations
from almanac.series.reading import parse_files
from almanac.session import (
    checkpoint,
    run_concurrently,
    releasing_shuffles,
    task_count_for_load,
)
from almanac.sources.ledger import SERIES_HISTORY, read_current_table
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# Target number of bytes of series text for one task to parse and compare.
TASK_BYTES_SETTING = "spark.almanac.seriesBytesPerTask"
DEFAULT_TASK_BYTES = 12 * 1024 * 1024
# When sizing tasks, an archive row counts as one line of text.
_BYTES_PER_LINE = 18

_DOWNLOAD_SCHEMA = "download_id bigint, dataset_name string, asset_name string, run_date date, content_id binary"
_DOWNLOAD_METADATA_SCHEMA = f"{_DOWNLOAD_SCHEMA}, attempt int, fetched_at timestamp, series_id string, size bigint"
# Downloads staged by a run, and downloads whose run has completed.
NEW_DOWNLOADS = Table("downloads_to_archive", _DOWNLOAD_METADATA_SCHEMA)
ARCHIVED_DOWNLOADS = Table("archived_downloads", _DOWNLOAD_METADATA_SCHEMA)
QUARANTINED_LINES = Table(
    "archive_quarantine",
    f"{_DOWNLOAD_SCHEMA}, line_no bigint, status string, corrupt_record string",
    key=("download_id",),
)
HISTORY_ADDITIONS = Table(
    "history_additions",
    """series_id string, month date, released_on date, dataset_name string, value decimal(18,4),
    old_value decimal(18,4), kind string, obs_id bigint, obs_date date""",
)

ADDITION_TYPE_RULES = {"new": "before IS NULL", "withdrawn": "value IS NULL"}
_RELEASE_KEYS = [*SERIES_MONTH_KEYS, "released_on"]
_SERIES_RUN_KEYS = ["series_id", "run_date"]
_PARSE_ERROR_COLUMNS = ["content_id", "line_no", "status", "corrupt_record"]


def history_additions(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the incoming values that differ from the value in effect on their run date, along with that ``old_value``.

    An incoming value becomes the current one whether or not it is appended. Runs therefore need not be replayed in
    sequence: each value is compared with the preceding entry. A month has at most two entries per date.
    """
    archived = last_per_group(
        get_valid_observations(history).select(*_RELEASE_KEYS, "obs_id", "value"),
        _RELEASE_KEYS,
        "obs_id",
    )
    valid_lines = lines.filter("status = 'ok'").withColumns(
        {"month": F.trunc("obs_date", "month"), "released_on": F.col("run_date")}
    )
    incoming = last_per_group(
        valid_lines, _RELEASE_KEYS, "fetched_at", "download_id", "line_no"
    )
    timeline = archived.selectExpr(
        *_RELEASE_KEYS, "value", "false AS is_delivered"
    ).unionByName(
        incoming.selectExpr(
            *_RELEASE_KEYS, "value", "true AS is_delivered", "dataset_name", "obs_date"
        ),
        allowMissingColumns=True,
    )
    previous_entry = F.lag(F.struct("value")).over(
        Window.partitionBy(*SERIES_MONTH_KEYS).orderBy("released_on", "is_delivered")
    )
    return (
        timeline.withColumn("before", previous_entry)
        .filter(
            "is_delivered AND (before IS NULL OR value IS DISTINCT FROM before.value)"
        )
        .withColumns(
            {
                "old_value": F.col("before.value"),
                "kind": first_matching_label(ADDITION_TYPE_RULES, "restated"),
            }
        )
    )


def extend_series_history(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Append the changes from unprocessed downloads to ``series_history`` in a single write, and return them."""
    with releasing_shuffles(warehouse.spark):
        return _append_new_downloads(warehouse, downloads)


def _append_new_downloads(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    archived_downloads, history = map(
        warehouse.read_before_run, (ARCHIVED_DOWNLOADS, SERIES_HISTORY)
    )
    if (new_downloads := warehouse.written(NEW_DOWNLOADS)) is None:
        unprocessed = downloads.select("download_id", "run_date").join(
            archived_downloads, "download_id", "left_anti"
        )
        unprocessed = checkpoint(unprocessed.distinct())
        if unprocessed.isEmpty():
            return warehouse.no_rows(HISTORY_ADDITIONS).drop("obs_id", "obs_date")
        pruned_downloads = prune_downloads(
            downloads, unprocessed, "download_id", "download_id"
        )
        metadata = join_files(
            pruned_downloads,
            unprocessed.select("download_id"),
            ["download_id"],
            _extract_content_metadata,
        )
        new_downloads = warehouse.write(NEW_DOWNLOADS, metadata.distinct())

    payloads = checkpoint(_get_affected_payloads(archived_downloads, new_downloads))
    history = prefilter_by_bitmap(history, payloads, ["series_id"])
    files = checkpoint(_deduplicate_files(_drop_unchanged_payloads(payloads, history)))
    pruned_downloads = prune_downloads(downloads, files, "download_id", "download_id")

    def append_history() -> DataFrame:
        max_obs_id = (
            warehouse.read_before_run(SERIES_HISTORY)
            .select(F.coalesce(F.max("obs_id"), F.lit(0)))
            .first()[0]
        )
        additions = _compute_history_additions(
            files.filter("series_id IS NOT NULL"), pruned_downloads, history
        )
        additions_with_ids = additions.withColumn(
            "obs_id", F.monotonically_increasing_id() + max_obs_id + 1
        )
        # The step name includes the max ID, so an interrupted run's output isn't reused if the archive has grown since.
        additions = warehouse.write(
            HISTORY_ADDITIONS, additions_with_ids, step=f"after{max_obs_id}"
        )
        warehouse.write(
            SERIES_HISTORY, additions.withColumn("corrupt_record", F.lit(None))
        )
        return additions

    def quarantine_parse_errors() -> None:
        new_payloads = payloads.join(new_downloads, "download_id", "left_semi")
        known_errors = prefilter_by_bitmap(
            warehouse.read_before_run(QUARANTINED_LINES), new_payloads, ["content_id"]
        ).select(*_PARSE_ERROR_COLUMNS)
        parse_errors = (
            _find_parse_errors(files, pruned_downloads).union(known_errors).distinct()
        )
        warehouse.write(
            QUARANTINED_LINES, new_payloads.join(parse_errors, "content_id")
        )

    additions, _ = run_concurrently(
        warehouse.spark, append_history, quarantine_parse_errors
    )
    warehouse.write(ARCHIVED_DOWNLOADS, new_downloads)
    return additions.drop("obs_id", "obs_date")


def _deduplicate_files(payloads: DataFrame) -> DataFrame:
    """Return each distinct file with the download to read it from and its ``deliveries`` (at most one per run date)."""
    return payloads.groupBy("series_id", "content_id").agg(
        F.expr("min(download_id) AS download_id"),
        F.expr("min_by(run_date, download_id) AS run_date"),
        F.expr("coalesce(max(size), 0) * count(*) AS load"),
        F.expr(
            "collect_list(struct(run_date, fetched_at, download_id, dataset_name)) AS deliveries"
        ),
    )


def _compute_history_additions(
    files: DataFrame, downloads: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute ``history_additions`` for materialized ``_deduplicate_files`` output, sizing tasks by text volume.

    A series too large for one task is not colocated. Its lines are partitioned by month instead.
    """
    spark = files.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    series_sizes = files.select("series_id", "load").union(
        history.select("series_id", F.lit(_BYTES_PER_LINE))
    )
    series_sizes = checkpoint(
        series_sizes.groupBy("series_id").agg(F.sum("load").alias("load"))
    )
    total_bytes, max_series_bytes = series_sizes.selectExpr(
        "coalesce(sum(load), 0)", "coalesce(max(load), 0)"
    ).first()

    def compute_additions(
        file_subset: DataFrame, history_subset: DataFrame, colocate: bool
    ) -> DataFrame:
        contents = join_download_content(
            file_subset.select("download_id", "series_id", "deliveries"), downloads
        )
        if colocate:
            contents, history_subset = (
                df.repartition(
                    task_count_for_load(spark, total_bytes, bytes_per_task), "series_id"
                )
                for df in (contents, history_subset)
            )
        # Pass series_id through the parser under an alias, so that Spark preserves the partitioning on it.
        lines = parse_files(
            contents.selectExpr("series_id AS series", "deliveries", "content")
        )
        lines = lines.drop("series_id").withColumnRenamed("series", "series_id")
        return history_additions(
            history_subset, lines.select("*", F.inline("deliveries"))
        )

    if max_series_bytes <= bytes_per_task:
        return compute_additions(files, history, colocate=True)
    skewed_series = with_join_hint(
        series_sizes.filter(F.col("load") > bytes_per_task).select("series_id")
    )
    regular_additions, skewed_additions = (
        compute_additions(
            files.join(skewed_series, "series_id", how),
            history.join(skewed_series, "series_id", how),
            colocate,
        )
        for how, colocate in (("left_anti", True), ("left_semi", False))
    )
    return regular_additions.unionByName(skewed_additions)


def _find_parse_errors(files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Find malformed lines and bad files in materialized ``_deduplicate_files`` output, filtering at the scan."""

    def extract_errors(contents: DataFrame) -> DataFrame:
        return parse_files(contents).filter("status NOT IN ('header', 'ok')")

    file_keys = files.select("download_id", "content_id")
    return join_files(
        downloads.select("download_id", "content"),
        file_keys,
        ["download_id"],
        extract_errors,
    ).select(*_PARSE_ERROR_COLUMNS)


def _extract_content_metadata(downloads: DataFrame) -> DataFrame:
    """Replace ``content`` with its content ID, size and series ID. All three are null for invalid attempts."""
    attempts = downloads.withColumn(
        "content", F.expr(f"CASE WHEN {IS_VALID_ATTEMPT} THEN content END")
    )
    return (
        attempts.withColumns(
            {
                "content_id": content_id("content"),
                "size": byte_count("content"),
                "text": decode_utf8(),
            }
        )
        .withColumn("series_id", header_series_id("text"))
        .select(*NEW_DOWNLOADS.struct.names)
    )


def _get_affected_payloads(
    archived_downloads: DataFrame, new_downloads: DataFrame
) -> DataFrame:
    """Return the payloads that must be reprocessed against the archive.

    A new successful download affects the series of every successful download for the same asset and run, since it may
    supersede one of them.
    """
    successful = archived_downloads.union(new_downloads).filter(
        "content_id IS NOT NULL"
    )
    affected = successful.join(
        new_downloads.filter("content_id IS NOT NULL"), FETCH_KEYS, "left_semi"
    )
    start_dates = affected.groupBy("series_id").agg(F.min("run_date").alias("since"))
    to_reprocess = successful.join(
        prepare_for_skew_join(start_dates), "series_id"
    ).filter("run_date >= since")
    candidates = successful.join(
        to_reprocess.select(*FETCH_KEYS).union(affected.select(*FETCH_KEYS)),
        FETCH_KEYS,
        "left_semi",
    )
    payloads = first_per_group(candidates, FETCH_KEYS, "attempt", "download_id").join(
        prepare_for_skew_join(start_dates), "series_id", "left"
    )
    return payloads.filter("series_id IS NULL OR run_date >= since").drop("since")


def _drop_unchanged_payloads(payloads: DataFrame, history: DataFrame) -> DataFrame:
    """Drop run dates on which a series' only file is identical to its only file on the previous run date.

    This is safe only if the archive has no release of the series after that previous date, so that the file's values
    are still current. The window has one row per run date.
    """
    series_window = Window.partitionBy("series_id").orderBy("run_date")
    unchanged_runs = (
        payloads.groupBy(*_SERIES_RUN_KEYS)
        .agg(
            F.expr(
                "CASE WHEN min(content_id) = max(content_id) THEN min(content_id) END AS only_file"
            )
        )
        .withColumns(
            {
                f"last_{name}": F.lag(name).over(series_window)
                for name in ("only_file", "run_date")
            }
        )
        .join(
            history.groupBy("series_id").agg(
                F.max("released_on").alias("last_release")
            ),
            "series_id",
            "left",
        )
        .filter(
            "only_file = last_only_file AND (last_release > last_run_date) IS NOT TRUE"
        )
    )
    changed_payloads = payloads.join(unchanged_runs, _SERIES_RUN_KEYS, "left_anti")
    return last_per_group(
        changed_payloads, [*_SERIES_RUN_KEYS, "content_id"], "fetched_at", "download_id"
    )


@with_own_run_ids
def extend_series_history_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Incrementally update the archive from the download log, keeping series reports on the same root current.

    Returns one row per new, restated or withdrawn value. The archive is append-only, and a month missing from a file is
    left unchanged. Malformed lines and bad files are written to the archive_quarantine table.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "series_history")
    return extend_series_history(
        warehouse, read_current_table(spark, data_dir, root, "downloads")
    )
