"""Streaming tables over the download log: the latest content per asset, failure rates and current series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.functions.names import url_host
from almanac.functions.series_text import (
    decode_utf8,
    has_observation,
    header_series_id,
    last_line_per_date,
    observation_date,
    observation_lines,
    observation_value,
)
from almanac.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_week_start
from almanac.operators.payloads import join_download_content
from almanac.schemas import ASSET_KEYS
from almanac.session import checkpoint, run_concurrently
from almanac.sources.ledger import read_current_stream
from almanac.sources.object_store import with_etag
from almanac.sources.warehouse import Table, Warehouse
from almanac.streaming.batches import in_weeks_of, start_stream, touched_by

MAX_DELAY_SECONDS = 7 * SECONDS_PER_DAY

_ATTEMPT_DDL = (
    "dataset_name string, asset_name string, download_id bigint, fetched_at timestamp"
)
# A late-arriving success may fall between two failures, so failures are stored as rows rather than as a count.
FAILED_TRIES = Table(
    "failed_tries", f"{_ATTEMPT_DDL}, week date", partition_by=("week",)
)
ASSET_INDEX = Table(
    "asset_index",
    f"{_ATTEMPT_DDL}, etag string, size bigint, failures_since bigint",
    key=tuple(ASSET_KEYS),
)

ERROR_RATES = Table(
    "fetch_error_rates",
    """host string, window_start timestamp, n_tries bigint, n_failed bigint, n_throttled bigint, failure_rate double,
    week date""",
    key=("host", "window_start"),
    partition_by=("week",),
)
LATE_TRIES = Table(
    "late_tries",
    "download_id bigint, host string, fetched_at timestamp, received_at timestamp, failed boolean, http_status int",
)
COUNTED_TRIES = Table(
    "counted_tries", "download_id bigint, week date", partition_by=("week",)
)

CURRENT_SERIES = Table(
    "current_series",
    "series_id string, obs_date date, value decimal(18,4), download_id bigint",
    key=("series_id",),
)
UNUSABLE_SNAPSHOTS = Table(
    "unusable_snapshots",
    "download_id bigint, reason string, content binary",
    key=("download_id",),
)


def stream_object_index(
    warehouse: Warehouse, downloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``asset_index``. Rows are ordered by event time (``fetched_at``), not by arrival.

    Each micro-batch contains the new failures and, from the state store, the latest success of each affected asset.
    Reads of stored failures are pruned to the week partitions in which those assets failed after that success.
    """
    assets = (
        with_etag(downloads)
        .groupBy(*ASSET_KEYS)
        .agg(
            F.expr(
                "max(struct(fetched_at, download_id, etag, size)) FILTER (WHERE etag IS NOT NULL) AS success"
            ),
            F.expr("min(fetched_at) FILTER (WHERE etag IS NULL) AS first_failure"),
            F.expr("max(fetched_at) FILTER (WHERE etag IS NULL) AS last_failure"),
        )
    )
    failures = downloads.filter("content IS NULL").withColumn(
        "week", utc_week_start("fetched_at")
    )
    updates = failures.select(*FAILED_TRIES.struct.names).unionByName(
        assets, allowMissingColumns=True
    )
    return start_stream(
        warehouse, ASSET_INDEX.name, updates, _update_asset_index, interval, "update"
    )


def _update_asset_index(warehouse: Warehouse, batch: DataFrame) -> None:
    batch = checkpoint(batch)
    assets = batch.filter("week IS NULL").select(
        *ASSET_KEYS, "success", "first_failure", "last_failure"
    )
    failures = new_failures = batch.filter("week IS NOT NULL").select(
        *FAILED_TRIES.struct.names
    )
    if warehouse.has_writes(FAILED_TRIES):
        failing_assets = assets.withColumn(
            "since", F.greatest("success.fetched_at", "first_failure")
        )
        failing_assets = failing_assets.filter("since <= last_failure")
        week_range = failing_assets.agg(
            utc_week_start(F.min("since")), utc_week_start(F.max("last_failure"))
        ).first()
        week_filter = F.col("week").between(*week_range)
        existing_failures = warehouse.read_before_run(
            FAILED_TRIES, touched_by(failing_assets, ASSET_KEYS)
        )
        failures = new_failures.unionByName(existing_failures.filter(week_filter))
    failure_counts = (
        failures.join(assets, ASSET_KEYS)
        .filter(
            "success IS NULL OR (fetched_at, download_id) > (success.fetched_at, success.download_id)"
        )
        .groupBy(*ASSET_KEYS)
        .agg(F.count_distinct("download_id").alias("failures_since"))
    )
    index = (
        assets.select(*ASSET_KEYS, "success.*")
        .join(failure_counts, ASSET_KEYS, "left")
        .fillna({"failures_since": 0})
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(FAILED_TRIES, new_failures.hint("rebalance", "week")),
        lambda: warehouse.write(ASSET_INDEX, index),
    )


def stream_fetch_error_rates(
    warehouse: Warehouse, downloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``fetch_error_rates``, regardless of arrival order.

    Lateness depends only on a row's own two timestamps, so micro-batch boundaries don't affect the result. There is no
    watermark: rows are deduplicated against the stored ids in the week partitions in which they were received.
    Likewise, a micro-batch reads only the windows of the weeks in which its rows were fetched.
    """
    attempts = downloads.withColumns(
        {"host": url_host(), "failed": F.col("content").isNull()}
    )
    return start_stream(
        warehouse,
        ERROR_RATES.name,
        attempts.select(*LATE_TRIES.struct.names),
        _update_error_rates,
        interval,
    )


def _update_error_rates(warehouse: Warehouse, batch: DataFrame) -> None:
    batch = checkpoint(batch.distinct())
    if warehouse.has_writes(COUNTED_TRIES):
        seen_ids = warehouse.read_before_run(
            COUNTED_TRIES, touched_by(batch, ["download_id"])
        )
        batch = checkpoint(
            batch.join(
                seen_ids.filter(in_weeks_of(batch, "received_at")),
                "download_id",
                "left_anti",
            )
        )
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("fetched_at")
        > MAX_DELAY_SECONDS * MICROS_PER_SECOND
    )
    counts = batch.filter(~is_late).selectExpr(
        "host",
        "date_trunc('minute', fetched_at) AS window_start",
        "1L AS n_tries",
        "bigint(failed) AS n_failed",
        "bigint(http_status <=> 429) AS n_throttled",
    )
    if warehouse.has_writes(ERROR_RATES):
        filter_by_keys = touched_by(counts, ERROR_RATES.key)
        week_filter = in_weeks_of(counts, "window_start")
        existing_windows = warehouse.read_before_run(
            ERROR_RATES, lambda df: filter_by_keys(df.filter(week_filter))
        )
        counts = counts.union(existing_windows.select(*counts.columns))
    windows = (
        counts.groupBy(*ERROR_RATES.key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_tries", "n_failed", "n_throttled")
            )
        )
        .withColumns(
            {
                "failure_rate": F.expr("n_failed / n_tries"),
                "week": utc_week_start("window_start"),
            }
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(ERROR_RATES, windows),
        lambda: warehouse.write(LATE_TRIES, batch.filter(is_late)),
        lambda: warehouse.write(
            COUNTED_TRIES, batch.withColumn("week", utc_week_start("received_at"))
        ),
    )


def stream_series_table(
    warehouse: Warehouse, downloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``current_series``. Only the latest valid snapshot of each series is fully parsed.

    Each micro-batch contains the new snapshots and, from the state store, the latest snapshot id of each affected
    series. Selecting the latest snapshot therefore needs no table read and no shuffle of file contents.
    """
    snapshots = downloads.filter("content IS NOT NULL").select(
        "download_id", "fetched_at", "content"
    )
    # Group invalid snapshots by download_id so that every one of them is retained.
    selected_snapshots = (
        _validate_snapshots(snapshots)
        .groupBy(
            "series_id",
            "reason",
            F.expr("CASE WHEN reason IS NOT NULL THEN download_id END"),
        )
        .agg(F.expr("max(struct(fetched_at, download_id)) AS newest"))
        .select("newest.download_id", "series_id", "reason")
    )
    updates = snapshots.unionByName(selected_snapshots, allowMissingColumns=True)
    return start_stream(
        warehouse, CURRENT_SERIES.name, updates, _replace_series, interval, "update"
    )


def _replace_series(warehouse: Warehouse, batch: DataFrame) -> None:
    selected_snapshots = checkpoint(
        batch.filter("content IS NULL").select("download_id", "series_id", "reason")
    )
    # If a series' latest snapshot arrived in an earlier batch, the join finds no content and the series is unchanged.
    files = checkpoint(
        join_download_content(selected_snapshots, batch.filter("content IS NOT NULL"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            CURRENT_SERIES, _parse_observations(files.filter("reason IS NULL"))
        ),
        lambda: warehouse.write(UNUSABLE_SNAPSHOTS, files.filter("reason IS NOT NULL")),
    )


def _validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's ``series_id`` and rejection ``reason``, which is null for valid snapshots."""
    reason = F.when(F.col("series_id").isNull(), "bad_file").when(
        ~has_observation(F.col("text")), "no_rows"
    )
    decoded = snapshots.withColumn("text", decode_utf8()).withColumn(
        "series_id", header_series_id("text")
    )
    return decoded.withColumn("reason", reason)


def _parse_observations(files: DataFrame) -> DataFrame:
    """Parse files into one row per file and date, taking the value from the last line for each date."""
    line = F.col("line")
    return (
        files.withColumn("lines", observation_lines(decode_utf8()))
        .withColumn("line", F.explode(last_line_per_date(F.col("lines"))))
        .withColumns(
            {"obs_date": observation_date(line), "value": observation_value(line)}
        )
    )


def stream_object_index_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending downloads and return each asset's latest content metadata and subsequent failure count.

    Returns one row per asset. A late-arriving older download never overwrites a newer one.
    """
    warehouse = Warehouse(spark, root)
    downloads = read_current_stream(warehouse, data_dir, "downloads", files_per_batch)
    stream_object_index(warehouse, downloads).awaitTermination()
    return warehouse.read(ASSET_INDEX)


def stream_fetch_error_rates_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending downloads and return failure rates per host and minute, excluding rows over a week late.

    The most recent windows are included. Excluded rows are written to the late_tries table.
    """
    warehouse = Warehouse(spark, root)
    downloads = read_current_stream(warehouse, data_dir, "downloads", files_per_batch)
    stream_fetch_error_rates(warehouse, downloads).awaitTermination()
    return warehouse.read(ERROR_RATES).drop("week")


def stream_series_table_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending downloads into the typed observation table, where a newer snapshot overwrites its whole series.

    Returns one row per series and date. Files that are unreadable or have no observations are quarantined in the
    unusable_snapshots table.
    """
    warehouse = Warehouse(spark, root)
    downloads = read_current_stream(warehouse, data_dir, "downloads", files_per_batch)
    stream_series_table(warehouse, downloads).awaitTermination()
    return warehouse.read(CURRENT_SERIES)
