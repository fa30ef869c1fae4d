"""Reports on source reliability and data freshness.

The window functions here operate on one row per date, so partition size is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.digests import content_id
from almanac.functions.labels import first_matching_label
from almanac.functions.names import url_host
from almanac.functions.times import RUN_WEEKDAY
from almanac.operators.assets import get_latest_sources, get_listed_assets
from almanac.operators.payloads import (
    IS_VALID_ATTEMPT,
    MAX_ATTEMPTS,
    aggregate_fetch_results,
    last_run_date,
    get_attempt_results,
)
from almanac.scaling.graphs import connected_components
from almanac.scaling.joins import prepare_for_skew_join
from almanac.scaling.ordering import WindowGroups
from almanac.schemas import ASSET_KEYS, RUN_KEYS
from almanac.session import checkpoint
from almanac.sources.inputs import read_table
from almanac.sources.ledger import read_current_table, read_current_tables
from almanac.sources.web import FetchPolicy

# One month between releases, plus up to a week for the next run to pick up the release.
MAX_AGE_DAYS = 38


def source_reliability(downloads: DataFrame) -> DataFrame:
    """Aggregate fetch outcomes and retry statistics per host and run date.

    A fetch comprises all attempts for one asset in one run. It is attributed to the host of its first attempt with a URL.
    """
    fetches = aggregate_fetch_results(
        get_attempt_results(downloads.filter(IS_VALID_ATTEMPT)),
        F.expr(
            "min_by(url, struct(attempt, download_id)) FILTER (WHERE url IS NOT NULL) AS url"
        ),
        F.expr(
            f"coalesce(min(attempt) FILTER (WHERE succeeded), {MAX_ATTEMPTS}) AS tries"
        ),
    )
    backoff_step_ms = int(FetchPolicy.pause_seconds * 1000)
    return fetches.groupBy(url_host().alias("host"), "run_date").agg(
        F.expr("count(*) AS n_fetches"),
        F.expr("count_if(NOT failed AND tries = 1) AS n_first_try"),
        F.expr("count_if(NOT failed AND tries > 1) AS n_recovered"),
        F.expr("count_if(failed) AS n_exhausted"),
        F.expr("avg(tries) AS mean_tries"),
        # Linear backoff: the delays between attempts are 0, 1, 2, ... times the backoff step.
        F.expr(f"sum({backoff_step_ms} * (tries - 1) * (tries - 2) div 2) AS pause_ms"),
    )


def fetch_outage_streaks(downloads: DataFrame) -> DataFrame:
    """Return each asset's streaks of consecutive failed runs, considering only runs that attempted the asset."""
    attempts = WindowGroups.of(downloads, *ASSET_KEYS).gather(
        get_attempt_results(downloads)
    )
    runs = aggregate_fetch_results(
        attempts,
        F.expr(
            f"max_by(error, struct(attempt, download_id)) FILTER (WHERE {IS_VALID_ATTEMPT}) AS error"
        ),
    )
    latest_first_window = Window.partitionBy(*ASSET_KEYS).orderBy(F.desc("run_date"))
    # Failures in the same streak share the date of the next successful run, so use it as the grouping key.
    recovered_on = F.min(F.when(~F.col("failed"), F.col("run_date"))).over(
        latest_first_window
    )
    return (
        runs.withColumn("recovered_on", recovered_on)
        .filter("failed")
        .groupBy(*ASSET_KEYS, "recovered_on")
        .agg(
            F.expr("min(run_date) AS first_run_date"),
            F.expr("max(run_date) AS last_run_date"),
            F.expr("count(*) AS n_runs"),
            F.expr("max_by(error, run_date) AS last_error"),
        )
        .select(
            *ASSET_KEYS,
            "first_run_date",
            "last_run_date",
            "n_runs",
            "recovered_on",
            "last_error",
        )
    )


def missed_runs(catalog: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the scheduled dates missed between each run and the dataset's next run, or the end of the log."""
    runs = (
        downloads.select(*RUN_KEYS)
        .distinct()
        .join(catalog, "dataset_name", "left_semi")
    )
    next_run = F.lead("run_date").over(
        Window.partitionBy("dataset_name").orderBy("run_date")
    )
    gaps = runs.withColumn("next_run_date", next_run).withColumns(
        {
            "first_due": F.next_day("run_date", RUN_WEEKDAY),
            "last_day": F.coalesce(
                F.date_sub("next_run_date", 1), last_run_date(downloads)
            ),
        }
    )
    return gaps.filter("first_due <= last_day").selectExpr(
        "dataset_name",
        "explode(sequence(first_due, last_day, INTERVAL 7 DAYS)) AS due_date",
        "run_date AS previous_run_date",
        "next_run_date",
    )


def asset_freshness(
    sources: DataFrame, downloads: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Classify each listed asset as fresh, stale or never fetched by the age of its latest new content.

    Age is measured to the last run date in the log. Previously seen content doesn't count as new when served again.
    """
    content_dates = (
        downloads.filter("content IS NOT NULL")
        .groupBy(*ASSET_KEYS, content_id("content"))
        .agg(F.min("run_date").alias("first_on"), F.max("run_date").alias("last_on"))
        .groupBy(*ASSET_KEYS)
        .agg(
            F.max("last_on").alias("last_success_on"),
            F.max("first_on").alias("last_new_on"),
        )
    )
    status = first_matching_label(
        {
            "never_fetched": "last_new_on IS NULL",
            "stale": f"age_days > {max_age_days:d}",
        },
        "fresh",
    )
    return (
        get_listed_assets(sources)
        .join(content_dates, ASSET_KEYS, "left")
        .withColumn("age_days", F.date_diff(last_run_date(downloads), "last_new_on"))
        .withColumn("status", status)
    )


def shared_source_groups(sources: DataFrame) -> DataFrame:
    """Group datasets into connected components by shared source URL.

    To avoid pairwise edges, datasets that share a URL are linked only to its owner, the one whose name sorts first.
    """
    dataset_urls = checkpoint(
        get_latest_sources(sources).selectExpr(
            "dataset_name", "CASE WHEN contains(url, '://') THEN url END AS url"
        )
    )
    valid_urls = dataset_urls.filter("url IS NOT NULL")
    url_owners = valid_urls.groupBy("url").agg(F.min("dataset_name").alias("owner"))
    edges = valid_urls.join(prepare_for_skew_join(url_owners), "url").selectExpr(
        "dataset_name AS node", "owner AS other"
    )
    components = connected_components(edges).withColumnRenamed("node", "dataset_name")

    # Attribute each URL to its owner so that it is counted only once.
    members = (
        dataset_urls.selectExpr("dataset_name", "0 AS owned")
        .union(url_owners.selectExpr("owner", "1"))
        .groupBy("dataset_name")
        .agg(F.sum("owned").alias("owned"))
        .join(components, "dataset_name", "left")
        .selectExpr(
            "dataset_name", "coalesce(component, dataset_name) AS group_name", "owned"
        )
    )
    group_sizes = members.groupBy("group_name").agg(
        F.count("*").alias("n_datasets"), F.sum("owned").alias("n_urls")
    )
    return members.join(prepare_for_skew_join(group_sizes), "group_name").select(
        "dataset_name", "group_name", "n_datasets", "n_urls"
    )


def source_reliability_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report how often downloads needed or exhausted retries, and the total backoff time, per host and run date.

    A fetch succeeds on the first attempt, recovers on a retry, or is exhausted after five attempts.
    """
    return source_reliability(read_current_table(spark, data_dir, root, "downloads"))


def fetch_outage_streaks_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find streaks of runs in which an asset failed to download, and whether it recovered.

    Returns one row per streak, including single failures, with its last error. Weeks without a run don't end a streak.
    """
    return fetch_outage_streaks(read_current_table(spark, data_dir, root, "downloads"))


def missed_runs_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the missed weekly runs of each dataset.

    Returns one row per Friday after the dataset's first run with no download attempt, with the previous and next
    run dates.
    """
    return missed_runs(
        *read_current_tables(spark, data_dir, root, "dataset_catalog", "downloads")
    )


def asset_freshness_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Report how long ago each listed asset's source last delivered new content.

    Updates are expected monthly, so by default an asset is stale after more than a month and a week without new content.
    """
    return asset_freshness(
        *read_current_tables(spark, data_dir, root, "asset_sources", "downloads"),
        max_age_days,
    )


def shared_source_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets that share source URLs, directly or transitively, so each group can be refreshed together.

    Returns one row per dataset. A group is named after the dataset that sorts first, and no URL belongs to two groups.
    """
    return shared_source_groups(read_table(spark, data_dir, "asset_sources"))
