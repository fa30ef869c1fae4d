"""Download the listed sources from the web.

Each distinct URL is fetched once, even if several assets share it. All attempts are persisted to ``responses`` before
they are read, so neither downstream steps nor a restart repeat the requests.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import byte_count
from almanac.operators.assets import get_latest_sources
from almanac.operators.catalog import get_valid_datasets
from almanac.operators.jobs import MAX_PARALLEL_JOBS
from almanac.plans.refresh import REFRESH_STATE, RefreshOptions, refresh
from almanac.scaling.joins import with_join_hint
from almanac.scaling.ordering import last_per_group
from almanac.schemas import ASSET_KEYS
from almanac.session import checkpoint
from almanac.sources.inputs import read_table
from almanac.sources.ledger import DOWNLOADS, read_current_tables
from almanac.sources.turns import acquire_fencing_token
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids
from almanac.sources.web import FetchPolicy, Opener, UrlOpener, download

RESPONSES = Table(
    "responses",
    "url string, attempt int, fetched_at timestamp, elapsed_ms int, http_status int, error string, content binary",
)


def fetch_sources(
    warehouse: Warehouse,
    sources: DataFrame,
    opener: Opener = UrlOpener(),
    policy: FetchPolicy = FetchPolicy(),
    request_details: DataFrame | None = None,
) -> DataFrame:
    """Download every listed asset and report its attempt count and either its payload size and MD5 or its last error.

    ``request_details`` optionally supplies extra columns per ``url`` for the opener, such as ``headers``.
    """
    assets = checkpoint(get_latest_sources(sources).select(*ASSET_KEYS, "url"))
    requests = assets.select("url").distinct()
    if request_details is not None:
        requests = requests.join(request_details, "url", "left")
    responses = warehouse.write(RESPONSES, download(requests, opener, policy))
    response_metrics = responses.select(
        F.col("url").alias("requested"),
        F.col("attempt").alias("attempts"),
        byte_count("content").alias("size"),
        F.md5("content").alias("md5"),
        "error",
    )
    last_attempts = last_per_group(response_metrics, ["requested"], "attempts")
    return assets.join(last_attempts, F.expr("url <=> requested")).drop("requested")


def log_downloads(
    warehouse: Warehouse,
    sources: DataFrame,
    run_date: date,
    opener: Opener = UrlOpener(),
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Download every listed asset and append the attempts to the download log under ``run_date``."""
    assets = checkpoint(
        get_latest_sources(sources).selectExpr(*ASSET_KEYS, "url AS listed_url")
    )
    requests = assets.selectExpr("listed_url AS url").distinct()
    responses = warehouse.write(RESPONSES, download(requests, opener, policy))
    first_id = (
        warehouse.read_before_run(DOWNLOADS).agg(F.max("download_id")).first()[0] or 0
    ) + 1
    attempts = responses.join(
        with_join_hint(assets), F.expr("url <=> listed_url")
    ).withColumns(
        {
            "download_id": F.monotonically_increasing_id() + first_id,
            "run_date": F.lit(run_date),
            "received_at": F.current_timestamp(),
        }
    )
    return warehouse.write(DOWNLOADS, attempts)


def _build_fetch_policy(
    pause_seconds: float, timeout_seconds: float, host_connections: int
) -> FetchPolicy:
    return FetchPolicy(
        pause_seconds=pause_seconds,
        timeout_seconds=timeout_seconds,
        host_connections=host_connections,
    )


@with_own_run_ids
def fetch_sources_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    pause_seconds: float = FetchPolicy.pause_seconds,
    timeout_seconds: float = FetchPolicy.timeout_seconds,
    host_connections: int = FetchPolicy.host_connections,
) -> DataFrame:
    """Check the availability of every listed source by downloading it, with up to five attempts and backoff.

    Returns one row per listed asset, with its attempt count and either its payload size and MD5 or its last error.
    Does not modify the store or the download log.
    """
    policy = _build_fetch_policy(pause_seconds, timeout_seconds, host_connections)
    return fetch_sources(
        Warehouse(spark, root, run_id),
        read_table(spark, data_dir, "asset_sources"),
        policy=policy,
    )


@with_own_run_ids
def fetch_and_refresh_job(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: str | None = None,
    run_date: date | None = None,
    screen: bool = False,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
    probe: bool = False,
    catch_up: bool = False,
    pause_seconds: float = FetchPolicy.pause_seconds,
    timeout_seconds: float = FetchPolicy.timeout_seconds,
    host_connections: int = FetchPolicy.host_connections,
    opener: Opener = UrlOpener(),
) -> DataFrame:
    """Download the sources of all valid datasets into the log, then refresh from those downloads.

    This is the entry point for scheduled runs. Returns the result of refresh. The run date defaults to today (UTC).
    """
    warehouse = Warehouse.over(
        spark, data_dir, root, run_id, *REFRESH_STATE, "downloads"
    )
    acquire_fencing_token(warehouse)
    policy = _build_fetch_policy(pause_seconds, timeout_seconds, host_connections)
    catalog, sources, products = read_current_tables(
        spark, data_dir, root, "dataset_catalog", "asset_sources", "products"
    )
    valid_sources = sources.join(
        get_valid_datasets(catalog), "dataset_name", "left_semi"
    )
    downloads = log_downloads(
        warehouse, valid_sources, run_date or datetime.now(UTC).date(), opener, policy
    )
    return refresh(
        warehouse,
        catalog,
        downloads,
        products,
        RefreshOptions(screen, max_parallel_jobs, probe, catch_up),
    )
