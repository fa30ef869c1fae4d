"""Streaming monitor that checks whether finalized revisions are published on time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.functions.labels import first_matching_label
from almanac.functions.times import RUN_TIMEOUT_INTERVAL, utc_week_start
from almanac.operators.publishing import HAS_PRODUCT, IS_ACCEPTED
from almanac.schemas import SCHEMAS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_stream
from almanac.sources.warehouse import Table, Warehouse
from almanac.streaming.batches import in_weeks_of, start_stream, touched_by

PUBLICATION_REQUESTS = Table(
    "publication_requests",
    f"{SCHEMAS['change_sets']}, week date",
    partition_by=("week",),
)
PUBLICATION_STATUS = Table(
    "publication_status",
    "revision_id string, dataset_name string, n_requests bigint, published_at timestamp, status string",
    key=("revision_id",),
)
STATUS_CONDITIONS = {
    "published": "published_at IS NOT NULL",
    "refused": "n_requests > 0",
}


def stream_publication_watch(
    warehouse: Warehouse,
    revisions: DataFrame,
    change_sets: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``publication_status``, whether a revision or its requests arrive first.

    A stream-stream outer join would delay the latest revisions until the watermark passed them, and drop any data
    arriving after that. Instead, the streams are unioned and then joined within each micro-batch, which contains the
    new requests and, from the state store, each new or affected revision.
    """
    publishable = revisions.filter(f"finalized AND {HAS_PRODUCT}").select(
        "revision_id", "dataset_name", "created_at"
    )
    affected_revisions = (
        publishable.unionByName(
            change_sets.select("revision_id"), allowMissingColumns=True
        )
        .groupBy("revision_id")
        .agg(
            F.max("dataset_name").alias("dataset_name"),
            F.max("created_at").alias("created_at"),
        )
    )
    updates = change_sets.unionByName(affected_revisions, allowMissingColumns=True)
    return start_stream(
        warehouse, PUBLICATION_STATUS.name, updates, _update_status, interval, "update"
    )


def _update_status(warehouse: Warehouse, batch: DataFrame) -> None:
    batch = checkpoint(batch)
    new_requests = batch.filter("requested_at IS NOT NULL").withColumn(
        "week", utc_week_start("requested_at")
    )
    revisions = batch.filter("created_at IS NOT NULL").select(
        "revision_id", "dataset_name", "created_at"
    )
    existing_requests = warehouse.read_before_run(
        PUBLICATION_REQUESTS, touched_by(revisions, ["revision_id"])
    )
    existing_requests = existing_requests.filter(
        in_weeks_of(
            revisions, "created_at", F.expr(f"created_at + {RUN_TIMEOUT_INTERVAL}")
        )
    )
    requests = (
        warehouse.write(PUBLICATION_REQUESTS, new_requests)
        .unionByName(existing_requests)
        .distinct()
    )
    on_time_stats = (
        requests.join(revisions, "revision_id")
        .filter(
            f"requested_at BETWEEN created_at AND created_at + {RUN_TIMEOUT_INTERVAL}"
        )
        .groupBy("revision_id")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr(f"min(requested_at) FILTER (WHERE {IS_ACCEPTED}) AS published_at"),
        )
    )
    status = (
        revisions.join(on_time_stats, "revision_id", "left")
        .fillna(0, ["n_requests"])
        .withColumn("status", first_matching_label(STATUS_CONDITIONS, "overdue"))
    )
    warehouse.write(PUBLICATION_STATUS, status)


def stream_publication_watch_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending revisions and publication requests, and flag the revisions not published before the timeout.

    Returns one row per finalized revision with a product. The status is based on the requests made within 900 seconds
    of the revision's creation: published, refused, or overdue if there were none.
    """
    warehouse = Warehouse(spark, root)
    streams = (
        read_current_stream(warehouse, data_dir, name, files_per_batch)
        for name in ("revisions", "change_sets")
    )
    stream_publication_watch(warehouse, *streams).awaitTermination()
    return warehouse.read(PUBLICATION_STATUS)
