"""Reports on published assets, publication latency, publication request validity, and product status."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.arrays import bind_once
from almanac.functions.labels import first_matching_label
from almanac.functions.names import REVISIONS_FOLDER
from almanac.operators.publishing import (
    CHANGE_TYPE,
    HAS_PRODUCT,
    IS_ACCEPTED,
    get_publication_times,
)
from almanac.operators.revisions import get_latest_revisions
from almanac.operators.versions import build_asset_versions
from almanac.scaling.intervals import range_min_join
from almanac.scaling.joins import prepare_for_skew_join
from almanac.schemas import ASSET_KEYS, OBJECT_KEYS
from almanac.sources.ledger import read_current_tables

REQUEST_AUDIT_RULES = {
    "unknown_revision": "revision_arn IS NULL",
    "not_finalized": "finalized IS NOT TRUE",
    "wrong_type": f"change_type IS DISTINCT FROM '{CHANGE_TYPE}'",
    "wrong_entity": "(entity_identifier = product_entity AND entity_type = product_type) IS NOT TRUE",
    "bad_details": """(schema_of_variant(parsed.DataSetArn) = 'STRING'
        AND schema_of_variant(parsed.RevisionArns) LIKE 'ARRAY%') IS NOT TRUE""",
    "wrong_revision": """schema_of_variant(parsed.RevisionArns) <> 'ARRAY<STRING>'
        OR try_cast(parsed.RevisionArns AS array<string>) IS DISTINCT FROM array(revision_arn)""",
    "wrong_dataset": f"NOT startswith(revision_arn, concat(string(parsed.DataSetArn), '{REVISIONS_FOLDER}'))",
    "duplicate": "struct(requested_at, change_set_id) > first_request",
}
PRODUCT_STATE_RULES = {
    "behind": "n_waiting > 0",
    "unused": "n_datasets = 0",
    "empty": "n_published = 0",
}


def get_published_revisions(revisions: DataFrame, change_sets: DataFrame) -> DataFrame:
    """Return finalized revisions with an accepted request, adding the earliest such request's time as ``published_at``."""
    return revisions.filter("finalized").join(
        get_publication_times(change_sets), "revision_id"
    )


def get_published_assets_as_of(
    revisions: DataFrame,
    change_sets: DataFrame,
    revision_assets: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the assets of each dataset's latest revision among those published at or before ``as_of``."""
    published_revisions = get_published_revisions(revisions, change_sets).filter(
        F.col("published_at") <= as_of
    )
    return (
        revision_assets.join(get_latest_revisions(published_revisions), "revision_id")
        .select(
            "dataset_name",
            *OBJECT_KEYS,
            "revision_id",
            "product_id",
            "published_at",
            "etag",
            "size",
        )
        .distinct()
    )


def compute_publication_latency(
    downloads: DataFrame, revisions: DataFrame, change_sets: DataFrame
) -> DataFrame:
    """Compute the lag between each asset change and its publication.

    A change is matched to the earliest-published revision among those created while that asset version was current.
    """
    changes = (
        build_asset_versions(downloads)
        .filter("version_no > 1")
        .select(*ASSET_KEYS, "version_no", "valid_from", "valid_to")
    )
    publications = get_published_revisions(revisions, change_sets).selectExpr(
        "dataset_name",
        "created_at AS instant",
        "struct(published_at, revision_id) AS value",
    )
    return range_min_join(changes, publications, "dataset_name").selectExpr(
        *ASSET_KEYS,
        "version_no",
        "valid_from AS changed_at",
        "least.revision_id",
        "least.published_at",
        # unix_seconds also floors negative lags, whereas integer division would truncate them toward zero.
        "unix_seconds(timestamp_micros(unix_micros(least.published_at) - unix_micros(valid_from))) AS lag_seconds",
    )


def parse_details(details_col: str = "details") -> Column:
    """Parse ``DataSetArn`` and ``RevisionArns`` as variants, returning null unless the text is one strict JSON object."""
    # Spark's parser ignores anything after the first value. To detect trailing content, append a sentinel field
    # that is only parsed if nothing else follows that value. It holds the input's checksum, so the input can't spoof it.
    checksum = F.md5(details_col)
    envelope = F.from_json(
        F.concat(
            F.lit('{"body":'), details_col, F.lit(',"seal":"'), checksum, F.lit('"}')
        ),
        "body struct<DataSetArn: variant, RevisionArns: variant>, seal string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), details_col, F.lit("]"))) == 1
    )
    return F.when(
        is_single_value,
        bind_once(
            envelope, lambda parsed: F.when(parsed["seal"] == checksum, parsed["body"])
        ),
    )


def audit_change_sets(
    change_sets: DataFrame, revisions: DataFrame, products: DataFrame
) -> DataFrame:
    """Label each distinct accepted request with the first matching rule in ``REQUEST_AUDIT_RULES``, or 'ok'."""
    accepted = change_sets.filter(IS_ACCEPTED)
    first_requests = accepted.groupBy("revision_id").agg(
        F.expr("min(struct(requested_at, change_set_id)) AS first_request")
    )
    entities = products.selectExpr(
        "product_id",
        "entity_identifier AS product_entity",
        "entity_type AS product_type",
    )
    return (
        accepted.distinct()
        .withColumn("parsed", parse_details())
        .join(prepare_for_skew_join(first_requests), "revision_id")
        .join(revisions.join(entities, "product_id", "left"), "revision_id", "left")
        .select(
            "revision_id",
            "change_set_id",
            "requested_at",
            first_matching_label(REQUEST_AUDIT_RULES, "ok").alias("verdict"),
        )
    )


def get_product_status(
    products: DataFrame,
    catalog: DataFrame,
    revisions: DataFrame,
    change_sets: DataFrame,
) -> DataFrame:
    """Return the publication status of each product, with its dataset and revision counts.

    A revision counts as waiting if it is finalized for the product but has no accepted publication request.
    """
    dataset_counts = (
        catalog.filter(HAS_PRODUCT)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_datasets"))
    )
    publication_stats = (
        revisions.filter(f"finalized AND {HAS_PRODUCT}")
        .join(get_publication_times(change_sets), "revision_id", "left")
        .groupBy("product_id")
        .agg(
            F.expr("count(published_at) AS n_published"),
            F.expr("max(published_at) AS last_published_at"),
            F.expr("count_if(published_at IS NULL) AS n_waiting"),
            F.expr(
                "min(created_at) FILTER (WHERE published_at IS NULL) AS waiting_since"
            ),
        )
    )
    return (
        products.select("product_id")
        .join(dataset_counts, "product_id", "left")
        .join(publication_stats, "product_id", "left")
        .fillna(0)
        .withColumn("status", first_matching_label(PRODUCT_STATE_RULES, "current"))
    )


def published_assets_as_of_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """List the files that were current for each dataset's subscribers at a given point in time.

    Rejected requests and requests made after ``as_of`` are ignored.
    """
    tables = read_current_tables(
        spark, data_dir, root, "revisions", "change_sets", "revision_assets"
    )
    return get_published_assets_as_of(*tables, as_of)


def publication_latency_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure how long each source change took to reach subscribers, and identify changes that were never published.

    Returns one row per asset version after the first. The lag is null if no published revision included that version.
    """
    return compute_publication_latency(
        *read_current_tables(
            spark, data_dir, root, "downloads", "revisions", "change_sets"
        )
    )


def audit_change_sets_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate every accepted publication request, including its JSON details, against its revision and product.

    Returns one row per distinct request, with the first failed check or 'ok'. Any request after a revision's first
    is a duplicate.
    """
    return audit_change_sets(
        *read_current_tables(
            spark, data_dir, root, "change_sets", "revisions", "products"
        )
    )


def product_status_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report whether each product's finalized revisions are all published, and when the oldest pending one was created.

    Returns one row per product. The status is 'behind' if revisions await publication, 'unused' if no dataset is
    mapped to the product, 'empty' if nothing was ever published, and 'current' otherwise.
    """
    tables = read_current_tables(
        spark, data_dir, root, "products", "dataset_catalog", "revisions", "change_sets"
    )
    return get_product_status(*tables)
