"""Reports on object store integrity, completeness and storage usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import DEFAULT_PART_SIZE, etag_matches, normalize_etag
from almanac.functions.labels import first_matching_label
from almanac.functions.names import DATASET_FOLDER, object_key
from almanac.operators.assets import get_listed_assets
from almanac.scaling.ordering import WindowGroups, group_size, row_position
from almanac.schemas import OBJECT_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_table, read_current_tables
from almanac.sources.object_store import ObjectStore
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# Part sizes known to have been used for multipart uploads to the store.
KNOWN_PART_SIZES = (DEFAULT_PART_SIZE, 25_600, 1024)
# Etag classification rules. The first matching rule sets the verdict, which defaults to 'mismatch'.
ETAG_AUDIT_RULES = {
    "vanished": "md5 IS NULL",
    "plain": "tag = md5",
    "multipart": "part_size IS NOT NULL",
}
OTHER_OWNER = "(other)"

AUDIT_SAMPLE = Table(
    "audit_sample",
    "bucket string, object_key string, is_faulty boolean, n_objects bigint",
)


def audit_store_etags(verified_objects: DataFrame) -> DataFrame:
    """Classify each etag from ``ObjectStore.verified`` by checksum type, ignoring case and quotes.

    ``false_change`` flags intact objects that change detection would report as modified, because it compares
    etags exactly and supports only one part size.
    """
    return (
        verified_objects.withColumns(
            {"tag": normalize_etag(), "is_exact": etag_matches()}
        )
        .withColumn("verdict", first_matching_label(ETAG_AUDIT_RULES, "mismatch"))
        .selectExpr(
            *OBJECT_KEYS,
            "verdict",
            "part_size",
            "verdict IN ('plain', 'multipart') AND NOT is_exact AS false_change",
            "size <=> indexed_size AS size_ok",
        )
    )


def draw_audit_sample(index: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in ``one_in`` objects per bucket, rounded up, and add the bucket's total as ``n_objects``.

    Objects are ranked by a seeded hash of their bucket and key, and the top-ranked rows form the sample.
    """
    hashed = index.select(
        *OBJECT_KEYS, "etag", F.xxhash64(F.lit(seed), *OBJECT_KEYS).alias("draw")
    )
    ranked = WindowGroups.of(index, "bucket").in_order(
        hashed, ["draw", "object_key"], place=row_position(), n_objects=group_size()
    )
    return ranked.filter(F.col("place") <= F.ceil(F.col("n_objects") / one_in)).drop(
        "draw", "place"
    )


def sample_store_audit(
    warehouse: Warehouse, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Verify a sample of stored objects against their etags.

    The sample is taken from the index, so only sampled objects are checksummed. Files are read in chunks, and
    missing files count as faulty.
    """
    store = ObjectStore(warehouse)
    store.require_folder()
    sampled_objects = checkpoint(draw_audit_sample(store.index(), one_in, seed))
    checksummed = sampled_objects.join(
        store.checksums(sampled_objects.select(*OBJECT_KEYS)), OBJECT_KEYS, "left"
    )
    audit_results = warehouse.replace(
        AUDIT_SAMPLE,
        checksummed.withColumn("is_faulty", ~etag_matches().eqNullSafe(True)),
    )
    return audit_results.groupBy("bucket", "n_objects").agg(
        F.expr("count(*) AS n_sampled"),
        F.expr("count_if(is_faulty) AS n_faulty"),
        F.expr("count_if(is_faulty) / count(*) AS faulty_share"),
    )


def reconcile_store_with_sources(
    sources: DataFrame, catalog: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the keys found only in the source list or only in the store.

    Objects outside a dataset folder aren't assets and are ignored.
    """
    expected = (
        get_listed_assets(sources)
        .join(catalog.filter("bucket <> ''"), "dataset_name")
        .select(
            "bucket", object_key().alias("object_key"), F.lit(True).alias("is_expected")
        )
        .distinct()
    )
    actual = objects.filter(F.col("object_key").contains(DATASET_FOLDER))
    return (
        expected.join(actual, OBJECT_KEYS, "full")
        .filter("is_expected IS NULL OR size IS NULL")
        .selectExpr(
            *OBJECT_KEYS,
            "if(is_expected, 'missing', 'orphan') AS finding",
            "size",
            "modified_at",
        )
    )


def storage_usage_rollup(objects: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Roll up recorded object sizes per owner, per bucket and overall.

    ``repeated_bytes`` counts every snapshot copy of an object version after the first.
    """
    measures = [
        "live_objects",
        "live_bytes",
        "snapshot_objects",
        "snapshot_bytes",
        "repeated_bytes",
    ]
    live_usage = objects.selectExpr(
        *OBJECT_KEYS, "1L AS live_objects", "size AS live_bytes"
    )
    snapshot_usage = (
        revision_assets.groupBy(*OBJECT_KEYS, "etag", "size")
        .agg(F.count_distinct("revision_id").alias("copies"))
        .selectExpr(
            *OBJECT_KEYS,
            "copies AS snapshot_objects",
            "copies * size AS snapshot_bytes",
            "(copies - 1) * size AS repeated_bytes",
        )
    )
    key = F.col("object_key")
    owner = F.when(
        key.contains(DATASET_FOLDER), F.substring_index(key, DATASET_FOLDER, 1)
    ).otherwise(OTHER_OWNER)
    usage = live_usage.unionByName(snapshot_usage, allowMissingColumns=True).withColumn(
        "owner", owner
    )
    # A rollup over empty input returns no rows. Add a row with a null bucket so an empty store reports a zero total.
    placeholder_row = objects.sparkSession.sql("SELECT 0L AS live_objects")
    return (
        usage.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("bucket", "owner")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'dataset' WHEN 1 THEN 'bucket' ELSE 'total' END AS level"
            ),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures),
        )
        .filter("bucket IS NOT NULL OR level = 'total'")
        .select("level", "bucket", "owner", *measures)
    )


def audit_store_tags_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Verify every stored object against its etag and size, and find those a refresh would rewrite unnecessarily.

    Returns one row per object. Its etag matches the plain checksum, a multipart checksum with a known part size, or
    neither. Files of any size are read in chunks, and indexed files missing from the store are reported as 'vanished'.
    """
    return audit_store_etags(
        ObjectStore.over(spark, data_dir, root).verified(KNOWN_PART_SIZES)
    )


@with_own_run_ids
def sample_store_audit_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of objects per bucket whose content doesn't match their etag, sampling 10% by default.

    Sampling is deterministic for a given store and seed. The sampled objects and their results are written to the
    audit_sample table.
    """
    return sample_store_audit(
        Warehouse.over(spark, data_dir, root, run_id, "stored_objects"), one_in, seed
    )


def reconcile_store_with_sources_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find stored files without a source and listed assets without a file, neither of which a refresh detects.

    Returns one row per orphaned or missing key. Nothing is deleted.
    """
    sources, catalog = read_current_tables(
        spark, data_dir, root, "asset_sources", "dataset_catalog"
    )
    return reconcile_store_with_sources(
        sources, catalog, ObjectStore.over(spark, data_dir, root).index()
    )


def storage_usage_rollup_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report live, snapshot and duplicated storage per dataset, per bucket and overall.

    Every revision is a full snapshot, so repeated_bytes is the space that deduplicating object versions would save.
    """
    index = ObjectStore.over(spark, data_dir, root).index()
    return storage_usage_rollup(
        index, read_current_table(spark, data_dir, root, "revision_assets")
    )
