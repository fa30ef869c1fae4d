"""Diffs between consecutive finalized revisions, and rename lineage of current assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.labels import first_matching_label
from almanac.scaling.graphs import find_root_nodes
from almanac.scaling.ordering import (
    WindowGroups,
    next_value,
    group_size,
    row_position,
    previous,
)
from almanac.schemas import OBJECT_KEYS, REVISION_ASSET_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_tables


def sequence_finalized_revisions(revisions: DataFrame) -> DataFrame:
    """Return each dataset's finalized revisions with their row number (``place``), count, and previous and next ids."""
    finalized = revisions.filter("finalized").select(
        "dataset_name", "created_at", "revision_id"
    )
    return WindowGroups.of(finalized, "dataset_name").in_order(
        finalized,
        ["created_at", "revision_id"],
        place=row_position(),
        n_finalized=group_size(),
        previous_revision_id=previous("revision_id"),
        next_revision_id=next_value("revision_id"),
    )


def _diff_consecutive_revisions(
    revision_sequence: DataFrame, revision_assets: DataFrame
) -> DataFrame:
    """Return the assets added, removed or modified in each revision.

    Each asset row is used twice: as the new side of its own revision's diff and the old side of the next revision's.
    """
    diff_sides_expr = (
        "stack(2, revision_id, true, next_revision_id, false) AS (revision_id, is_new)"
    )
    diff_sides = (
        revision_assets.join(
            revision_sequence.select("revision_id", "next_revision_id"), "revision_id"
        )
        .selectExpr(*OBJECT_KEYS, "etag", "size", diff_sides_expr)
        .filter("revision_id IS NOT NULL")
    )
    return (
        diff_sides.groupBy(*REVISION_ASSET_KEYS)
        .agg(
            F.expr("max(etag) FILTER (WHERE NOT is_new) AS old_etag"),
            F.expr("max(etag) FILTER (WHERE is_new) AS new_etag"),
            F.expr("max(size) FILTER (WHERE NOT is_new) AS old_size"),
            F.expr("max(size) FILTER (WHERE is_new) AS new_size"),
        )
        .filter("old_etag IS DISTINCT FROM new_etag")
        .withColumn(
            "change",
            first_matching_label(
                {"added": "old_etag IS NULL", "removed": "new_etag IS NULL"}, "modified"
            ),
        )
        .join(revision_sequence, "revision_id")
    )


def compute_revision_diffs(
    revisions: DataFrame, revision_assets: DataFrame
) -> DataFrame:
    """Return the assets whose etag differs from the dataset's previous finalized revision.

    An asset missing from one side of the diff counts as size 0 on that side.
    """
    return _diff_consecutive_revisions(
        sequence_finalized_revisions(revisions), revision_assets
    ).selectExpr(
        *REVISION_ASSET_KEYS,
        "dataset_name",
        "previous_revision_id",
        "change",
        "old_etag",
        "new_etag",
        "coalesce(new_size, 0) - coalesce(old_size, 0) AS size_delta",
    )


def trace_asset_renames(revisions: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Trace each current asset through its renames to its original key and revision.

    A rename is detected when a revision adds one key and removes another with the same etag, and no other key
    added or removed in that revision has that etag.

    Each graph node is a span of consecutive revisions containing a key, identified by the key and the revision that
    added it. Renames are the edges between spans, so the traversal cost depends on the number of key changes
    rather than the number of revisions.
    """
    span_id = F.struct("place", *REVISION_ASSET_KEYS)
    key_changes = checkpoint(
        _diff_consecutive_revisions(
            sequence_finalized_revisions(revisions), revision_assets
        )
        .filter("change <> 'modified'")
        .select(
            "dataset_name",
            *OBJECT_KEYS,
            "place",
            "n_finalized",
            F.expr("change = 'added' AS appears"),
            F.coalesce("new_etag", "old_etag").alias("etag"),
            span_id.alias("node"),
        )
    )
    # Additions and removals of a key alternate, so the row before a removal identifies the span that it ends.
    key_changes = WindowGroups.of(key_changes, "dataset_name", *OBJECT_KEYS).in_order(
        key_changes,
        ["place"],
        ended_stay=previous("node"),
        next_move=next_value("place"),
    )
    renames = (
        key_changes.groupBy("dataset_name", "place", "etag")
        .agg(
            F.expr("count(*) = 2 AND count_if(appears) = 1 AS is_rename"),
            F.expr("max(node) FILTER (WHERE appears) AS node"),
            F.expr("max(ended_stay) FILTER (WHERE NOT appears) AS parent"),
        )
        .filter("is_rename")
    )
    return (
        key_changes.filter("appears AND next_move IS NULL")
        .join(find_root_nodes(renames), "node", "left")
        .withColumn("origin", F.coalesce("origin", "node"))
        .selectExpr(
            "dataset_name",
            *OBJECT_KEYS,
            "origin.object_key AS origin_key",
            "origin.revision_id AS origin_revision_id",
            "coalesce(n_links, 0) AS n_renames",
            "n_finalized - origin.place + 1 AS n_revisions",
        )
    )


def revision_diffs_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Produce release notes: the assets added, removed or modified between consecutive finalized revisions.

    Returns one row per revision and changed asset. Unfinalized revisions are skipped, and every asset in a dataset's
    first finalized revision counts as added.
    """
    return compute_revision_diffs(
        *read_current_tables(spark, data_dir, root, "revisions", "revision_assets")
    )


def trace_asset_renames_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Trace each current asset back through its renames to the key and revision where it first appeared.

    Returns one row per asset in each dataset's latest finalized revision. Rename chains can be of any length.
    """
    return trace_asset_renames(
        *read_current_tables(spark, data_dir, root, "revisions", "revision_assets")
    )
