"""Apply edits to the dataset catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators.catalog import merge_edits, rejected_edits
from almanac.schemas import SCHEMAS
from almanac.session import run_concurrently
from almanac.sources.ledger import CATALOG, read_current_tables
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

REJECTED_EDITS = Table(
    "rejected_edits", f"{SCHEMAS['catalog_edits']}, reason string", key=("edit_id",)
)


def apply_catalog_edits(
    warehouse: Warehouse, catalog: DataFrame, edits: DataFrame
) -> DataFrame:
    """Overwrite the catalog with its edited version in a single commit, and quarantine rejected edits."""
    merged_catalog, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(CATALOG, merge_edits(catalog, edits)),
        lambda: warehouse.write(REJECTED_EDITS, rejected_edits(edits)),
    )
    return merged_catalog


@with_own_run_ids
def apply_catalog_edits_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge registrations, product bindings, setting changes and removals into the dataset catalog.

    Returns the updated catalog, which later jobs on the same root use. An edit with an unknown action or setting is
    rejected entirely and written to the rejected_edits table. Reapplying the same edits is idempotent.
    """
    catalog, edits = read_current_tables(
        spark, data_dir, root, "dataset_catalog", "catalog_edits"
    )
    return apply_catalog_edits(Warehouse(spark, root, run_id), catalog, edits)
