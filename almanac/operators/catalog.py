"""Validate the dataset catalog and merge edits into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.labels import all_matching_labels, first_matching_label
from almanac.functions.names import data_set_id
from almanac.sources.ledger import read_current_table

MAX_DATASET_NAME_LENGTH = 53
MAX_PRODUCT_NAME_LENGTH = 72
SETTING_COLUMNS = ("bucket", "data_set_arn", "product_id", "product_name", "region")

VALIDATION_RULES = {
    "missing_name": "dataset_name = ''",
    "name_too_long": f"length(dataset_name) > {MAX_DATASET_NAME_LENGTH}",
    "missing_bucket": "coalesce(bucket, '') = ''",
    "missing_arn": "coalesce(data_set_arn, '') = ''",
    "arn_without_id": "data_set_arn <> '' AND NOT contains(data_set_arn, '/')",
    "missing_product_id": "coalesce(product_id, '') = ''",
    "product_name_too_long": f"length(product_name) > {MAX_PRODUCT_NAME_LENGTH}",
}

EDIT_REJECTION_RULES = {
    "unknown_action": "(action IN ('set', 'delete')) IS NOT TRUE",
    "unknown_setting": f"exists(settings, entry -> (entry.name IN {SETTING_COLUMNS}) IS NOT TRUE)",
}


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Add ``data_set_id``, the list of ``violations`` and ``is_valid``."""
    return catalog.withColumns(
        {
            "data_set_id": data_set_id(),
            "violations": all_matching_labels(VALIDATION_RULES),
            "is_valid": first_matching_label(VALIDATION_RULES).isNull(),
        }
    )


def get_valid_datasets(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that pass validation. Only these datasets are refreshed."""
    return catalog.filter(first_matching_label(VALIDATION_RULES).isNull())


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the invalid edits with their rejection ``reason``, deduplicated by ``edit_id``."""
    return (
        edits.withColumn("reason", first_matching_label(EDIT_REJECTION_RULES))
        .filter("reason IS NOT NULL")
        .dropDuplicates(["edit_id"])
    )


def merge_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all valid upserts and deletes to the catalog in ``(edited_at, edit_id)`` order, and add ``last_edit_id``.

    Edits aren't replayed sequentially. A dataset's final row depends only on its last delete and the last
    assignment to each setting, which a single aggregation finds regardless of the number of edits.
    """
    edit_order = F.struct("edited_at", "edit_id")
    is_set = F.col("action") == "set"

    def last_assignment(setting: str) -> Column:
        entry = F.expr(
            f"try_element_at(filter(settings, entry -> entry.name = '{setting}'), -1)"
        )
        assignment = F.struct(edit_order.alias("moment"), entry["value"].alias("value"))
        return F.max(F.when(is_set & entry.isNotNull(), assignment)).alias(
            f"new_{setting}"
        )

    def merged_value_expr(setting: str) -> str:
        return f"""CASE WHEN deleted IS NULL AND new_{setting} IS NULL THEN {setting}
                        WHEN deleted IS NULL OR new_{setting}.moment > deleted THEN new_{setting}.value
                   END AS {setting}"""

    net_changes = (
        edits.filter(first_matching_label(EDIT_REJECTION_RULES).isNull())
        .groupBy("dataset_name")
        .agg(
            F.max(edit_order).alias("last_edit"),
            F.max(F.when(~is_set, edit_order)).alias("deleted"),
            *map(last_assignment, SETTING_COLUMNS),
        )
    )
    return (
        catalog.join(net_changes, "dataset_name", "full")
        .filter("deleted IS NULL OR last_edit > deleted")
        .selectExpr(
            "dataset_name",
            *map(merged_value_expr, SETTING_COLUMNS),
            "last_edit.edit_id AS last_edit_id",
        )
    )


def validate_catalog_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate every dataset's required settings and name length limits.

    Returns one row per dataset, with all its violations and the id parsed from its ARN. A dataset requires a name of at
    most 53 characters, a bucket, an ARN containing an id, and a product id. Product names are limited to 72 characters.
    """
    validated = validate_catalog(
        read_current_table(spark, data_dir, root, "dataset_catalog")
    )
    return validated.select("dataset_name", "data_set_id", "violations", "is_valid")
