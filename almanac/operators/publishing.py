"""Change sets (requests that attach a finalized revision to its product) and run outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.digests import stable_id
from almanac.functions.labels import first_matching_label

CHANGE_TYPE = "AddRevisions"
# Placeholder product ID for a dataset that has no product yet.
PRODUCT_ID_PLACEHOLDER = "blank"
HAS_PRODUCT = f"coalesce(product_id, '') NOT IN ('', '{PRODUCT_ID_PLACEHOLDER}')"
IS_ACCEPTED = "change_set_id <> ''"

STATUS_CODES = {
    "up_to_date": 200,
    "published": 200,
    "finalize_failed": 500,
    "publish_failed": 500,
}

# Reasons a change set can't be submitted for an otherwise eligible revision.
PUBLISH_BLOCKER_RULES = {
    "product_not_found": "entity_identifier IS NULL",
    "dataset_not_found": "coalesce(data_set_arn, '') = ''",
}

# Reasons a finalized revision isn't submitted to a product.
PRODUCT_OUTCOME_RULES = {
    "initial_revision": f"NOT ({HAS_PRODUCT})",
    "product_not_found": "entity_identifier IS NULL",
}
# Revision outcomes in pipeline order. The first matching rule applies, and the default is 'published'.
REVISION_OUTCOME_RULES = {
    "import_failed": "n_failed > 0",
    "import_pending": "n_pending > 0",
    "finalize_failed": "finalized IS NOT TRUE",
    **PRODUCT_OUTCOME_RULES,
    "publish_failed": "published_at IS NULL",
}


def status_code(outcome_col: str = "outcome") -> Column:
    """Map an outcome to its HTTP status code, or null if it has none."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in STATUS_CODES.items()
    )
    return F.expr(f"CASE {outcome_col} {when_clauses} END")


def get_publication_times(change_sets: DataFrame) -> DataFrame:
    """Return the request time of each revision's first accepted change set as ``(revision_id, published_at)``."""
    return (
        change_sets.filter(IS_ACCEPTED)
        .groupBy("revision_id")
        .agg(F.min("requested_at").alias("published_at"))
    )


def get_unpublished_revisions(
    revisions: DataFrame, change_sets: DataFrame
) -> DataFrame:
    """Return the revisions that have no accepted change set."""
    return revisions.join(
        get_publication_times(change_sets), "revision_id", "left_anti"
    )


def build_change_sets(revisions: DataFrame, products: DataFrame) -> DataFrame:
    """Build a change set for each finalized revision that has a product.

    ``revisions`` must include the dataset's ``data_set_arn``. ``obstacle`` holds the reason a change set can't be
    submitted, if any. Uses the product recorded on the revision, so a revision created before its dataset had a
    product is never published retroactively.
    """
    eligible_revisions = revisions.filter(f"finalized AND {HAS_PRODUCT}")
    return eligible_revisions.join(products, "product_id", "left").withColumns(
        {
            "change_set_id": stable_id("change set", "revision_id"),
            "change_type": F.lit(CHANGE_TYPE),
            "details": F.expr(
                "to_json(struct(data_set_arn AS DataSetArn, array(revision_arn) AS RevisionArns))"
            ),
            "obstacle": first_matching_label(PUBLISH_BLOCKER_RULES),
        }
    )


def with_revision_outcome(
    revisions: DataFrame, products: DataFrame, change_sets: DataFrame
) -> DataFrame:
    """Add ``revision_outcome``. ``revisions`` must include the job counts ``n_failed`` and ``n_pending``."""
    return (
        revisions.join(get_publication_times(change_sets), "revision_id", "left")
        .join(products, "product_id", "left")
        .select(
            *revisions.columns,
            first_matching_label(REVISION_OUTCOME_RULES, "published").alias(
                "revision_outcome"
            ),
        )
    )


def with_run_outcome(runs: DataFrame, early_exit_rules: dict[str, str]) -> DataFrame:
    """Add ``outcome`` and ``status_code``. The first matching early-exit rule overrides the revision outcome."""
    outcome = F.coalesce(
        first_matching_label(early_exit_rules), "revision_outcome", F.lit("up_to_date")
    )
    return runs.withColumn("outcome", outcome).withColumn("status_code", status_code())
