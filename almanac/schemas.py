"""Schemas and key columns of the input tables."""

# Keys of a dataset's file: as an asset before it is stored, and as an object afterwards.
ASSET_KEYS = ["dataset_name", "asset_name"]
OBJECT_KEYS = ["bucket", "object_key"]
# Keys of the downloads on one run date, per dataset and per asset.
RUN_KEYS = ["dataset_name", "run_date"]
FETCH_KEYS = [*ASSET_KEYS, "run_date"]
# Key of an object's copy in a revision.
REVISION_ASSET_KEYS = ["revision_id", *OBJECT_KEYS]

SCHEMAS = {
    "dataset_catalog": """dataset_name string, bucket string, data_set_arn string, product_id string,
        product_name string, region string""",
    "catalog_edits": """edit_id bigint, dataset_name string, edited_at timestamp, action string,
        settings array<struct<name: string, value: string>>""",
    "products": "product_id string, entity_identifier string, entity_type string",
    "asset_sources": """source_id bigint, dataset_name string, asset_name string, url string,
        series_id string, first_month date""",
    "downloads": """download_id bigint, dataset_name string, asset_name string, url string, run_date date,
        attempt int, fetched_at timestamp, received_at timestamp, elapsed_ms int, http_status int,
        error string, content binary""",
    "stored_objects": """object_key string, bucket string, etag string, size bigint, modified_at timestamp,
        content binary""",
    "revisions": """revision_id string, dataset_name string, revision_arn string, product_id string,
        created_at timestamp, comment string, finalized boolean""",
    "import_jobs": """job_id string, revision_id string, started_at timestamp,
        assets array<struct<bucket: string, object_key: string>>""",
    "job_events": "job_id string, seq bigint, observed_at timestamp, state string, errors array<string>",
    "revision_assets": "revision_id string, bucket string, object_key string, etag string, size bigint",
    "change_sets": """revision_id string, change_set_id string, requested_at timestamp, change_type string,
        entity_identifier string, entity_type string, details string""",
    "series_history": """obs_id bigint, dataset_name string, series_id string, released_on date,
        obs_date date, value decimal(18,4), corrupt_record string""",
}
