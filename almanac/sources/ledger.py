"""Mutable input tables: the catalog, the download log, the series history and the revision records.

Jobs never write to the input folder. Their changes go to warehouse tables of the same names, and
``read_current_tables`` combines the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.schemas import REVISION_ASSET_KEYS, SCHEMAS
from almanac.sources.commit_feed import stream_commits
from almanac.sources.inputs import read_stream, read_table
from almanac.sources.warehouse import Table, Warehouse

CATALOG = Table("dataset_catalog", f"{SCHEMAS['dataset_catalog']}, last_edit_id bigint")
DOWNLOADS = Table("downloads", SCHEMAS["downloads"], partition_by=("run_date",))
SERIES_HISTORY = Table("series_history", SCHEMAS["series_history"])
REVISIONS = Table(
    "revisions",
    f"{SCHEMAS['revisions']}, opened_by string, turn bigint",
    key=("revision_id",),
    optional=("opened_by", "turn"),
)
# Keyed by job_id because a job is written when it is planned, then upserted with its actual start time.
IMPORT_JOBS = Table("import_jobs", SCHEMAS["import_jobs"], key=("job_id",))
# Keyed by job_id so that a rerun replaces the job's poll events. Otherwise a stale ERROR would remain its final status.
JOB_EVENTS = Table("job_events", SCHEMAS["job_events"], key=("job_id",))
REVISION_ASSETS = Table(
    "revision_assets", SCHEMAS["revision_assets"], key=tuple(REVISION_ASSET_KEYS)
)
CHANGE_SETS = Table("change_sets", SCHEMAS["change_sets"])
# Change detection results from comparing each run's payloads with the object store.
CHANGES = Table(
    "changes",
    """dataset_name string, asset_name string, bucket string, object_key string, run_date date, download_id bigint,
    failed boolean, md5 string, size bigint, stored_etag string, stored_size bigint, change_type string,
    has_changes boolean, turn bigint""",
)

_MUTABLE_TABLES = {
    table.name: table
    for table in (
        CATALOG,
        DOWNLOADS,
        SERIES_HISTORY,
        REVISIONS,
        IMPORT_JOBS,
        JOB_EVENTS,
        REVISION_ASSETS,
        CHANGE_SETS,
    )
}


def read_current_table(
    spark: SparkSession, data_dir: str, root: str | None, name: str
) -> DataFrame:
    """Read an input table, including any changes that earlier jobs have written under ``root``."""
    if root is None or name not in _MUTABLE_TABLES:
        return read_table(spark, data_dir, name)
    return Warehouse.over(spark, data_dir, root, None, name).read(_MUTABLE_TABLES[name])


def read_current_tables(
    spark: SparkSession, data_dir: str, root: str | None, *names: str
) -> list[DataFrame]:
    """Read each named table with ``read_current_table``, in the order given."""
    return [read_current_table(spark, data_dir, root, name) for name in names]


def read_current_stream(
    warehouse: Warehouse, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, unioned with the writes that other jobs commit to it in the warehouse."""
    input_df = read_stream(warehouse.spark, data_dir, name, files_per_batch)
    return input_df.union(
        stream_commits(warehouse, _MUTABLE_TABLES[name], files_per_batch).select(
            *input_df.columns
        )
    )
