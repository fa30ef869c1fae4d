"""Run a release in stages that can be executed and restarted individually.

Each stage persists its output under the run id and reads only what earlier stages persisted. Unlike in a refresh, import
jobs copy from the store, so only the first stage needs the download log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.labels import first_matching_label
from almanac.functions.times import add_microsecond, scheduled_start
from almanac.operators.assets import validate_object_keys
from almanac.operators.batches import BATCH_SIZE
from almanac.operators.changes import select_revision_assets, summarize_changes
from almanac.operators.jobs import MAX_PARALLEL_JOBS, job_state_counts, with_job_states
from almanac.operators.publishing import (
    get_unpublished_revisions,
    with_revision_outcome,
)
from almanac.operators.revisions import (
    IS_OPEN,
    finalize_ready_revisions,
    build_open_revisions,
    filter_by_revisions,
)
from almanac.plans.fencing import mark_superseded, revised_since
from almanac.plans.imports import (
    assign_jobs,
    copy_from_store,
    job_id,
    record_ends,
    record_jobs,
)
from almanac.plans.refresh import REFRESH_INPUTS, REFRESH_STATE
from almanac.plans.release import (
    publish,
    record_finalized,
    record_opened,
    saved_progress,
)
from almanac.plans.sync import (
    REJECTION_RULES,
    save_latest_changes,
    stage_payloads,
    stage_uploads,
)
from almanac.plans.uploads import UNSTORED
from almanac.scaling.joins import prepare_for_skew_join
from almanac.schemas import REVISION_ASSET_KEYS, RUN_KEYS
from almanac.session import checkpoint, releasing_shuffles
from almanac.sources.ledger import (
    CHANGE_SETS,
    IMPORT_JOBS,
    JOB_EVENTS,
    REVISION_ASSETS,
    REVISIONS,
    read_current_tables,
)
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

STAGES = ("upload", "open", "plan", "import", "finalize", "publish")

RELEASED_DATASETS = Table(
    "released_datasets",
    "dataset_name string, run_date date, n_keys bigint, stop_reason string",
)


@dataclass(frozen=True)
class StagedRelease:
    """A release that runs in stages. ``refusal`` defines the buckets' write rejection rules; see ``Uploads.stage``."""

    warehouse: Warehouse
    catalog: DataFrame
    downloads: DataFrame
    products: DataFrame
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS
    refusal: Column | None = None

    def run(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """Run the given stages in pipeline order and return the release's current status."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"There is no stage {min(unknown_stages)!r}. The stages are {', '.join(STAGES)}."
            )
        steps = (
            self._upload,
            self._open,
            self._plan,
            self._import,
            self._finalize,
            self._publish,
        )
        with releasing_shuffles(self.warehouse.spark):
            for name, step in zip(STAGES, steps):
                if name in stages:
                    step()
        return self._report()

    def _upload(self) -> None:
        if self.warehouse.run_has_written(RELEASED_DATASETS):
            return
        changes = self._changes()
        assets = validate_object_keys(changes, within=["bucket"]).withColumn(
            "stop_reason", first_matching_label(REJECTION_RULES)
        )
        assets = checkpoint(select_revision_assets(assets, summarize_changes(changes)))
        assets_to_upload = assets.filter("has_changes").join(
            assets.filter("stop_reason IS NOT NULL"), "dataset_name", "left_anti"
        )
        payloads = stage_payloads(self.warehouse, assets_to_upload, self.downloads)
        uploads = stage_uploads(
            self.warehouse, assets_to_upload, payloads, self.refusal
        ).promote("staged_release")
        runs = assets.groupBy(*RUN_KEYS).agg(
            F.count_distinct("object_key").alias("n_keys"),
            F.min("stop_reason").alias("stop_reason"),
        )
        self.warehouse.write(RELEASED_DATASETS, uploads.stop_failed(runs))

    def _open(self) -> None:
        revisions = self.warehouse.read_before_run(REVISIONS)
        latest_revision_times = revisions.groupBy("dataset_name").agg(
            F.max("created_at").alias("last")
        )
        uploaded = self._still_own(
            self._saved("upload", RELEASED_DATASETS).filter("stop_reason IS NULL")
        )
        timestamped = uploaded.join(
            latest_revision_times, "dataset_name", "left"
        ).withColumn(
            "created_at", F.greatest(scheduled_start(), add_microsecond("last"))
        )
        record_opened(
            self.warehouse,
            build_open_revisions(
                timestamped.join(self.catalog, "dataset_name"), "staged_release"
            ),
        )

    def _plan(self) -> None:
        planned_assets = self._changes().join(
            prepare_for_skew_join(self._saved("open", REVISIONS, "open")),
            "dataset_name",
        )
        record_jobs(
            self.warehouse, assign_jobs(planned_assets.select(*REVISION_ASSET_KEYS))
        )

    def _import(self) -> None:
        jobs = self._saved("plan", IMPORT_JOBS, "plan")
        revisions = checkpoint(
            self._still_own(self._of_release(REVISIONS)).filter(IS_OPEN)
        )
        job_states = with_job_states(
            filter_by_revisions(jobs, revisions),
            self.warehouse.read_before_run(JOB_EVENTS),
        )
        incomplete_jobs = checkpoint(
            job_states.filter("state <> 'COMPLETED'").select(*jobs.columns)
        )
        job_results = copy_from_store(
            self.warehouse, incomplete_jobs, self.max_parallel_jobs
        )
        record_ends(self.warehouse, filter_by_revisions(job_results, revisions))

    def _finalize(self) -> None:
        self._saved("import", JOB_EVENTS)
        datasets = self._still_own(self._saved("upload", RELEASED_DATASETS))
        revisions = self._of_release(REVISIONS).join(datasets, "dataset_name")
        progress = saved_progress(self.warehouse, revisions)
        record_finalized(
            self.warehouse,
            finalize_ready_revisions(revisions, progress, F.col("run_date")),
        )

    def _publish(self) -> None:
        self._saved("finalize", REVISIONS, "finalize")
        unpublished = get_unpublished_revisions(
            self._still_own(self._of_release(REVISIONS)),
            self.warehouse.read_before_run(CHANGE_SETS),
        )
        publish(self.warehouse, unpublished, self.products)

    def _report(self) -> DataFrame:
        jobs = self._of_release(IMPORT_JOBS)
        state_counts = (
            with_job_states(jobs, self.warehouse.read(JOB_EVENTS))
            .groupBy("revision_id")
            .agg(*job_state_counts())
        )
        revisions = self._of_release(REVISIONS).join(
            state_counts, "revision_id", "left"
        )
        revisions = with_revision_outcome(
            revisions, self.products, self.warehouse.read(CHANGE_SETS)
        )
        job_sizes = (
            jobs.select("job_id", "revision_id", F.inline("assets"))
            .join(self.warehouse.read(REVISION_ASSETS), REVISION_ASSET_KEYS)
            .groupBy("job_id")
            .agg(F.sum("size").alias("n_bytes"))
        )
        outcome = (
            F.col("revision_outcome")
            if self.warehouse.run_has_written(CHANGE_SETS)
            else F.lit("under_way")
        )
        datasets = self._saved("upload", RELEASED_DATASETS).join(
            revisions, "dataset_name", "left"
        )
        return (
            mark_superseded(
                self.warehouse, datasets.withColumn("outcome", outcome), "outcome"
            )
            .withColumn(
                "job_num",
                F.explode(F.sequence(F.lit(1), F.ceil(F.col("n_keys") / BATCH_SIZE))),
            )
            .withColumn("job_id", F.when(F.isnotnull("revision_id"), job_id()))
            .join(job_sizes, "job_id", "left")
            .select(
                "dataset_name",
                "job_num",
                "job_id",
                F.expr(
                    f"least({BATCH_SIZE}, n_keys - (job_num - 1) * {BATCH_SIZE}) AS n_assets"
                ),
                "n_bytes",
                F.coalesce(first_matching_label(UNSTORED), "outcome").alias("outcome"),
            )
        )

    def _changes(self) -> DataFrame:
        return save_latest_changes(self.warehouse, self.catalog, self.downloads)

    def _saved(self, stage: str, table: Table, step: str = "") -> DataFrame:
        if (df := self.warehouse.written(table, step)) is None:
            raise ValueError(
                f"The stage {stage!r} hasn't been run under this root and run id."
            )
        return df

    def _still_own(self, df: DataFrame) -> DataFrame:
        return df.join(revised_since(self.warehouse), "dataset_name", "left_anti")

    def _of_release(self, table: Table) -> DataFrame:
        """Return the table's current rows for the revisions opened by this release."""
        df = self.warehouse.read(table)
        opened_revisions = self.warehouse.written(REVISIONS, "open")
        return (
            df.limit(0)
            if opened_revisions is None
            else filter_by_revisions(df, opened_revisions)
        )


@with_own_run_ids
def staged_release_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    stages: Sequence[str] = STAGES,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Release the changed datasets in stages, which can be run separately by passing the same root and run id.

    Returns one row per planned import job, with the bytes copied and the dataset's outcome, which is under_way until the
    last stage has run. A dataset with an invalid key or a failed upload is marked store_failed and left unchanged. A
    dataset that a later run revises between stages is marked superseded and skipped by the remaining stages.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, *REFRESH_STATE)
    inputs = read_current_tables(spark, data_dir, root, *REFRESH_INPUTS)
    return StagedRelease(warehouse, *inputs, max_parallel_jobs).run(stages)
