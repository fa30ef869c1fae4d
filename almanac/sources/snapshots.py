"""Snapshots of each revision's objects, stored as Parquet files under ``<root>/snapshots``.

A task reads a job's objects, writes them and finalizes the file with the job's manifest, which records the copied
objects and the start and end times. The file is published atomically, which commits the job. Jobs therefore complete
independently, and neither a task retry nor a restarted run copies a committed job again. Objects are stored in parts,
so there is no limit on their size.

A job's file is written to its revision's folder. However, creating a folder and a file costs far more time and disk
space than the few kilobytes that most jobs copy. In runs with many jobs, each task therefore batches its small jobs
into shared files under ``shared-*`` folders and commits them together. The manifests map each job to its file.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.functions.digests import DEFAULT_PART_SIZE, stable_id
from almanac.functions.names import object_path
from almanac.scaling.joins import join_files
from almanac.scaling.ordering import first_per_group, last_per_group
from almanac.schemas import OBJECT_KEYS, REVISION_ASSET_KEYS, SCHEMAS
from almanac.session import checkpoint, create_marker, spread, task_count_for_load
from almanac.sources.folders import Folder, Record, to_arrow_batches, open_folder
from almanac.sources.object_files import Checksums
from almanac.sources.warehouse import Table, Warehouse

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_COLUMNS_DDL = """copies array<struct<bucket: string, object_key: string, etag: string, size: bigint>>,
    missing array<struct<bucket: string, object_key: string>>, errors array<string>"""
# A failed job has no file. Keyed by job so that rerunning a job replaces its copies.
MANIFESTS = Table(
    "manifests",
    f"{SCHEMAS['import_jobs']}, ended_at timestamp, file string, {_RESULT_COLUMNS_DDL}",
    ("job_id",),
)

# When a run has more jobs than this, small jobs are batched into shared files.
MAX_JOB_FILES_SETTING = "spark.almanac.maxJobFiles"
DEFAULT_MAX_JOB_FILES = 500
_SMALL_JOB_BYTES = 1024 * 1024
# Commit a shared file once any of these limits is reached. They bound task memory and the work lost on interruption.
_SHARED_BYTES = 16 * 1024 * 1024
_SHARED_ROWS = 10_000
_SHARED_SECONDS = 10
_ASSETS_PER_TASK = 100_000

_OBJECT_FIELDS = {name: pa.string() for name in OBJECT_KEYS}
_PART_SCHEMA = pa.schema(
    {
        "revision_id": pa.string(),
        **_OBJECT_FIELDS,
        "part_no": pa.int64(),
        "content": pa.binary(),
    }
)
# In a shared file, a job's parts are followed by a row with its manifest.
_SHARED_PART_SCHEMA = pa.schema(
    [*_PART_SCHEMA, ("job_id", pa.string()), ("manifest", pa.string())]
)
_COMMITTED_MANIFEST_SCHEMA = pa.schema(
    {name: pa.string() for name in ("job_id", "file", "manifest")}
)
_JOB_RESULT_SCHEMA = pa.schema(
    {name: pa.string() for name in ("job_id", "revision_id", "file", "manifest")}
    | {"assets": pa.list_(pa.struct(_OBJECT_FIELDS))}
)
_WRITE_OPTIONS = {
    "compression": {"content": "zstd"},
    "use_dictionary": False,
    "write_statistics": False,
}
_get_object_id = itemgetter(*OBJECT_KEYS)


class SnapshotStore:
    """Reads and writes the snapshots of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._folder = open_folder(warehouse.path("snapshots"))

    def copy(
        self, jobs: DataFrame, sources: DataFrame, max_parallel_jobs: int | None
    ) -> DataFrame:
        """Run ``(job_id, revision_id, assets)`` copy jobs and return their persisted ``MANIFESTS`` rows.

        ``sources`` has one ``(job_id, revision_id, bucket, object_key)`` row per available object, with its ``content``
        or its ``path`` in the store. An ``etag``, if provided, is recorded instead of the computed one. A job with a
        missing or unreadable object copies nothing and does not affect other jobs.

        A revision's jobs are hashed into ``max_parallel_jobs`` groups, each processed sequentially by one task. If both
        ``jobs`` and ``sources`` have the ``slot`` column from ``assign_jobs``, a dataset's revisions share the same
        groups. Revisions mostly contain the same files, so colocating them improves compression in the shuffle and in
        shared files.
        """
        warehouse, folder = self._warehouse, self._folder
        if (saved_manifests := warehouse.written(MANIFESTS)) is not None:
            return saved_manifests
        n_jobs, n_assets = jobs.selectExpr(
            "count(*)", "coalesce(sum(size(assets)), 0)"
        ).first()
        may_share = n_jobs > int(
            warehouse.spark.conf.get(MAX_JOB_FILES_SETTING, str(DEFAULT_MAX_JOB_FILES))
        )
        if "slot" not in jobs.columns or "slot" not in sources.columns:
            slot = F.struct(
                F.xxhash64("revision_id").alias("owner"),
                F.xxhash64("job_id").alias("number"),
            )
            jobs, sources = jobs.withColumn("slot", slot), sources.withColumn(
                "slot", slot
            )
        copy_id = stable_id("copy", "job_id", F.lit(warehouse.run_id))
        jobs = jobs.select(
            "job_id",
            "revision_id",
            "assets",
            "slot",
            object_path("revision_id", F.concat(copy_id, F.lit(".parquet"))).alias(
                "file"
            ),
            F.concat(F.lit("shared-"), copy_id).alias("shared_folder"),
        )
        committed_jobs = jobs.limit(0)
        if not create_marker(
            warehouse.spark, warehouse.path(f"staging/run-{warehouse.run_id}/copying")
        ):
            job_paths = spread(jobs.select("job_id", "file", "shared_folder"), "job_id")
            manifests = job_paths.mapInArrow(
                partial(_find_committed_manifests, folder),
                from_arrow_schema(_COMMITTED_MANIFEST_SCHEMA),
            )
            manifests = checkpoint(first_per_group(manifests, ["job_id"], "file"))
            committed_jobs = jobs.drop("file").join(manifests, "job_id")
            jobs = checkpoint(jobs.join(manifests, "job_id", "left_anti"))
            sources = join_files(sources, jobs.select("job_id"), ["job_id"])

        optional_cols = [
            name for name in ("etag", "content", "path") if name in sources.columns
        ]
        rows = jobs.unionByName(
            sources.select("job_id", "slot", *OBJECT_KEYS, *optional_cols),
            allowMissingColumns=True,
        )
        job_group = (
            F.col("slot.number")
            if max_parallel_jobs is None
            else F.pmod("slot.number", max_parallel_jobs)
        )
        partitioned = rows.repartition(
            task_count_for_load(warehouse.spark, n_assets, _ASSETS_PER_TASK),
            "slot.owner",
            job_group,
        )
        # The job row has a null object key, so it sorts before the job's object rows.
        sort_cols = ["job_id", "object_key", "bucket"]
        partitioned = partitioned.sortWithinPartitions(
            ["slot.owner", "slot.number", *sort_cols] if may_share else sort_cols
        ).drop("slot")
        copy_partition = partial(
            _run_copy_jobs, folder, open_folder(warehouse.path("store")), may_share
        )
        results = (
            partitioned.mapInArrow(
                copy_partition, from_arrow_schema(_JOB_RESULT_SCHEMA)
            )
            .unionByName(committed_jobs, allowMissingColumns=True)
            .select(
                "*",
                F.inline(
                    F.array(
                        F.from_json(
                            "manifest",
                            f"started bigint, ended bigint, {_RESULT_COLUMNS_DDL}",
                        )
                    )
                ),
            )
            .withColumns(
                {
                    "started_at": F.timestamp_micros("started"),
                    "ended_at": F.timestamp_micros("ended"),
                }
            )
        )
        return warehouse.write(MANIFESTS, results)

    def files(self, revisions: DataFrame | None = None) -> DataFrame:
        """Return ``(revision_id, bucket, object_key, content)`` rows, optionally limited to the given ``revisions``."""
        return self._read(revisions, whole=True).drop("part_no")

    def parts(self, revisions: DataFrame | None = None) -> DataFrame:
        """Like ``files``, but with one row per zero-based ``part_no``, for objects too large for a single cell."""
        return self._read(revisions, whole=False)

    def _read(self, revisions: DataFrame | None, whole: bool) -> DataFrame:
        manifests = self._warehouse.read(MANIFESTS)
        if revisions is not None:
            manifests = manifests.join(revisions, "revision_id", "left_semi")
        # The collected list is bounded: a file holds either one job's batch or a limited number of rows.
        assets = F.collect_list(F.struct("job_id", *OBJECT_KEYS)).alias("assets")
        assets_by_file = get_readable_copies(manifests).groupBy("file").agg(assets)
        return spread(assets_by_file, "file").mapInArrow(
            partial(_read_snapshot_files, self._folder, whole),
            from_arrow_schema(_PART_SCHEMA),
        )


def get_latest_copies(manifests: DataFrame) -> DataFrame:
    """Return the latest copy of each object as ``(revision_id, bucket, object_key, etag, size, file, job_id)``."""
    copies = manifests.select(
        "revision_id", F.inline("copies"), "file", "job_id", "ended_at"
    )
    return last_per_group(
        copies, REVISION_ASSET_KEYS, "ended_at", "file", "job_id"
    ).drop("ended_at")


def get_readable_copies(manifests: DataFrame) -> DataFrame:
    """Return ``get_latest_copies`` for the revisions that have no failed jobs."""
    failed_revisions = manifests.where("size(errors) > 0").select("revision_id")
    return get_latest_copies(
        manifests.join(failed_revisions, "revision_id", "left_anti")
    )


class _IncompleteJobError(Exception):
    """Aborts the write so that a job with a missing or unreadable object publishes no file."""


class _CopyJob:
    """An in-progress copy job. Its outcome is known only once ``parts`` has been fully consumed."""

    def __init__(self, store: Folder, job: Record, sources: Iterable[Record]) -> None:
        self.job, self.parts = job, self._parts(store, sources)
        self._started = time.time_ns() // 1000
        self._copies = []
        self._errors = []
        self._missing = {
            object_id
            for asset in job["assets"]
            if asset and None not in (object_id := _get_object_id(asset))
        }

    @property
    def has_failed(self) -> bool:
        return bool(self._missing or self._errors)

    def fits(self, max_bytes: int) -> bool:
        """Return whether the parts total at most ``max_bytes``, reading ahead only as far as needed."""
        buffered_parts = []
        while max_bytes >= 0 and (part := next(self.parts, None)):
            buffered_parts.append(part)
            max_bytes -= len(part["content"])
        self.parts = chain(buffered_parts, self.parts)
        return max_bytes >= 0

    def end(self, write_error: OSError | None = None) -> Record:
        """Return the job record with its JSON manifest added."""
        manifest = {
            "started": self._started,
            "ended": time.time_ns() // 1000,
            "copies": [],
            "missing": [],
            "errors": [],
        }
        if write_error:
            manifest["errors"] = [_format_write_error(write_error)]
        elif self.has_failed:
            manifest["missing"] = [
                dict(zip(OBJECT_KEYS, object_id)) for object_id in self._missing
            ]
            manifest["errors"] = sorted(
                self._errors
                + [
                    f"ASSET_NOT_FOUND: {'/'.join(object_id)}"
                    for object_id in self._missing
                ]
            )
        else:
            manifest["copies"] = self._copies
        return {**self.job, "manifest": json.dumps(manifest)}

    def _parts(self, store: Folder, sources: Iterable[Record]) -> Iterator[Record]:
        for source in sources:
            path, checksums = source.get("path"), Checksums()
            source["revision_id"] = self.job["revision_id"]
            try:
                for content in (
                    store.parts(path, DEFAULT_PART_SIZE)
                    if path
                    else [source["content"]]
                ):
                    yield {**source, "part_no": checksums.n_parts, "content": content}
                    checksums.add(content)
            except (FileNotFoundError, NotADirectoryError):
                continue
            except OSError as error:
                self._errors.append(
                    f"ASSET_UNREADABLE: {'/'.join(_get_object_id(source))}: {error.strerror or error}"
                )
            if not checksums.n_parts:
                yield {**source, "part_no": 0, "content": b""}
            self._missing.discard(_get_object_id(source))
            etag = source.get("etag") or checksums.etag
            self._copies.append(
                {
                    **dict(zip(OBJECT_KEYS, _get_object_id(source))),
                    "etag": etag,
                    "size": checksums.size,
                }
            )


class _SharedFileWriter:
    """Buffers a task's small jobs and commits them in batches."""

    def __init__(self, snapshots: Folder) -> None:
        self._snapshots = snapshots
        self._begin()

    @property
    def is_due(self) -> bool:
        return (
            self._n_bytes >= _SHARED_BYTES
            or len(self._rows) >= _SHARED_ROWS
            or time.monotonic() >= self._deadline
        )

    def add(self, copy_job: _CopyJob) -> None:
        parts, job = list(copy_job.parts), copy_job.end()
        self._jobs.append(job)
        self._rows += [*parts, {name: job[name] for name in ("job_id", "manifest")}]
        self._n_bytes += sum(len(part["content"]) for part in parts)

    def seal(self) -> list[Record]:
        """Commit the buffered jobs to one shared file and return their results."""
        jobs, rows = self._jobs, self._rows
        self._begin()
        if not jobs:
            return []
        # The file is looked up by its first job. A retry may batch jobs differently and must not overwrite it.
        path = f"{jobs[0]['shared_folder']}/{uuid.uuid4().hex}.parquet"
        options = {**_WRITE_OPTIONS, "compression": "zstd", "compression_level": 3}
        try:
            with self._snapshots.writing(path) as file:
                pq.write_table(
                    pa.Table.from_pylist(rows, _SHARED_PART_SCHEMA), file, **options
                )
        except OSError as error:
            failure = {"copies": [], "errors": [_format_write_error(error)]}
            return [
                {**job, "manifest": json.dumps(json.loads(job["manifest"]) | failure)}
                for job in jobs
            ]
        return [{**job, "file": path} for job in jobs]

    def _begin(self) -> None:
        self._jobs, self._rows, self._n_bytes, self._deadline = (
            [],
            [],
            0,
            time.monotonic() + _SHARED_SECONDS,
        )


def _format_write_error(error: OSError) -> str:
    return f"SNAPSHOT_NOT_WRITTEN: {error.strerror or error}"


def _read_committed_manifests(snapshots: Folder, job: Record) -> list[Record]:
    """Return the manifest from the job's own file, plus all manifests from shared files that start with this job."""
    manifests = []
    if snapshots.has(job["file"]):
        with snapshots.open(job["file"]) as file:
            manifest = pq.ParquetFile(file).metadata.metadata[b"manifest"].decode()
        manifests.append(
            {"job_id": job["job_id"], "file": job["file"], "manifest": manifest}
        )
    if snapshots.has_folder(folder := job["shared_folder"]):
        for name, _ in snapshots.children(folder):
            with snapshots.open(f"{folder}/{name}") as file:
                rows = (
                    pq.ParquetFile(file)
                    .read(["job_id", "manifest"], use_threads=False)
                    .drop_null()
                )
            manifests += [
                {**row, "file": f"{folder}/{name}"} for row in rows.to_pylist()
            ]
    return manifests


def _find_committed_manifests(
    snapshots: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    jobs = (job for batch in batches for job in batch.to_pylist())
    return to_arrow_batches(
        chain.from_iterable(
            snapshots.each(partial(_read_committed_manifests, snapshots), jobs)
        ),
        _COMMITTED_MANIFEST_SCHEMA,
    )


def _run_copy_jobs(
    snapshots: Folder, store: Folder, may_share: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def process_jobs() -> Iterator[Record]:
        shared_writer = _SharedFileWriter(snapshots)
        committed = {}
        for job_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("job_id"),
        ):
            copy_job = _CopyJob(store, job := next(rows), rows)
            committed.update(
                (record["job_id"], record)
                for record in _read_committed_manifests(snapshots, job)
            )
            if job_id in committed:
                yield {**job, **committed.pop(job_id)}
            elif not may_share or not copy_job.fits(_SMALL_JOB_BYTES):
                yield _write_and_commit(snapshots, copy_job)
            elif copy_job.has_failed:
                yield copy_job.end()
            else:
                shared_writer.add(copy_job)
            if shared_writer.is_due:
                yield from shared_writer.seal()
        yield from shared_writer.seal()

    return to_arrow_batches(process_jobs(), _JOB_RESULT_SCHEMA)


def _write_and_commit(snapshots: Folder, copy_job: _CopyJob) -> Record:
    try:
        with snapshots.writing(copy_job.job["file"]) as file, pq.ParquetWriter(
            file, _PART_SCHEMA, **_WRITE_OPTIONS
        ) as writer:
            for batch in to_arrow_batches(copy_job.parts, _PART_SCHEMA):
                writer.write_batch(batch)
            if copy_job.has_failed:
                raise _IncompleteJobError
            result = copy_job.end()
            writer.add_key_value_metadata({"manifest": result["manifest"]})
    except _IncompleteJobError:
        return copy_job.end()
    except OSError as error:
        return copy_job.end(error)
    return result


def _read_snapshot_files(
    snapshots: Folder, whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_objects(entry: Record) -> Iterator[Record]:
        with snapshots.open(entry["file"]) as file:
            reader = pq.ParquetFile(file)
            get_key = (
                itemgetter("job_id", *OBJECT_KEYS)
                if "job_id" in reader.schema.names
                else _get_object_id
            )
            requested_keys = set(map(get_key, entry["assets"]))
            row_groups = (
                reader.read_row_group(index, use_threads=False)
                for index in range(reader.num_row_groups)
            )
            for key, parts in groupby(
                (part for row_group in row_groups for part in row_group.to_pylist()),
                get_key,
            ):
                if key in requested_keys and whole:
                    parts = list(parts)
                    yield {
                        **parts[0],
                        "content": b"".join(part["content"] for part in parts),
                    }
                elif key in requested_keys:
                    yield from parts

    return to_arrow_batches(
        (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in read_objects(entry)
        ),
        _PART_SCHEMA,
    )
