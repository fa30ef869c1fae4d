"""Write, list and read objects on the executors as plain files at ``<folder>/<bucket>/<object_key>``.

Spark's built-in file sources can't do this: they generate their own file names, and they skip empty files and
names that start with '_' or '.'. The folder may be a shared mount or any URI that Arrow supports.

File I/O runs every time a returned DataFrame is evaluated, so materialize the result before reusing it.
"""

from __future__ import annotations

import hashlib
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from almanac.functions.digests import DEFAULT_PART_SIZE, normalize_etag
from almanac.functions.names import object_path, path_segments
from almanac.session import checkpoint, spread
from almanac.sources.folders import Folder, Record, for_each, hashed_path, open_folder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKSUMS_SCHEMA = "size bigint, md5 string, multipart_etag string"

_MAX_BATCH_BYTES = 32 * 1024 * 1024
_MAX_BATCH_PATHS = 10_000
# Maximum number of subfolders a listing task traverses beyond its input folders. The first pass has only one task.
_FOLDERS_IN_FIRST_PASS = 64
_FOLDERS_PER_TASK = 5_000


class Checksums:
    """Compute a file's ``CHECKSUMS_SCHEMA`` fields incrementally, part by part, in constant memory."""

    def __init__(self, parts: Iterable[bytes] = ()) -> None:
        self.size = self.n_parts = 0
        self._of_bytes = hashlib.md5()
        self._of_parts = hashlib.md5()
        for part in parts:
            self.add(part)

    def add(self, part: bytes) -> None:
        self._of_bytes.update(part)
        self._of_parts.update(
            (hashlib.md5(part) if self.n_parts else self._of_bytes).digest()
        )
        self.size += len(part)
        self.n_parts += 1

    @property
    def etag(self) -> str:
        return f'"{self._of_bytes.hexdigest()}"'

    def record(self) -> Record:
        multipart_etag = f"{self._of_parts.hexdigest()}-{self.n_parts}"
        return {
            "size": self.size,
            "md5": self._of_bytes.hexdigest(),
            "multipart_etag": multipart_etag,
        }


def format_write_error(error: OSError) -> str:
    return f"write_failed: {error.strerror or error}"


def repartition_with_paths(objects: DataFrame) -> DataFrame:
    """Repartition lightweight metadata rows across all tasks and add each file's ``_path``."""
    return spread(objects, "bucket", "object_key").withColumn("_path", object_path())


def write_files(
    objects: DataFrame, folder: str, staging: str | None = None
) -> DataFrame:
    """Write each row's ``content`` to its file. Return the other columns plus ``error``, which is null on success.

    Writes are atomic and idempotent: a retried task writes the same bytes again.

    If ``staging`` is set to a folder on the same file system, files are staged there for ``promote_files``. A row
    then also gets an error if its file could not be written at the final destination.
    """
    open_folder(staging or folder).create()
    metadata_schema = objects.drop("content").schema
    return objects.withColumn("_path", object_path()).mapInArrow(
        partial(_write_batches, folder, staging),
        StructType([*metadata_schema, StructField("error", StringType())]),
    )


def promote_files(objects: DataFrame, folder: str, staging: str) -> DataFrame:
    """Move each row's staged file into place unless ``is_fenced`` is set, backing up any replaced file in ``staging``.

    Adds ``is_moved`` (by this or an earlier attempt), ``had_file`` (whether the key already had a file) and ``error``.
    """
    store = open_folder(folder)
    promote = partial(_promote_file, store, open_folder(staging))
    result_ddl = "is_moved boolean, had_file boolean, error string"
    return for_each(
        repartition_with_paths(objects), promote, result_ddl, store.each
    ).drop("_path")


def roll_back_files(promoted_df: DataFrame, folder: str, staging: str) -> DataFrame:
    """Roll back the moves recorded in materialized ``promote_files`` rows and set each row's ``error``. Idempotent."""
    store = open_folder(folder)
    roll_back = partial(_roll_back_file, store, open_folder(staging))
    return for_each(
        repartition_with_paths(promoted_df.drop("error")),
        roll_back,
        "error string",
        store.each,
    ).drop("_path")


def compute_file_checksums(objects: DataFrame, folder: str) -> DataFrame:
    """Add the ``CHECKSUMS_SCHEMA`` columns for each row's file, or nulls if it is missing. Other errors fail the job.

    This requires no directory listing and handles files of any size.
    """
    store = open_folder(folder)
    return for_each(
        repartition_with_paths(objects),
        partial(_checksum_file, store),
        CHECKSUMS_SCHEMA,
        store.each,
    ).drop("_path")


def verify_files(
    objects: DataFrame, folder: str, part_sizes: Sequence[int]
) -> DataFrame:
    """Add the ``compute_file_checksums`` columns and the ``part_size`` that ``infer_part_size`` would give ``etag``.

    A file is re-read only for a non-default part size that yields the same part count as its ETag.
    """
    store = open_folder(folder)
    etags_df = repartition_with_paths(objects).withColumn("_tag", normalize_etag())
    verified_df = for_each(
        etags_df,
        partial(_verify_file, store, part_sizes),
        f"{CHECKSUMS_SCHEMA}, part_size bigint",
        store.each,
    )
    return verified_df.drop("_path", "_tag")


def read_files(objects: DataFrame, folder: str, missing_ok: bool = False) -> DataFrame:
    """Add each file's ``content``. Read errors fail the job, but a missing file gives null if ``missing_ok`` is set."""
    schema = StructType([*objects.schema, StructField("content", BinaryType())])
    return repartition_with_paths(objects).mapInArrow(
        partial(_read_batches, folder, missing_ok), schema
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``(bucket, object_key)`` of every file under the folder's buckets.

    Tasks return any subfolders beyond their traversal budget, and the next pass repartitions them. This avoids
    the skew of a single task listing a large subtree.
    """
    pending_df = spark.sql("SELECT '' AS path")
    budget = _FOLDERS_IN_FIRST_PASS
    file_dfs = []
    while True:
        listing_df = pending_df.mapInArrow(
            partial(_list_batches, folder, budget), "path string, is_folder boolean"
        )
        entries_df = checkpoint(listing_df)
        file_dfs.append(entries_df.filter("NOT is_folder AND contains(path, '/')"))
        if entries_df.filter("is_folder").isEmpty():
            break
        pending_df = spread(entries_df.filter("is_folder"), "path")
        budget = _FOLDERS_PER_TASK
    files_df = reduce(DataFrame.union, file_dfs).select(
        path_segments("path").alias("segments")
    )
    return files_df.selectExpr(
        "segments[0] AS bucket",
        "array_join(slice(segments, 2, size(segments)), '/') AS object_key",
    )


def _write_batches(
    folder: str, staging: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = open_folder(folder)
    stage = staging and open_folder(staging)

    def write_file(path: str, content: pa.BinaryScalar) -> str | None:
        try:
            if stage:
                store.require_room(path)
                shard, name = hashed_path(path).split("/")
                stage.within(shard).put(name, content.as_buffer())
            else:
                store.put(path, content.as_buffer())
        except OSError as error:
            return format_write_error(error)
        return None

    for batch in batches:
        errors = pa.array(
            store.each(write_file, batch["_path"].to_pylist(), batch["content"]),
            pa.string(),
        )
        yield batch.drop_columns(["_path", "content"]).append_column("error", errors)


def _promote_file(store: Folder, stage: Folder, row: Record) -> Record:
    path = row["_path"]
    staged_path = hashed_path(row["_path"])
    try:
        had_file = stage.has(f"{staged_path}.old")
        if not stage.has(staged_path):
            if (
                not store.has(path)
                or Checksums(store.parts(path, DEFAULT_PART_SIZE)).etag != row["etag"]
            ):
                raise OSError("The staged file is gone")
        elif row["is_fenced"]:
            return {"is_moved": False}
        else:
            if not had_file and (had_file := store.has(path)):
                stage.copy_in(f"{store.base}/{path}", f"{staged_path}.old")
            store.move_in(f"{stage.base}/{staged_path}", path)
    except OSError as error:
        return {"is_moved": False, "error": format_write_error(error)}
    return {"is_moved": True, "had_file": had_file}


def _roll_back_file(store: Folder, stage: Folder, row: Record) -> Record:
    path = row["_path"]
    staged_path = hashed_path(row["_path"])
    try:
        if row["had_file"]:
            store.move_in(f"{stage.base}/{staged_path}.old", path)
        else:
            stage.move_in(f"{store.base}/{path}", staged_path)
    except OSError as error:
        return {"error": format_write_error(error)}
    return {}


def _checksum_file(store: Folder, row: Record) -> Record:
    return (
        Checksums(store.parts(row["_path"], DEFAULT_PART_SIZE)).record()
        if store.has(row["_path"])
        else {}
    )


def _verify_file(store: Folder, part_sizes: Sequence[int], row: Record) -> Record:
    def compute_etag(part_size: int) -> str:
        if part_size == DEFAULT_PART_SIZE:
            return checksums["multipart_etag"]
        # Read large chunks and slice them into parts, since each read may be a network request.
        chunks = store.parts(
            row["_path"], max(DEFAULT_PART_SIZE // part_size, 1) * part_size
        )
        parts = (
            chunk[start : start + part_size]
            for chunk in chunks
            for start in range(0, len(chunk), part_size)
        )
        return Checksums(parts).record()["multipart_etag"]

    if not (checksums := _checksum_file(store, row)):
        return {}
    candidates = (
        size
        for size in part_sizes
        if row["_tag"].endswith(f"-{len(range(0, checksums['size'], size))}")
    )
    return {
        **checksums,
        "part_size": next(
            (size for size in candidates if compute_etag(size) == row["_tag"]), None
        ),
    }


def _read_batches(
    folder: str, missing_ok: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = open_folder(folder)

    def read_file(path: str) -> bytes | None:
        return None if missing_ok and not store.has(path) else store.get(path)

    for batch in batches:
        contents, n_bytes = [], 0
        for end, content in enumerate(
            store.each(read_file, batch["_path"].to_pylist()), start=1
        ):
            contents.append(content)
            n_bytes += len(content or b"")
            if n_bytes >= _MAX_BATCH_BYTES or end == batch.num_rows:
                rows = batch.slice(end - len(contents), len(contents)).drop_columns(
                    ["_path"]
                )
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, n_bytes = [], 0


def _list_batches(
    folder: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root_paths = (path for batch in batches for path in batch["path"].to_pylist())
    entries = _walk(open_folder(folder), root_paths, budget)
    while chunk := list(islice(entries, _MAX_BATCH_PATHS)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], names=["path", "is_folder"]
        )


def _walk(
    store: Folder, root_paths: Iterable[str], budget: int
) -> Iterator[tuple[str, bool]]:
    for root_path in root_paths:
        queue = deque([root_path])
        while queue:
            parent = queue.popleft()
            for name, is_folder in store.children(parent):
                path = f"{parent}/{name}" if parent else name
                if is_folder and budget > 0:
                    budget -= 1
                    queue.append(path)
                else:
                    yield path, is_folder
