"""Batch small parts of source files into Parquet bundles.

Creating and deleting a file takes far longer than writing a few kilobytes, and tasks contend for those operations. Each
task therefore buffers the small parts it fetches and flushes them as a *bundle* every few seconds, and also on failure.
A part counts as fetched once its bundle has been written.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from almanac.scaling.joins import join_files
from almanac.session import escape_glob_path, task_count_for_load
from almanac.sources.folders import Folder, Record, to_arrow_batches, open_folder
from almanac.sources.web import RecordProcessor

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_PART_BYTES = 64 * 1024
# A bundle is flushed when any of these limits is reached. They bound task memory and the work lost if an executor fails.
_BUNDLE_BYTES = 8 * 1024 * 1024
_BUNDLE_ROWS = 10_000
_BUNDLE_SECONDS = 5
_BYTES_PER_TASK = 128 * 1024 * 1024

_STRING_FIELDS = dict.fromkeys(
    ("source", "prefix", "version", "md5", "multipart_etag"), pa.string()
)
_BUNDLE_SCHEMA = pa.schema(
    {
        **_STRING_FIELDS,
        **dict.fromkeys(("beginning", "part_no", "size"), pa.int64()),
        "content": pa.binary(),
    }
)
_request_key = itemgetter("source", "part_no")


class BundleStore:
    """Stores bundles in a run-specific scratch folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self.folder = open_folder(path)

    def read(self) -> DataFrame:
        """Read the results checkpointed so far, including ``content``. Multiple task attempts may leave duplicates."""
        if not self.folder.has_folder():
            return self._spark.createDataFrame(
                [], from_arrow_schema(_BUNDLE_SCHEMA)
            ).limit(0)
        reader = self._spark.read.schema(from_arrow_schema(_BUNDLE_SCHEMA)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(escape_glob_path(self._path))

    def keeper(self) -> Callable[[RecordProcessor, Iterator[Record]], Iterator[Record]]:
        """Return a wrapper that checkpoints results with ``content`` for one ``map_with_host_limits`` pass."""
        return partial(_checkpoint_results, self.folder, uuid.uuid4().hex)

    def for_each(
        self,
        files_df: DataFrame,
        keys: Sequence[str],
        action: Callable[[Record, Iterator[Record]], Record],
        result_ddl: str,
    ) -> DataFrame:
        """Apply ``action`` to each file row and the parts bundled under its ``prefix``, adding the ``result_ddl`` columns.

        ``files_df`` must be materialized, be unique on ``keys`` and have a ``size`` column. Parts are streamed in
        order, so a file can have any number of them.
        """
        file_keys_df = files_df.select(*dict.fromkeys([*keys, "prefix"]))
        parts_df = join_files(
            self.read().select("prefix", "part_no", "content"), file_keys_df, ["prefix"]
        )
        combined_df = files_df.unionByName(
            parts_df.select(*keys, "part_no", "content"), allowMissingColumns=True
        )
        load_bytes = files_df.selectExpr(
            f"coalesce(sum(least(size, {_BYTES_PER_TASK})), 0)"
        ).first()[0]
        # The file row has a null part number, so it sorts before its parts.
        partitioned_df = combined_df.repartition(
            task_count_for_load(self._spark, load_bytes, _BYTES_PER_TASK), *keys
        )
        schema = StructType([*files_df.schema, *StructType.fromDDL(result_ddl)])
        process_partition = partial(
            _run_on_files, itemgetter(*keys), action, to_arrow_schema(schema)
        )
        return partitioned_df.sortWithinPartitions(*keys, "part_no").mapInArrow(
            process_partition, schema
        )


def _checkpoint_results(
    folder: Folder, pass_id: str, work: RecordProcessor, requests: Iterator[Record]
) -> Iterator[Record]:
    task_dir = f"{pass_id}-{TaskContext.get().partitionId()}"
    completed_keys = set()
    for result in _read_checkpointed_results(folder, task_dir):
        if _request_key(result) not in completed_keys:
            completed_keys.add(_request_key(result))
            yield result

    buffer = []
    n_bytes = 0
    deadline = time.monotonic() + _BUNDLE_SECONDS
    try:
        for result in work(
            request
            for request in requests
            if _request_key(request) not in completed_keys
        ):
            if result.get("content") is None:
                yield result
            else:
                buffer.append(result)
                n_bytes += len(result["content"])
            if (
                n_bytes >= _BUNDLE_BYTES
                or len(buffer) >= _BUNDLE_ROWS
                or time.monotonic() >= deadline
            ):
                to_flush, buffer, n_bytes, deadline = (
                    buffer,
                    [],
                    0,
                    time.monotonic() + _BUNDLE_SECONDS,
                )
                yield from _write_bundle(folder, task_dir, to_flush)
    finally:
        final_results = _write_bundle(folder, task_dir, buffer)
    yield from final_results


def _read_checkpointed_results(folder: Folder, task_dir: str) -> Iterator[Record]:
    """Yield the results checkpointed by earlier attempts of this task, excluding ``content``."""
    for name, _ in folder.children(task_dir) if folder.has_folder(task_dir) else ():
        with folder.open(f"{task_dir}/{name}") as file:
            yield from pq.ParquetFile(file).read(
                _BUNDLE_SCHEMA.names[:-1], use_threads=False
            ).to_pylist()


def _write_bundle(folder: Folder, task_dir: str, results: list[Record]) -> list[Record]:
    """Write the results as one bundle and return them, or return one error record per result if the write fails."""
    if results:
        try:
            with folder.writing(f"{task_dir}/{uuid.uuid4().hex}.parquet") as file:
                pq.write_table(
                    pa.Table.from_pylist(results, _BUNDLE_SCHEMA),
                    file,
                    compression="zstd",
                    use_dictionary=False,
                )
        except OSError as error:
            return [
                {"source": result["source"], "error": str(error)} for result in results
            ]
    return results


def _run_on_files(
    key_of: Callable[[Record], object],
    action: Callable[[Record, Iterator[Record]], Record],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_results() -> Iterator[Record]:
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), key_of
        ):
            file_row = next(rows)
            yield {**file_row, **action(file_row, rows)}

    return to_arrow_batches(iter_results(), schema)
