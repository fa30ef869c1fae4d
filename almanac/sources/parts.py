"""Multipart downloads with one row per part, so that a file of any size can be fetched, checksummed and stored.

The first request for a file fetches its first part, along with the file's size and version. Spark expands the rest into
one row and one range request per part, which tasks fetch in parallel. A source without range support responds to the
first request with the whole file, which is split into parts as it streams in.

Each completed part is persisted as a file or, if it is small, in the ``BundleStore``, and is not requested again. Part
names share a prefix unique to their first request, so parts of different versions are never combined. A part that fails
permanently writes a failure marker, and tasks then skip the rest of that file.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.names import object_path
from almanac.scaling.ordering import first_per_group
from almanac.schemas import OBJECT_KEYS
from almanac.session import checkpoint, spread
from almanac.sources.bundles import SMALL_PART_BYTES, BundleStore
from almanac.sources.folders import Folder, Record, for_each, hashed_path, open_folder
from almanac.sources.object_files import Checksums, format_write_error
from almanac.sources.web import (
    FetchPolicy,
    NonRetryableError,
    RangeOpener,
    map_with_host_limits,
    try_request,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SOURCE_CHANGED_ERROR = "the source changed during the transfer"
_STRING_FIELDS = dict.fromkeys(
    ("source", "prefix", "version", "md5", "multipart_etag", "error"), pa.string()
)
_FIRST_RESPONSE_SCHEMA = pa.schema({**_STRING_FIELDS, "size": pa.int64()})
_PART_RESPONSE_SCHEMA = pa.schema({"source": pa.string(), "error": pa.string()})


@dataclass(frozen=True)
class PartStore:
    """Executor-side operations on parts, using a per-run scratch ``folder`` on the same file system as the store."""

    folder: Folder
    part_size: int
    opener: RangeOpener
    policy: FetchPolicy

    def fetch_first(self, request: Record) -> list[Record]:
        """Fetch a file's first part and record the response metadata. A small part is returned in ``content``."""
        marker_path = f"{request['source']}/begun-{request['beginning']}"

        def fetch(request: Record, attempt: int, timeout: float) -> Record:
            prefix = f"{request['source']}/{uuid.uuid4().hex}"
            checksums = Checksums()
            buffered_parts = {}
            with self.opener(request, attempt, timeout) as response:
                while part := response.read(self.part_size):
                    buffered_parts[f"{prefix}-{checksums.n_parts}"] = part
                    checksums.add(part)
                    while buffered_parts and checksums.size > SMALL_PART_BYTES:
                        self.folder.put(*buffered_parts.popitem())
            if response.size in (None, checksums.size):
                file_info = checksums.record()
            elif checksums.size == self.part_size < response.size:
                file_info = {"size": response.size, "version": response.version}
            else:
                raise OSError(
                    f"got {checksums.size} bytes for the first part of {response.size}"
                )
            metadata = {**file_info, "prefix": prefix}
            if checksums.size <= SMALL_PART_BYTES:
                return {**metadata, "content": b"".join(buffered_parts.values())}
            self.folder.put(marker_path, json.dumps(metadata).encode())
            return metadata

        result = (
            json.loads(self.folder.get(marker_path))
            if self.folder.has(marker_path)
            else self._answer(fetch, request)
        )
        return [
            {
                **result,
                "source": request["source"],
                "beginning": request["beginning"],
                "part_no": 0,
            }
        ]

    def fetch_further(self, request: Record) -> list[Record]:
        """Fetch a subsequent part of the same file version, unless another of its parts has already failed."""
        part_path = f"{request['prefix']}-{request['part_no']}"
        failure_marker = f"{request['prefix']}-failure"

        def fetch(request: Record, attempt: int, timeout: float) -> Record:
            with self.opener(request, attempt, timeout) as response:
                if (response.size, response.version) != (
                    request["size"],
                    request["version"],
                ):
                    raise NonRetryableError(_SOURCE_CHANGED_ERROR)
                part = response.read(self.part_size)
            if len(part) != min(
                self.part_size, request["size"] - request["first_byte"]
            ):
                raise OSError(f"got {len(part)} bytes for part {request['part_no']}")
            if self.part_size <= SMALL_PART_BYTES:
                return {"content": part}
            self.folder.put(part_path, part)
            return {}

        if self.part_size > SMALL_PART_BYTES and self.folder.has(part_path):
            result = {}
        elif self.folder.has(failure_marker):
            result = {"error": json.loads(self.folder.get(failure_marker))}
        elif "error" in (result := self._answer(fetch, request)):
            # Best effort: the marker only saves requests. A full disk may have failed the part, but mustn't fail the task.
            with suppress(OSError):
                self.folder.put(failure_marker, json.dumps(result["error"]).encode())
        return [
            {
                **result,
                "source": request["source"],
                "prefix": request["prefix"],
                "part_no": request["part_no"],
            }
        ]

    def measure(self, file: Record, bundled_parts: Iterable[Record] = ()) -> Record:
        """Compute a file's checksums. Rereads the parts in order, as the plain MD5 can't be derived from their digests."""
        return Checksums(self._in_order(file, bundled_parts)).record()

    def assemble(
        self, store: Folder, row: Record, bundled_parts: Iterable[Record] = ()
    ) -> Record:
        """Concatenate a file's parts in the scratch folder, then move the complete file into the store.

        Small files get no completion marker, since writing one would cost as much as storing the file again.
        """
        shard, name = hashed_path(row["_path"]).split("/")
        marker_path = f"{row['prefix']}-{shard}-{name}.stored"
        is_small = row["size"] <= SMALL_PART_BYTES
        if not is_small and self.folder.has(marker_path):
            return {}
        shard_folder = self.folder.within(shard)
        checksums = Checksums()
        try:
            store.require_room(row["_path"])
            with shard_folder.writing(name) as file:
                for part in self._in_order(row, bundled_parts):
                    file.write(part)
                    checksums.add(part)
                if checksums.record()["md5"] != row["md5"]:
                    raise OSError("The parts have changed since they were fetched")
            store.move_in(f"{shard_folder.base}/{name}", row["_path"])
        except OSError as error:
            return {"error": format_write_error(error)}
        if not is_small:
            self.folder.put(marker_path, b"")
        return {}

    def remove(self, row: Record) -> Record:
        """Remove the scratch folder that this run created for a source's parts."""
        if self.folder.has_folder(row["source"]):
            self.folder.discard(row["source"])
        return {}

    def _answer(
        self, fetch: Callable[[Record, int, float], Record], request: Record
    ) -> Record:
        """Run a part's range request with retries, and return the last attempt's result or its ``error``."""
        first_byte = request["part_no"] * self.part_size
        range_request = {
            **request,
            "first_byte": first_byte,
            "last_byte": first_byte + self.part_size - 1,
        }
        last_attempt = try_request(fetch, self.policy, range_request)[-1]
        return (
            {"error": last_attempt["error"]}
            if "error" in last_attempt
            else last_attempt["content"]
        )

    def _in_order(
        self, file: Record, bundled_parts: Iterable[Record]
    ) -> Iterator[bytes]:
        """Yield the file's parts in order, from its sorted bundle rows first and then from the scratch folder."""
        start = 0
        for row in bundled_parts:
            if row["part_no"] * self.part_size == start:
                content = row["content"]
                yield from (
                    content[offset : offset + self.part_size]
                    for offset in range(0, len(content), self.part_size)
                )
                start += len(content)
        for offset in range(start, file["size"], self.part_size):
            yield self.folder.get(f"{file['prefix']}-{offset // self.part_size}")


def source_dir_name() -> Column:
    """Hash ``url``, which may be null, into a safe directory name."""
    return F.sha2(F.to_json(F.array("url")), 256).alias("source")


def fetch_in_parts(
    urls: DataFrame,
    parts: PartStore,
    bundles: BundleStore,
    request_details: DataFrame | None = None,
) -> DataFrame:
    """Download each distinct ``url``.

    Returns each URL's ``source``, with either its ``prefix`` and ``CHECKSUMS_SCHEMA`` columns or its ``error``.

    Each request is retried according to the fetch policy. If a file changes mid-download, the download restarts, up to
    the same number of attempts. ``request_details`` can supply extra columns for the opener, keyed by ``url`` or by
    ``url`` and ``part_no``.
    """

    def run_requests(
        requests: DataFrame,
        fetch_fn: Callable[[Record], list[Record]],
        schema: pa.Schema,
    ) -> DataFrame:
        if request_details is not None:
            join_keys = [
                name for name in ("url", "part_no") if name in request_details.columns
            ]
            requests = requests.join(request_details.hint("merge"), join_keys, "left")
        return map_with_host_limits(
            requests, fetch_fn, schema, parts.policy, "part_no", around=bundles.keeper()
        )

    pending = checkpoint(urls.select(source_dir_name(), "url").distinct())
    results = []
    cached_parts = bundles.read()
    for attempt in range(1, parts.policy.attempts + 1):
        cached = first_per_group(
            cached_parts.filter(F.col("beginning") == attempt).drop("content"),
            ["source"],
            "prefix",
        )
        requests = pending.selectExpr(
            "source", "url", "0L AS part_no", f"{attempt} AS beginning"
        )
        fetched = run_requests(
            requests.join(cached, "source", "left_anti"),
            parts.fetch_first,
            _FIRST_RESPONSE_SCHEMA,
        )
        first_parts = fetched.unionByName(
            cached.drop("beginning", "part_no"), allowMissingColumns=True
        )
        first_parts = checkpoint(
            first_parts.join(pending.select("source", "url").hint("merge"), "source")
        )
        results.append(first_parts.filter("md5 IS NOT NULL OR error IS NOT NULL"))
        in_progress = first_parts.filter("md5 IS NULL AND error IS NULL").select(
            "source", "url", "prefix", "version", "size"
        )

        part_numbers = F.sequence(F.lit(1), F.ceil(F.col("size") / parts.part_size) - 1)
        missing = in_progress.withColumn("part_no", F.explode(part_numbers)).join(
            cached_parts, ["prefix", "part_no"], "left_anti"
        )
        errors = run_requests(
            missing, parts.fetch_further, _PART_RESPONSE_SCHEMA
        ).filter("error IS NOT NULL")
        failures = errors.groupBy("source").agg(
            F.max_by("error", F.col("error") == _SOURCE_CHANGED_ERROR).alias("error")
        )
        files = in_progress.join(checkpoint(failures), "source", "left")
        complete = files.filter("error IS NULL")
        results.append(
            bundles.for_each(
                complete, ["source"], parts.measure, "md5 string, multipart_etag string"
            )
        )

        should_restart = (F.col("error") == _SOURCE_CHANGED_ERROR) & F.lit(
            attempt < parts.policy.attempts
        )
        results.append(files.filter(F.isnotnull("error") & ~should_restart))
        if (pending := files.filter(should_restart)).isEmpty():
            break
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    ).drop("version")


def assemble_files(
    parts: PartStore, bundles: BundleStore, objects: DataFrame, store_folder: str
) -> DataFrame:
    """Concatenate each row's fetched parts and store the object atomically. Adds an ``error`` column."""
    assemble = partial(parts.assemble, open_folder(store_folder))
    files = checkpoint(objects.withColumn("_path", object_path()))
    return bundles.for_each(files, OBJECT_KEYS, assemble, "error string").drop("_path")


def cleanup_parts(parts: PartStore, bundles: BundleStore, urls: DataFrame) -> None:
    """Remove the scratch folders that ``fetch_in_parts`` created in this run."""
    if parts.folder.has_folder():
        sources = spread(urls.select(source_dir_name()), "source").distinct()
        for_each(sources, parts.remove, "error string", parts.folder.each).write.save(
            format="noop", mode="append"
        )
    for folder in (parts.folder, bundles.folder):
        if folder.has_folder():
            # Killed tasks leave partial files, and a source may have been removed from the input before a restart.
            for name in [name for name, is_folder in folder.children("") if is_folder]:
                folder.discard(name)
            folder.discard("")
