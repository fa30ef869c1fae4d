"""The object store: the latest version of every asset, and an index of their etags.

Objects are files under ``<root>/store``. A warehouse may also inherit a ``stored_objects`` table; its objects stay in
that table until a run first writes their key.

Writes use compare-and-swap. Each index entry carries its writer's fencing token (``turn``), and a run skips any key
that a run with a newer token has written or has announced an upload for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import (
    byte_count,
    etag_matches,
    multipart_digest,
    quote_etag,
    infer_part_size,
)
from almanac.functions.labels import first_matching_label
from almanac.functions.names import object_path
from almanac.scaling.joins import join_files, prefilter_by_values, with_join_hint
from almanac.schemas import OBJECT_KEYS, SCHEMAS
from almanac.session import checkpoint, escape_glob_path
from almanac.sources.folders import open_folder
from almanac.sources.line_blocks import LargeFiles, with_file_sizes
from almanac.sources.object_files import (
    roll_back_files,
    list_files,
    compute_file_checksums,
    promote_files,
    read_files,
    verify_files,
    write_files,
)
from almanac.sources.turns import (
    read_from_newer_runs,
    acquire_fencing_token,
    with_fencing_token,
)
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# The error reported when a resumed run skips something that a newer run has already handled.
SUPERSEDED = "superseded"

_ENTRY_SCHEMA = "bucket string, object_key string, etag string, size bigint"

STORED_OBJECTS = Table("stored_objects", SCHEMAS["stored_objects"])
# An entry with a null etag is a tombstone: the object no longer exists.
OBJECT_INDEX = Table(
    "object_index",
    f"{_ENTRY_SCHEMA}, modified_at timestamp, is_file boolean, turn bigint",
    tuple(OBJECT_KEYS),
)
OBJECT_WRITES = Table("object_writes", f"{_ENTRY_SCHEMA}, error string")
# Write-ahead log of uploads, used to find those that were never indexed or never released.
ANNOUNCED_UPLOADS = Table(
    "announced_uploads",
    f"dataset_name string, {_ENTRY_SCHEMA}, stored_by string, turn bigint",
    ("dataset_name", *OBJECT_KEYS),
)
# Journal used to roll back promotions.
MOVES = Table(
    "moves", f"{_ENTRY_SCHEMA}, is_moved boolean, had_file boolean, error string"
)
STORE_FINDINGS = Table(
    "store_findings", f"{_ENTRY_SCHEMA}, finding string, is_file boolean"
)

# Classifies an object against its index entry. The first matching condition wins; the default is 'outdated'.
FINDING_CONDITIONS = {
    "absent": "md5 IS NULL AND etag IS NULL",
    "vanished": "md5 IS NULL",
    "unindexed": "etag IS NULL",
    "confirmed": "size = indexed_size AND is_match",
}


def with_etag(objects: DataFrame) -> DataFrame:
    """Compute the ``etag`` and ``size`` columns from ``content``."""
    return objects.withColumns(
        {"etag": quote_etag(F.md5("content")), "size": byte_count("content")}
    )


def _with_checksums(objects: DataFrame) -> DataFrame:
    hashed = objects.withColumns(
        {"size": byte_count("content"), "md5": F.md5("content")}
    )
    return hashed.withColumn(
        "multipart_etag", multipart_digest("content", md5=F.col("md5"))
    )


class ObjectStore:
    """Reads, writes and indexes the objects of a single warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.folder = warehouse.path("store")
        self.staging = warehouse.path(f"staging/run-{warehouse.run_id}")
        self._inherited = warehouse.read(STORED_OBJECTS).withColumn(
            "is_file", F.lit(False)
        )
        self._warehouse = warehouse.inheriting(object_index=self._inherited)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, root: str | None) -> ObjectStore:
        """Open a store over the objects in ``data_dir`` and any that earlier jobs have stored under ``root``."""
        return cls(Warehouse.over(spark, data_dir, root, None, STORED_OBJECTS.name))

    def index(self) -> DataFrame:
        """Return the indexed ``(bucket, object_key, etag, size, modified_at)`` of every object. Reads no content."""
        return self._entries().filter("etag IS NOT NULL").drop("is_file", "turn")

    def objects(self) -> DataFrame:
        """Return the index with each object's ``content``, which must fit in a single column value."""
        table_objects, files = self._holdings()
        return (
            table_objects
            if files is None
            else table_objects.unionByName(read_files(files, self.folder))
        )

    def texts(
        self, condition: str, block_bytes: int
    ) -> tuple[DataFrame, LargeFiles | None]:
        """Return the ``objects`` whose index entry matches ``condition``, with files over ``block_bytes`` split out.

        Files that don't match are never opened.
        """
        table_objects, files = self._holdings()
        if files is None:
            return table_objects.filter(condition), None
        files = checkpoint(
            with_file_sizes(files.filter(condition).drop("size"), self.folder)
        )
        small = files.filter(F.col("size") <= block_bytes)
        large = files.filter(F.col("size") > block_bytes)
        loaded = table_objects.filter(condition).unionByName(
            read_files(small, self.folder)
        )
        return loaded, (
            None if large.isEmpty() else LargeFiles(large, self.folder, block_bytes)
        )

    def verified(self, part_sizes: Sequence[int] = ()) -> DataFrame:
        """Return each entry's ``etag`` and ``indexed_size``, with the actual ``size``, ``md5`` and ``multipart_etag``.

        ``part_size`` is the first of ``part_sizes`` that reproduces the etag. Files are read in parts, so they can be
        any size. A missing file has null checksums, but a missing store folder fails the job.
        """
        table_objects, files = self._holdings()
        from_table = _with_checksums(
            table_objects.withColumnRenamed("size", "indexed_size")
        )
        from_table = from_table.withColumn(
            "part_size", infer_part_size(part_sizes)
        ).drop("content")
        if files is None:
            return from_table
        self.require_folder()
        files = files.withColumnRenamed("size", "indexed_size")
        return from_table.unionByName(verify_files(files, self.folder, part_sizes))

    def require_folder(self) -> None:
        """Raise if the index lists files but the folder is missing, so an unmounted store isn't taken for data loss."""
        if open_folder(self.folder).has_folder() or not self._warehouse.has_writes(
            OBJECT_INDEX
        ):
            return
        if not self._entries().filter("is_file AND etag IS NOT NULL").isEmpty():
            raise FileNotFoundError(
                f"The index lists files, but there is no store at {self.folder}"
            )

    def fetch(self, requested: DataFrame) -> DataFrame:
        """Add ``content`` to the rows that match a stored object, and drop unmatched rows."""
        table_rows, files = self._by_place(requested)
        from_table = join_files(self._table_around(table_rows), table_rows, OBJECT_KEYS)
        return from_table.unionByName(
            read_files(files, self.folder, missing_ok=True).filter(
                "content IS NOT NULL"
            )
        )

    def locate(self, requested: DataFrame) -> DataFrame:
        """Like ``fetch``, but file-backed objects get a ``path`` instead of ``content``, for a later task to read."""
        table_rows, files = self._by_place(requested)
        from_table = join_files(self._table_around(table_rows), table_rows, OBJECT_KEYS)
        return from_table.unionByName(
            files.withColumn("path", object_path()), allowMissingColumns=True
        )

    def checksums(self, requested: DataFrame) -> DataFrame:
        """Like ``fetch``, but add only ``size``, ``md5`` and ``multipart_etag``. Content is never shuffled."""
        table_rows, files = self._by_place(requested)
        return self._measure_table(table_rows).unionByName(
            compute_file_checksums(files, self.folder).filter("md5 IS NOT NULL")
        )

    def announce(self, uploads: DataFrame, stored_by: str) -> None:
        """Record that a job is about to store these ``(dataset_name, bucket, object_key, etag, size)`` rows."""
        announced = uploads.join(self._taken(), OBJECT_KEYS, "left_anti").withColumn(
            "stored_by", F.lit(stored_by)
        )
        self._warehouse.write(
            ANNOUNCED_UPLOADS, with_fencing_token(self._warehouse, announced)
        )

    def in_doubt(self) -> DataFrame:
        """Return the keys whose upload was announced but never indexed. Their files may hold either version."""
        entries = self._entries().selectExpr(
            *OBJECT_KEYS, "etag AS indexed_etag", "turn AS indexed_turn"
        )
        announced = self._warehouse.read(ANNOUNCED_UPLOADS).join(
            entries, OBJECT_KEYS, "left"
        )
        return announced.filter(
            "turn > coalesce(indexed_turn, 0) AND NOT etag <=> indexed_etag"
        ).select(*OBJECT_KEYS)

    def conflicts(self, objects: DataFrame) -> DataFrame:
        """Return the rows whose key a newer run has indexed or announced with a different ``etag``."""
        newer_entries = self._taken().withColumnRenamed("etag", "later_etag")
        return (
            objects.join(newer_entries, OBJECT_KEYS)
            .filter("NOT etag <=> later_etag")
            .select(*objects.columns)
        )

    def put(
        self,
        objects: DataFrame,
        write_fn: Callable[[DataFrame, str], DataFrame] = write_files,
    ) -> DataFrame:
        """Store ``(bucket, object_key, etag, size, content)`` rows, one per key, and index the successful writes.

        Returns one row per object with its ``error``, null on success. A custom ``write_fn`` may not need ``content``.
        """
        attempts = write_fn(
            objects.join(self._taken(), OBJECT_KEYS, "left_anti"), self.folder
        )
        superseded = objects.join(self._taken(), OBJECT_KEYS, "left_semi").withColumn(
            "error", F.lit(SUPERSEDED)
        )
        writes = self._warehouse.write(
            OBJECT_WRITES, attempts.unionByName(superseded, allowMissingColumns=True)
        )
        self.add_to_index(writes.filter("error IS NULL"))
        return writes

    def stage(self, objects: DataFrame) -> DataFrame:
        """Like ``put``, but write to the staging folder. The store is unchanged until the files are promoted."""
        attempts = write_files(
            objects.select(*OBJECT_KEYS, "etag", "size", "content"),
            self.folder,
            self.staging,
        )
        return self._warehouse.write(OBJECT_WRITES, attempts)

    def promote(self, staged: DataFrame) -> DataFrame:
        """Move staged files into the store, skipping fenced ones, and return the persisted ``MOVES`` journal."""
        return self._warehouse.write(
            MOVES, promote_files(staged, self.folder, self.staging)
        )

    def undo(self, moves: DataFrame) -> DataFrame:
        """Roll back these moves, skipping keys claimed by a newer run. Returns the moves whose rollback failed."""
        owned_moves = moves.join(self._taken(), OBJECT_KEYS, "left_anti")
        attempts = self._warehouse.write(
            MOVES, roll_back_files(owned_moves, self.folder, self.staging), step="undo"
        )
        return attempts.filter("error IS NOT NULL")

    def add_to_index(self, files: DataFrame) -> None:
        """Index the files that this run has stored, in a single write. This is the commit point."""
        self._write_entries(files.withColumn("is_file", F.lit(True)))

    def has_indexed(self) -> bool:
        """Return whether this run has completed ``add_to_index``."""
        return self._warehouse.written(OBJECT_INDEX) is not None

    def probe(self, keys: DataFrame) -> DataFrame:
        """Check only these ``(bucket, object_key)`` rows against the store, and reconcile their index entries.

        Returns each distinct key with its ``finding`` (see ``FINDING_CONDITIONS``) and its reconciled ``etag`` and
        ``size``. Any error other than a missing object fails the job, as does a missing store folder.
        """
        acquire_fencing_token(self._warehouse)
        findings = self._warehouse.written(STORE_FINDINGS)
        if findings is None:
            findings = self._warehouse.write(
                STORE_FINDINGS,
                self._findings(keys.select(*OBJECT_KEYS).dropna().distinct()),
            )
        self._write_entries(
            findings.filter("finding NOT IN ('absent', 'confirmed')"), step="probe"
        )
        return findings.drop("is_file")

    def scan(self, keys: DataFrame | None = None) -> DataFrame:
        """Rebuild the index from the contents of the store's files, and return ``(bucket, object_key, size, etag)``.

        An unreadable file fails the scan: treating it as absent would make the next refresh publish it as new. If
        ``keys`` is given, ``probe`` only those keys and return the objects found.
        """
        if keys is not None:
            return (
                self.probe(keys)
                .filter("etag IS NOT NULL")
                .select(*OBJECT_KEYS, "size", "etag")
            )
        fencing_token = acquire_fencing_token(self._warehouse)
        listed = list_files(self._warehouse.spark, self.folder)
        files = (
            compute_file_checksums(listed, self.folder)
            .filter("md5 IS NOT NULL")
            .withColumn("etag", quote_etag("md5"))
        )
        # Unchanged entries keep their fencing token, so that a scan doesn't supersede a run that was only interrupted.
        indexed = (
            self._entries()
            .filter("is_file")
            .selectExpr(*OBJECT_KEYS, "etag", "coalesce(turn, 0) AS turn")
        )
        files = files.join(indexed, [*OBJECT_KEYS, "etag"], "left").fillna(
            {"turn": fencing_token.number}
        )
        entries = files.withColumn("is_file", F.lit(True)).unionByName(
            self._inherited.join(listed, OBJECT_KEYS, "left_anti"),
            allowMissingColumns=True,
        )
        return (
            self._warehouse.replace(OBJECT_INDEX, entries)
            .filter("is_file")
            .select(*OBJECT_KEYS, "size", "etag")
        )

    def _entries(self) -> DataFrame:
        return self._warehouse.read(OBJECT_INDEX)

    def _holdings(self) -> tuple[DataFrame, DataFrame | None]:
        """Return live inherited objects with ``content``, and the file entries (None if the index has no writes)."""
        table_objects = self._inherited.select(
            *OBJECT_KEYS, "etag", "size", "modified_at", "content"
        )
        if not self._warehouse.has_writes(OBJECT_INDEX):
            return table_objects, None
        updated_entries = checkpoint(
            self._entries().filter("is_file OR turn IS NOT NULL")
        )
        overrides = with_join_hint(
            updated_entries.select(
                *OBJECT_KEYS, F.struct("is_file", "etag", "size").alias("entry")
            )
        )
        live_objects = (
            table_objects.join(overrides, OBJECT_KEYS, "left")
            .filter("entry IS NULL OR NOT entry.is_file AND entry.etag IS NOT NULL")
            .withColumns(
                {name: F.coalesce(f"entry.{name}", name) for name in ("etag", "size")}
            )
        )
        return live_objects.drop("entry"), updated_entries.filter(
            "is_file AND etag IS NOT NULL"
        ).drop("is_file", "turn")

    def _taken(self) -> DataFrame:
        """Return the ``(bucket, object_key, etag)`` rows that newer runs have indexed or announced."""
        indexed, announced = (
            read_from_newer_runs(self._warehouse, table)
            for table in (OBJECT_INDEX, ANNOUNCED_UPLOADS)
        )
        return (
            indexed.select(*OBJECT_KEYS, "etag")
            .union(announced.select(*OBJECT_KEYS, "etag"))
            .distinct()
        )

    def _write_entries(self, entries: DataFrame, step: str = "") -> None:
        owned_entries = entries.join(
            self._taken(), OBJECT_KEYS, "left_anti"
        ).withColumn("modified_at", F.current_timestamp())
        self._warehouse.write(
            OBJECT_INDEX, with_fencing_token(self._warehouse, owned_entries), step
        )

    def _by_place(self, requested: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Checkpoint and split the rows: those whose object can only be in the inherited table, and file-backed ones."""
        if not self._warehouse.has_writes(OBJECT_INDEX):
            return checkpoint(requested), requested.limit(0)
        locations = (
            self._entries().filter("etag IS NOT NULL").select(*OBJECT_KEYS, "is_file")
        )
        located = checkpoint(requested.join(locations, OBJECT_KEYS))
        return located.filter("NOT is_file").drop("is_file"), located.filter(
            "is_file"
        ).drop("is_file")

    def _table_around(self, requested: DataFrame) -> DataFrame:
        return prefilter_by_values(self._inherited, requested, "object_key").select(
            *OBJECT_KEYS, "content"
        )

    def _measure_table(self, requested: DataFrame) -> DataFrame:
        return join_files(
            self._table_around(requested),
            requested,
            OBJECT_KEYS,
            lambda df: _with_checksums(df).drop("content"),
        )

    def _findings(self, keys: DataFrame) -> DataFrame:
        self.require_folder()
        entries = self._entries().selectExpr(
            *OBJECT_KEYS, "etag", "size AS indexed_size", "is_file"
        )
        probed = compute_file_checksums(
            keys.join(entries, OBJECT_KEYS, "left"), self.folder
        )
        probed = checkpoint(
            probed.withColumn("is_file", F.expr("is_file IS TRUE OR md5 IS NOT NULL"))
        )
        # Once a file has replaced an inherited object, never fall back to the inherited version.
        table_rows = probed.filter("NOT is_file").select(*entries.columns)
        from_table = table_rows.join(
            self._measure_table(table_rows.select(*OBJECT_KEYS)), OBJECT_KEYS, "left"
        )
        return (
            probed.filter("is_file")
            .unionByName(from_table)
            .withColumn("is_match", etag_matches())
            .withColumn("finding", first_matching_label(FINDING_CONDITIONS, "outdated"))
            .withColumn(
                "etag",
                F.when(F.col("finding") == "confirmed", F.col("etag")).otherwise(
                    quote_etag("md5")
                ),
            )
        )


@with_own_run_ids
def scan_objects_job(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: str | None = None,
    keys: str | None = None,
) -> DataFrame:
    """Rebuild the object index by listing the store folder, after the index was lost or files were added externally.

    Returns one row per file at any depth, with its size and etag, including empty files and names starting with '_'
    or '.'. With --keys, a Parquet table of buckets and object keys, only those are checked and nothing is listed.
    """
    store = ObjectStore(Warehouse.over(spark, data_dir, root, run_id, "stored_objects"))
    return store.scan(
        None if keys is None else spark.read.parquet(escape_glob_path(keys))
    )
