"""Parquet output that is atomic and can be repeated safely.

Every write goes to a new folder, ``<root>/<table>/commit=<number>~<mode>~<name>~<attempt>``, and counts once Spark
has put its ``_SUCCESS`` marker there. So readers never see half a write, nothing is ever overwritten or deleted, and a
restarted job skips the writes it finds under its own name. One job at a time may write to a table.
"""

from __future__ import annotations

import inspect
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, reduce, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.scaling.joins import prepare_for_skew_join
from almanac.session import (
    apply_runtime_defaults,
    escape_glob_path,
    new_scratch_path,
    require_shared_storage,
)
from almanac.sources.inputs import has_table, read_table

KeyFilter = Callable[[DataFrame], DataFrame]
"""Picks rows by their key alone, so that it can run before the upserts are merged."""

MAX_PENDING_UPSERTS = 16

# The modes of a commit: it adds to the table, is the whole table, or stands for all commits since the one whose number
# follows the mode.
_DELTA, _FULL, _SINCE = "delta", "full", "since"
_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "compression": "zstd",
    # One cell may hold a whole file. By default the writer buffers up to 10,000 rows before it looks at their size.
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "200",
}


@dataclass(frozen=True)
class Table:
    """An output table. New rows replace all earlier rows with the same ``key``; without one they are added."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    """The columns that are null if a writer leaves them out."""
    removal: str | None = None
    """An SQL condition for the rows that only remove their key."""

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def folds(self) -> bool:
        """Whether commits are merged now and then, so that readers have few. A log of whole files is left in place."""
        return bool(self.key) or "content" not in self.struct.names

    def columns(self, present: Collection[str] | None = None) -> list[str]:
        """SQL expressions that select the table's columns in its types. Any that aren't ``present`` are null."""
        sources = {
            name: f"`{name}`" if present is None or name in present else "NULL"
            for name in self.struct.names
        }
        return [
            f"cast({sources[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.struct
        ]


class _Commit(NamedTuple):
    number: str
    mode: str
    name: str
    """The id of the run that made it, followed by ``@<step>`` where a run writes to one table more than once."""
    attempt: str

    @property
    def folder(self) -> str:
        return "commit=" + "~".join(self)

    @property
    def run_id(self) -> str:
        return self.name.partition("@")[0]

    @property
    def first_number(self) -> int:
        """That of the earliest commit whose rows it holds."""
        return int(
            self.mode.removeprefix(_SINCE)
            if self.mode.startswith(_SINCE)
            else self.number
        )


def with_own_run_ids(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Put a job's name before its ``run_id``, so that it never takes another job's writes under that id for its own."""

    @wraps(job)
    def run(*arguments, **options) -> DataFrame:
        call = inspect.signature(job).bind(*arguments, **options)
        call.apply_defaults()
        if call.arguments["run_id"]:
            call.arguments["run_id"] = (
                f"{job.__name__.removesuffix('_job')}.{call.arguments['run_id']}"
            )
        return job(*call.args, **call.kwargs)

    return run


def _all_keys(rows: DataFrame) -> DataFrame:
    return rows


class Warehouse:
    """The output tables under one root, as one run reads and writes them.

    Without a ``root``, a new folder in the shared folder is used. ``run_id`` names the run's writes, so opening the
    same root with the same id resumes the run. ``inherited`` gives, by table name, the rows that a table held before
    its first write. They are read where they lie, so taking over an existing installation copies nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_id: str | None = None,
        **inherited: DataFrame,
    ) -> None:
        apply_runtime_defaults(spark)
        self.spark = spark
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        if not _RUN_ID_PATTERN.fullmatch(self.run_id):
            raise ValueError(
                f"A run id may hold only letters, digits, '_', '.' and '-': {self.run_id!r}"
            )
        self.inherited = inherited
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._to_string = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        location = self._hadoop_path(root or new_scratch_path(spark, "warehouse"))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(location).toString()
        require_shared_storage(spark, self.root)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None,
        run_id: str | None,
        *tables: str,
    ) -> Warehouse:
        """A warehouse that inherits the named input tables. Any that the folder lacks start out empty."""
        present = [name for name in tables if has_table(spark, data_dir, name)]
        return cls(
            spark,
            root,
            run_id,
            **{name: read_table(spark, data_dir, name) for name in present},
        )

    def for_run(self, run_id: str) -> Warehouse:
        return Warehouse(self.spark, self.root, run_id, **self.inherited)

    def inheriting(self, **tables: DataFrame) -> Warehouse:
        return Warehouse(
            self.spark, self.root, self.run_id, **{**self.inherited, **tables}
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self, table: Table) -> int:
        """The number of the table's last write by any run; 0 before the first."""
        return _last_commit_number(self._commits(table))

    def has_writes(self, table: Table) -> bool:
        return self.version(table) > 0

    def run_has_written(self, table: Table) -> bool:
        return any(commit.run_id == self.run_id for commit in self._commits(table))

    def read(self, table: Table, only: KeyFilter = _all_keys) -> DataFrame:
        """The table as it stands."""
        return self._merged(table, self._commits(table), only)

    def read_before_run(self, table: Table, only: KeyFilter = _all_keys) -> DataFrame:
        """The table as this run found it, which is the same however often the run is restarted."""
        commits = self._commits(table)
        own = [
            index
            for index, commit in enumerate(commits)
            if commit.run_id == self.run_id
        ]
        return self._merged(table, commits[: own[0]] if own else commits, only)

    def written(self, table: Table, step: str = "") -> DataFrame | None:
        """What this run has already written to the table in that step, if anything."""
        own = [
            commit for commit in self._commits(table) if commit.name == self._name(step)
        ]
        return self._scan(table, own).drop("commit") if own else None

    def write(self, table: Table, rows: DataFrame, step: str = "") -> DataFrame:
        """Upsert or append the table's columns of ``rows``, once per run and step. Returns them as they were saved."""
        saved = self._commit(table, rows, _DELTA, step)
        pending = (
            [
                commit
                for commit in _get_active_commits(self._commits(table))
                if commit.mode != _FULL
            ]
            if table.folds
            else []
        )
        if len(pending) > MAX_PENDING_UPSERTS:
            tail = _select_commits_to_compact(pending)
            folded = self._newest_rows(
                table, self._scan(table, tail), tail[1:], _all_keys
            )
            mode = f"{_SINCE}{tail[0].first_number}"
            self._commit(
                table,
                folded.hint("rebalance", *table.partition_by),
                mode,
                f"upto{tail[-1].number}",
            )
        return saved

    def replace(self, table: Table, rows: DataFrame, step: str = "") -> DataFrame:
        """Make ``rows`` the whole table, once per run and step. Returns them as they were saved."""
        return self._commit(table, rows, _FULL, step)

    def superseded(self, table: Table) -> list[str]:
        """The folders that no longer hold any of the table's rows, for a retention policy to expire."""
        commits = self._commits(table)
        return [
            self._folder(table, commit)
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    def no_rows(self, table: Table) -> DataFrame:
        return self.spark.sql(
            f"SELECT {', '.join(table.columns(present=()))} WHERE false"
        )

    def _name(self, step: str) -> str:
        return f"{self.run_id}@{step}" if step else self.run_id

    def _shaped(self, table: Table, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *table.columns({*table.struct.names} - {*table.optional} | {*rows.columns})
        )

    def _commit(self, table: Table, rows: DataFrame, mode: str, step: str) -> DataFrame:
        commits = self._commits(table)
        commit = next(
            (
                done
                for done in commits
                if (done.mode, done.name) == (mode, self._name(step))
            ),
            None,
        )
        if commit is None:
            commit = _Commit(
                f"{_last_commit_number(commits) + 1:09d}",
                mode,
                self._name(step),
                uuid.uuid4().hex[:8],
            )
            writer = self._shaped(table, rows).write.options(**_WRITE_OPTIONS)
            writer.parquet(
                self._folder(table, commit),
                partitionBy=list(table.partition_by) or None,
            )
        return self._scan(table, [commit]).drop("commit")

    def _commits(self, table: Table) -> list[_Commit]:
        entries = self._files.globStatus(
            self._hadoop_path(f"{escape_glob_path(self.path(table.name))}/commit=*")
        )
        # As one string, any number of names leave the JVM in one call.
        listing = self._to_string(self._paths_of(entries))
        commits = sorted(
            _Commit(*name.split("~"))
            for name in re.findall(r"/commit=([\w.@~-]+)[,}]", listing)
        )
        # A number is passed only once a commit has completed under it. So a lone earlier attempt must be complete.
        attempts = Counter(commit.number for commit in [*commits, *commits[-1:]])
        return [
            commit
            for commit in commits
            if attempts[commit.number] == 1 or self._is_complete(table, commit)
        ]

    def _is_complete(self, table: Table, commit: _Commit) -> bool:
        return self._files.exists(
            self._hadoop_path(f"{self._folder(table, commit)}/_SUCCESS")
        )

    def _folder(self, table: Table, commit: _Commit) -> str:
        return f"{self.path(table.name)}/{commit.folder}"

    def _scan(self, table: Table, commits: list[_Commit]) -> DataFrame:
        rows = (
            self.spark.read.schema(f"{table.schema}, commit string")
            .option("basePath", self.path(table.name))
            .parquet(
                *(escape_glob_path(self._folder(table, commit)) for commit in commits)
            )
        )
        return (
            rows.select(*table.struct.names, "commit") if table.partition_by else rows
        )

    def _merged(
        self, table: Table, commits: list[_Commit], only: KeyFilter
    ) -> DataFrame:
        live = _get_active_commits(commits)
        layers = [self._scan(table, live)] if live else []
        upserts = live[1:]
        if table.name in self.inherited and not (live and live[0].mode == _FULL):
            inherited = self.inherited[table.name]
            layers.append(
                inherited.selectExpr(*table.columns(inherited.columns), "'' AS commit")
            )
            upserts = live
        if not layers:
            return self.no_rows(table)
        rows = self._newest_rows(
            table, reduce(DataFrame.unionByName, layers), upserts, only
        )
        return rows.filter(f"NOT ({table.removal})") if table.removal else rows

    def _newest_rows(
        self, table: Table, rows: DataFrame, upserts: list[_Commit], only: KeyFilter
    ) -> DataFrame:
        rows = only(rows)
        if table.key and upserts:
            newest = (
                only(self._scan(table, upserts))
                .groupBy(*table.key)
                .agg(F.max("commit").alias("_newest"))
            )
            rows = rows.join(prepare_for_skew_join(newest), list(table.key), "left")
            rows = rows.filter("_newest IS NULL OR commit = _newest")
        return rows.select(*table.struct.names)


def _last_commit_number(commits: list[_Commit]) -> int:
    return int(commits[-1].number) if commits else 0


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """The commits that still count: a full one supersedes all before it, a folded one those that it holds."""
    live: list[_Commit] = []
    for commit in reversed(commits):
        if not live or int(commit.number) < live[-1].first_number:
            live.append(commit)
        if live[-1].mode == _FULL:
            break
    return live[::-1]


def _select_commits_to_compact(commits: list[_Commit]) -> list[_Commit]:
    """The last commits, back to one that holds over twice as many writes as they do together.

    So a row is copied a number of times that is logarithmic in the table's age.
    """
    n_writes = [int(commit.number) - commit.first_number + 1 for commit in commits]
    first = len(commits) - 2
    while first > 0 and n_writes[first - 1] <= 2 * sum(n_writes[first:]):
        first -= 1
    return commits[first:]
