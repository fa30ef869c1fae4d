"""Folders of plain files as tasks see them: a mount that all executors share, or any URI that Arrow can open."""

from __future__ import annotations

import errno
import hashlib
import os
import re
import shutil
import stat
import sys
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import islice
from pathlib import PurePosixPath
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = Mapping[str, Any]

_MAX_BATCH_BYTES = 32 * 1024 * 1024
_MAX_BATCH_ROWS = 10_000
_MAX_CONCURRENT_REQUESTS = 16
_OBJECT_STORE_TYPES = ("s3", "gcs")


class Folder(ABC):
    """Paths are relative to ``base``, but a ``source`` is a whole path on the same file system."""

    base: str

    @abstractmethod
    def create(self) -> None: ...

    @abstractmethod
    def within(self, name: str) -> Folder:
        """A subfolder that holds its own partial files. Writers in different ones don't wait for each other."""

    @abstractmethod
    def kind(self, path: str) -> fs.FileType:
        """What is at the path. An error is raised, and never taken for nothing being there."""

    @abstractmethod
    def open(self, path: str) -> BinaryIO: ...

    @abstractmethod
    def writing(self, path: str) -> AbstractContextManager[BinaryIO]:
        """A file that appears whole when the block ends, or not at all if it raises."""

    @abstractmethod
    def require_room(self, path: str) -> None:
        """Raise if something would keep a file from being put there."""

    @abstractmethod
    def move_in(self, source: str, path: str) -> None:
        """Replace the file in one step. A move that was already made is no error."""

    @abstractmethod
    def copy_in(self, source: str, path: str) -> None: ...

    @abstractmethod
    def children(self, path: str) -> Iterator[tuple[str, bool]]:
        """The names in a folder, and whether each is a folder."""

    @abstractmethod
    def discard(self, path: str) -> None:
        """Remove a scratch folder that the run has made, with its files. It must hold no further folders."""

    def each(
        self, action: Callable[..., Any], *arguments: Iterable[Any]
    ) -> Iterator[Any]:
        """Like ``map``, for actions that wait on this folder."""
        return map(action, *arguments)

    def has(self, path: str) -> bool:
        return self.kind(path) not in (fs.FileType.NotFound, fs.FileType.Directory)

    def has_folder(self, path: str = "") -> bool:
        return self.kind(path) == fs.FileType.Directory

    def put(self, path: str, content: bytes | pa.Buffer) -> None:
        with self.writing(path) as file:
            file.write(content)

    def get(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def parts(self, path: str, part_size: int) -> Iterator[bytes]:
        with self.open(path) as file:
            yield from iter(partial(file.read, part_size), b"")

    def _partial_file(self) -> str:
        # Outside every bucket, a partial file can't be taken for an object.
        return f"{self.base}/.partial-{uuid.uuid4().hex}"


class MountedFolder(Folder):
    """A folder on a POSIX file system that every executor has mounted."""

    def __init__(self, base: str) -> None:
        self.base = base

    def create(self) -> None:
        os.makedirs(self.base, exist_ok=True)

    def within(self, name: str) -> Folder:
        return MountedFolder(f"{self.base}/{name}")

    def kind(self, path: str) -> fs.FileType:
        try:
            is_folder = stat.S_ISDIR(os.lstat(f"{self.base}/{path}").st_mode)
        except (FileNotFoundError, NotADirectoryError):
            return fs.FileType.NotFound
        return fs.FileType.Directory if is_folder else fs.FileType.File

    def open(self, path: str) -> BinaryIO:
        return open(f"{self.base}/{path}", "rb")

    @contextmanager
    def writing(self, path: str) -> Iterator[BinaryIO]:
        target = self._with_parent(path)
        partial_file = self._partial_file()
        with open(partial_file, "xb") as file:
            try:
                yield file
                file.close()
                os.replace(partial_file, target)
            except BaseException:
                os.unlink(partial_file)
                raise

    def require_room(self, path: str) -> None:
        target = f"{self.base}/{path}"
        if os.path.isdir(target):
            raise OSError(errno.EISDIR, os.strerror(errno.EISDIR))
        parent = os.path.dirname(target)
        while not os.path.lexists(parent):
            parent = os.path.dirname(parent)
        if not os.path.isdir(parent):
            raise OSError(errno.ENOTDIR, os.strerror(errno.ENOTDIR))
        if not os.access(parent, os.W_OK | os.X_OK):
            raise OSError(errno.EACCES, os.strerror(errno.EACCES))

    def move_in(self, source: str, path: str) -> None:
        try:
            os.replace(source, self._with_parent(path))
        except FileNotFoundError:
            if not self.has(path):
                raise

    def copy_in(self, source: str, path: str) -> None:
        # Files are replaced and never changed in place, so a second name is as good as a copy.
        try:
            os.link(source, self._with_parent(path))
        except OSError:
            with open(source, "rb") as original, self.writing(path) as file:
                shutil.copyfileobj(original, file)

    def children(self, path: str) -> Iterator[tuple[str, bool]]:
        with os.scandir(f"{self.base}/{path}") as entries:
            yield from (
                (entry.name, entry.is_dir(follow_symlinks=False)) for entry in entries
            )

    def discard(self, path: str) -> None:
        for name, _ in self.children(path):
            os.unlink(f"{self.base}/{path}/{name}")
        os.rmdir(f"{self.base}/{path}")

    def _with_parent(self, path: str) -> str:
        target = f"{self.base}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        return target


class RemoteFolder(Folder):
    """A folder in HDFS or a cloud object store, where requests are slow and so run side by side."""

    def __init__(self, files: fs.FileSystem, base: str) -> None:
        self.files = files
        self.base = base

    def create(self) -> None:
        self.files.create_dir(self.base)

    def within(self, name: str) -> Folder:
        return RemoteFolder(self.files, f"{self.base}/{name}")

    def each(
        self, action: Callable[..., Any], *arguments: Iterable[Any]
    ) -> Iterator[Any]:
        calls = zip(*arguments)
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            while group := list(islice(calls, _MAX_CONCURRENT_REQUESTS)):
                yield from pool.map(action, *zip(*group))

    def kind(self, path: str) -> fs.FileType:
        return self.files.get_file_info(f"{self.base}/{path}".rstrip("/")).type

    def open(self, path: str) -> BinaryIO:
        return self.files.open_input_file(f"{self.base}/{path}")

    @contextmanager
    def writing(self, path: str) -> Iterator[BinaryIO]:
        target = self._with_parent(path)
        partial_file = self._partial_file()
        with self.files.open_output_stream(partial_file, compression=None) as stream:
            try:
                yield stream
                stream.close()
                self.files.move(partial_file, target)
            except BaseException:
                stream.close()
                self.files.delete_file(partial_file)
                raise

    def put(self, path: str, content: bytes | pa.Buffer) -> None:
        if self.files.type_name not in _OBJECT_STORE_TYPES:
            super().put(path, content)
            return
        # One upload to an object store is atomic as it is, and a rename there would copy it.
        with self.files.open_output_stream(
            f"{self.base}/{path}", compression=None
        ) as stream:
            stream.write(content)

    def require_room(self, path: str) -> None:
        if self.files.type_name not in _OBJECT_STORE_TYPES:
            target = PurePosixPath(self.base, path)
            own, *parents = self.files.get_file_info(
                [str(each) for each in (target, *target.parents[:-1])]
            )
            if own.type == fs.FileType.Directory or any(
                parent.is_file for parent in parents
            ):
                raise OSError("A file and a folder have the same name")

    def move_in(self, source: str, path: str) -> None:
        if self.files.get_file_info(source).is_file or not self.has(path):
            self.files.move(source, self._with_parent(path))

    def copy_in(self, source: str, path: str) -> None:
        if self.files.type_name in _OBJECT_STORE_TYPES:
            self.files.copy_file(source, f"{self.base}/{path}")
            return
        with self.files.open_input_file(source) as original, self.writing(
            path
        ) as stream:
            shutil.copyfileobj(original, stream)

    def children(self, path: str) -> Iterator[tuple[str, bool]]:
        entries = self.files.get_file_info(
            fs.FileSelector(f"{self.base}/{path}".rstrip("/"))
        )
        return (
            (entry.base_name, entry.type == fs.FileType.Directory) for entry in entries
        )

    def discard(self, path: str) -> None:
        if any(is_folder for _, is_folder in self.children(path)):
            raise OSError(errno.ENOTEMPTY, os.strerror(errno.ENOTEMPTY))
        self.files.delete_dir(f"{self.base}/{path}".rstrip("/"))

    def _with_parent(self, path: str) -> str:
        target = f"{self.base}/{path}"
        if self.files.type_name not in _OBJECT_STORE_TYPES:
            self.files.create_dir(target.rpartition("/")[0])
        return target


def open_folder(folder: str) -> Folder:
    """The folder at a path or URI. It can be handed to tasks."""
    if folder.startswith(("/", "file:")):
        return MountedFolder("/" + folder.removeprefix("file:").lstrip("/"))
    return RemoteFolder(*fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder)))


def hashed_path(text: str) -> str:
    """A safe path for any text, in one of 256 subfolders."""
    digest = hashlib.sha256(text.encode()).hexdigest()
    return f"{digest[:2]}/{digest}"


def for_each(
    rows: DataFrame,
    action: Callable[[Record], Record],
    results: str,
    each: Callable = map,
) -> DataFrame:
    """Add the ``results`` columns that an action returns for each row. Those it leaves out are null.

    A task takes one row at a time, unless given a folder's ``each``. The action happens whenever the result is
    computed, so save the result rather than using it twice.
    """
    added = StructType.fromDDL(results)
    schema = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returned = pa.RecordBatch.from_pylist(
                list(each(action, batch.to_pylist())), schema
            )
            yield pa.record_batch(
                [*batch.columns, *returned.columns],
                names=[*batch.schema.names, *schema.names],
            )

    return rows.mapInArrow(run, StructType([*rows.schema, *added]))


def to_arrow_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The records as Arrow batches that hold a bounded amount of ``content``."""
    held, n_bytes = [], 0
    for record in records:
        held.append(record)
        n_bytes += len(record.get("content") or b"")
        if n_bytes >= _MAX_BATCH_BYTES or len(held) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, n_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
