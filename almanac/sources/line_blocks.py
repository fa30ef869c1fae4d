"""Split text files of any size into line-aligned *blocks*, one per row, that tasks read in parallel.

A block contains the complete lines that start within a byte range, so it is empty if a longer line spans that range.
Only block metadata is shuffled, and content is read last. Each line must fit in a single column value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import SEEK_END
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from almanac.functions.digests import DEFAULT_PART_SIZE
from almanac.functions.names import object_path
from almanac.schemas import OBJECT_KEYS
from almanac.session import spread
from almanac.sources.folders import (
    Folder,
    Record,
    for_each,
    to_arrow_batches,
    open_folder,
)
from almanac.sources.object_files import (
    Checksums,
    repartition_with_paths,
    format_write_error,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOK_AHEAD_BYTES = 64 * 1024


def with_file_sizes(objects: DataFrame, folder: str) -> DataFrame:
    """Add the current ``size`` of each row's file. The job fails if a file can't be opened."""
    store = open_folder(folder)
    return for_each(
        repartition_with_paths(objects),
        partial(_get_file_size, store),
        "size bigint",
        store.each,
    ).drop("_path")


@dataclass(frozen=True)
class LargeFiles:
    """Files in the object store ``folder`` that are larger than one block, as ``(bucket, object_key, size)`` rows."""

    files: DataFrame
    folder: str
    block_bytes: int

    def blocks(self) -> DataFrame:
        """Return one row per file and byte range, from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets_df = self.files.withColumn(
            "start", F.explode(F.expr(f"sequence(0L, size - 1, {self.block_bytes})"))
        )
        return offsets_df.selectExpr(
            *OBJECT_KEYS, "start", f"least(start + {self.block_bytes}, size) AS end"
        )

    def read(self, blocks: DataFrame) -> DataFrame:
        """Add the ``content`` of each of the given ``blocks``."""
        schema = StructType([*blocks.schema, StructField("content", BinaryType())])
        paths_df = spread(blocks, *OBJECT_KEYS, "start").withColumn(
            "_path", object_path()
        )
        return paths_df.mapInArrow(
            partial(_read_blocks, open_folder(self.folder), to_arrow_schema(schema)),
            schema,
        )

    def copy(self, headers: DataFrame, folder: str) -> DataFrame:
        """Copy files to another folder, replacing each file's first ``n_replaced`` bytes with its row's ``content``.

        The result drops those two columns and adds the copy's ``md5`` and ``size``, or ``error``. Each copy is atomic.
        """
        copy_file = partial(
            _copy_with_header, open_folder(self.folder), open_folder(folder)
        )
        copied_df = for_each(
            headers.withColumn("_path", object_path()),
            copy_file,
            "md5 string, size bigint, error string",
        )
        return copied_df.drop("_path", "content", "n_replaced")


def _get_file_size(store: Folder, row: Record) -> Record:
    with store.open(row["_path"]) as file:
        return {"size": file.seek(0, SEEK_END)}


def _read_blocks(
    store: Folder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_block(block: Record) -> Record:
        with store.open(block["_path"]) as file:
            start = _next_line_start(file, block["start"])
            end = _next_line_start(file, block["end"])
            file.seek(start)
            return {**block, "content": file.read(end - start)}

    return to_arrow_batches(
        (read_block(block) for batch in batches for block in batch.to_pylist()), schema
    )


def _next_line_start(file: BinaryIO, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or the end of the file if none does."""
    if offset == 0:
        return 0
    file.seek(offset - 1)
    while chunk := file.read(_LOOK_AHEAD_BYTES):
        if b"\n" in chunk:
            return file.tell() - len(chunk) + chunk.index(b"\n") + 1
    return file.tell()


def _copy_with_header(store: Folder, target: Folder, head: Record) -> Record:
    checksums = Checksums()
    try:
        with store.open(head["_path"]) as source_file, target.writing(
            head["_path"]
        ) as target_file:
            source_file.seek(head["n_replaced"])
            for part in chain(
                [head["content"]],
                iter(partial(source_file.read, DEFAULT_PART_SIZE), b""),
            ):
                target_file.write(part)
                checksums.add(part)
    except OSError as error:
        return {"error": format_write_error(error)}
    return checksums.record()
