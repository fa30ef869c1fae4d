"""Corpus table readers and the conventions shared by all operators.

A documents table has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, and null ids sort
last. Operators that add columns preserve the input columns, overwriting only those whose names match an output column.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import (
    INITIAL_PARTITIONS_SETTING,
    apply_runtime_defaults,
    escape_glob_path,
    new_scratch_path,
    default_task_count,
)

MAX_DOC_ID = 2**63 - 1
PARTITION_BYTES_CONF = "spark.almanac.corpusBytesPerPartition"
DEFAULT_PARTITION_BYTES = 64 * 2**20
# Above this limit, the overhead of tracking shuffle blocks outweighs the cost of larger partitions.
_MAX_PARTITIONS = 2**17
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20
_SMALL_FILE_BYTES = 64 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return read_with_sized_shuffle(spark, f"{data_dir}/{name}.parquet")


def read_with_sized_shuffle(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, scaling the shuffle partition count with the input size to keep task sizes bounded.

    If the input needs more partitions than the session provides, the result and all DataFrames derived from it are
    bound to a cloned session. The caller's partition count is unchanged. Spark coalesces small shuffle partitions.
    """
    apply_runtime_defaults(spark)
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, _ARROW_BATCH_BYTES)
    df = spark.read.parquet(escape_glob_path(path))
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    partition_bytes = int(
        spark.conf.get(PARTITION_BYTES_CONF, str(DEFAULT_PARTITION_BYTES))
    )
    if (
        n_partitions := min(n_bytes // partition_bytes, _MAX_PARTITIONS)
    ) <= default_task_count(spark):
        return df
    cloned_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        INITIAL_PARTITIONS_SETTING: str(n_partitions),
    }.items():
        if cloned_session.conf.get(name, None) != value:
            cloned_session.conf.set(name, value)
    return cloned_session.read.schema(df.schema).parquet(escape_glob_path(path))


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the result is compressed and supports pruning.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "corpus")
    df.write.parquet(
        scratch_path, partitionBy=list(partition_by) or None, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(escape_glob_path(scratch_path))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. Repartition a single small file, as its one row group would be processed serially."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/documents.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    n_tasks = min(
        status.getLen() // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    is_small_file = status.isFile() and status.getLen() < _SMALL_FILE_BYTES
    return docs.repartition(n_tasks) if is_small_file and n_tasks > 1 else docs


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path to a tokenizer file, resolving a bare filename against ``TOKENIZER_DIR``."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long, mapping null to ``MAX_DOC_ID``."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def column_refs(df: DataFrame) -> list[Column]:
    """Return references to all columns, backtick-quoted to handle special characters in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
