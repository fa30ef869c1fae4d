"""Readers for the input tables. Each is stored at ``<data_dir>/<name>.parquet``, as a single file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from almanac.schemas import SCHEMAS
from almanac.session import apply_runtime_defaults, escape_glob_path


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists. Raise if ``data_dir`` is missing, so a mistyped path isn't treated as empty."""
    table_path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    filesystem = table_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not filesystem.exists(table_path.getParent()):
        raise FileNotFoundError(f"There is no folder of input tables at {data_dir}")
    return filesystem.exists(table_path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    apply_runtime_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob_path(data_dir)}/{name}.parquet"
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # The braces turn the path into a glob pattern. A non-glob path would have to be a folder.
    return build_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{escape_glob_path(data_dir)}/{{{name}.parquet}}"
    )


def build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader that reads at most ``files_per_batch`` files per micro-batch."""
    apply_runtime_defaults(spark)
    # The default maxFileAge would skip a moved-in file whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
