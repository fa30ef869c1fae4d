"""Small test corpora and helpers. All texts are synthetic, including the deliberate edge cases."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.statements import load_statements
from tests.support import get_sample_tables_dir

Document = tuple[int | None, str | None]
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_id",
    "_hash",
    "_group",
    "_row",
    "_key",
    "_block",
    "_spans",
    "_rank",
    "row",
    "rank",
    "count",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, some containing multi-byte UTF-8 characters (two to four bytes)."""
    rng = Random(seed)
    syllables = [
        "ka",
        "Lo",
        "mi",
        "ne",
        "stru",
        "é",
        "ß",
        "ion",
        "ba",
        "tu",
        "住",
        "😀",
        "or",
        "ch",
        "th",
        "y",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n", "  ", "\t"]) for word in words
    )


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long texts, duplicate texts, rows and ids, and extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, random_text(1, 60)),
        (5, random_text(1, 60)),
        (5, random_text(2, 60)),
        (-(2**63), random_text(3, 40)),
        (2**63 - 2, random_text(3, 40)),
        (None, random_text(2, 60)),
        (None, None),
        (6, random_text(4, 30_000)),
        (7, "a" * 5_000),
        (8, "\0 nul, no-break space, <s> <|endoftext|> ▁marks▁ \r\n"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary columns and its ``output_columns``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_passed_through(result: pa.Table) -> None:
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def get_sample_dir() -> str:
    return str(get_sample_tables_dir("sf0.01"))


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{get_sample_dir()}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def run_named_statement(name: str, table_name: str, table: pa.Table) -> pa.Table:
    """Run one of the library's named SQL statements against a single table in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.register(table_name, table)
        return connection.sql(load_statements()[name]).to_arrow_table()
