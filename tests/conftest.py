from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from almanac.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import make_dataset, make_product, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def root(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the input tables for a download log, with one catalog row per dataset."""

    def write_inputs(download_log: list[dict], **extra_tables: list[dict]) -> str:
        catalog = [
            make_dataset(name) for name in {row["dataset_name"] for row in download_log}
        ]
        return write_tables(
            tmp_path / "in",
            {
                "dataset_catalog": catalog,
                "products": [make_product()],
                "downloads": download_log,
                **extra_tables,
            },
        )

    return write_inputs
