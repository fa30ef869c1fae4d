"""Read assets from the manually maintained source list and derive their object store keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.names import is_unsafe_key, object_key, object_name
from almanac.scaling.joins import prepare_for_skew_join
from almanac.scaling.ordering import last_per_group
from almanac.schemas import ASSET_KEYS
from almanac.sources.inputs import read_table


def get_listed_assets(sources: DataFrame) -> DataFrame:
    """Return the distinct assets in the source list. A null asset name defaults to the dataset name."""
    return _with_default_asset_name(sources).select(*ASSET_KEYS).distinct()


def get_latest_sources(sources: DataFrame) -> DataFrame:
    """Return the latest source list entry for each asset."""
    return last_per_group(_with_default_asset_name(sources), ASSET_KEYS, "source_id")


def _with_default_asset_name(sources: DataFrame) -> DataFrame:
    return sources.withColumn("asset_name", F.coalesce("asset_name", "dataset_name"))


def validate_object_keys(
    assets: DataFrame, within: Sequence[str] = ("dataset_name",)
) -> DataFrame:
    """Add ``problem``: 'unsafe' if the key can't be stored safely, or 'shared' if multiple assets have the same key."""
    key_columns = [*within, "object_key"]
    duplicate_keys = (
        assets.groupBy(*key_columns)
        .agg(F.count("*").alias("n_claims"))
        .filter("n_claims > 1")
    )
    problem = F.when(is_unsafe_key(), "unsafe").when(
        F.col("n_claims").isNotNull(), "shared"
    )
    return assets.join(
        prepare_for_skew_join(duplicate_keys), key_columns, "left"
    ).select(*assets.columns, problem.alias("problem"))


def derive_object_keys(sources: DataFrame) -> DataFrame:
    """Return every listed asset with its ``object_name``, ``object_key`` and ``problem``."""
    return validate_object_keys(
        get_listed_assets(sources).withColumns(
            {"object_name": object_name(), "object_key": object_key()}
        )
    )


def derive_object_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the object key of every listed asset, flagging key collisions and path traversal risks.

    Returns one row per asset. For example, asset 'raw/By Area' in dataset 'Rents' gets the key
    'Rents/dataset/by_area.csv'.
    """
    return derive_object_keys(read_table(spark, data_dir, "asset_sources"))
