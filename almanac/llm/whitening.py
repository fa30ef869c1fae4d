"""PCA whitening of embeddings, based on an exactly computed covariance matrix.

Vectors are quantized to integers, so that every sum is exact and independent of row order. Cross products between
dimensions are never computed. Tasks sum the centred squares of each dimension and of each pairwise sum of dimensions,
and the covariances follow from the polarisation identity::

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

Only those sums are collected to the driver: one per pair of dimensions, regardless of the row count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.arrays import flatten_lists, list_array
from almanac.llm.corpus import read_corpus_table, materialize, unique_column_name

# Below this limit, the sum of two centred values still fits in int64.
_GRID_LIMIT = 2**61
_CHUNK_ELEMENTS = 2**16
# Exact sums are serialized as two decimal limbs: the quotient and the remainder for this base.
_LIMB_BASE = 2**64
_DECIMAL_LIMIT = 10**38
_PROJECTION_TYPE = "struct<whitened: array<double>, deviation: decimal(38)>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element ``c`` to the integer ``floor(steps * c) + origin``."""

    steps: int = 64
    origin: int = 1_000_000

    def holds(self, vector: Column) -> Column:
        """Return whether the vector is non-null and all its elements are finite and quantizable without overflow."""
        limit = (_GRID_LIMIT - abs(self.origin)) / self.steps
        return F.forall(vector, lambda x: F.abs(x.cast("double")) < limit).eqNullSafe(
            True
        )

    def snap(self, vector: Column) -> Column:
        """Quantize a vector. The vector must pass the ``holds`` check."""
        return F.transform(
            vector, lambda x: F.floor(x.cast("double") * self.steps) + self.origin
        )


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``n`` points, represented as ``whole + remainders / n``."""

    n: int
    whole: np.ndarray
    remainders: np.ndarray

    @classmethod
    def of(cls, n: int, sums: np.ndarray) -> ExactMean:
        return cls(n, (sums // n).astype(np.int64), (sums % n).astype(np.int64))

    def covariance(self, sums_of_squares: np.ndarray) -> np.ndarray:
        """Compute the covariance matrix from ``squared_sums(points - whole)``. Only the final division rounds."""
        rows, columns = np.triu_indices(len(self.whole))
        remainders = self.remainders.astype(object)
        offset_sums = np.where(
            rows == columns, remainders[rows], remainders[rows] + remainders[columns]
        )
        # Variances scaled by n squared.
        variances = self.n * sums_of_squares - offset_sums * offset_sums
        diagonal = variances[rows == columns]
        doubled_cov = np.where(
            rows == columns,
            2 * variances,
            variances - diagonal[rows] - diagonal[columns],
        )
        matrix = np.zeros((len(diagonal), len(diagonal)))
        matrix[rows, columns] = matrix[columns, rows] = doubled_cov / (2 * self.n**2)
        return matrix

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's squared distance from the mean, scaled by ``n`` squared, as Python integers."""
        offsets = points - self.whole
        max_offset = int(np.abs(offsets).max())
        offsets = _widen_if_needed(
            offsets, max_offset * max(max_offset, self.n) * len(self.whole)
        )
        squares = np.square(offsets).sum(axis=1)
        products = offsets @ self.remainders.astype(offsets.dtype)
        constant = np.square(self.remainders.astype(object)).sum()
        return (
            self.n**2 * squares.astype(object)
            - 2 * self.n * products.astype(object)
            + constant
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """The top principal components for one vector length."""

    centre: ExactMean
    scaled_axes: np.ndarray
    """Eigenvectors as columns, each divided by its standard deviation. Zero-variance components are omitted."""
    explained: np.ndarray
    """The explained variance ratio of each component."""

    @classmethod
    def of(
        cls, mean: ExactMean, covariance: np.ndarray, n_components: int
    ) -> PrincipalComponents:
        variances, axes = np.linalg.eigh(covariance)
        variances = variances[::-1][:n_components]
        axes = axes[:, ::-1][:, :n_components]
        has_variance = variances > variances[0] * len(covariance) * np.finfo(float).eps
        # Eigenvector signs are arbitrary. Make the largest-magnitude element positive so that all machines agree.
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
        )
        explained = np.divide(
            variances,
            covariance.trace(),
            out=np.zeros_like(variances),
            where=has_variance,
        )
        return cls(
            mean, axes[:, has_variance] / np.sqrt(variances[has_variance]), explained
        )

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return (
            (points - self.centre.whole) - self.centre.remainders / self.centre.n
        ) @ self.scaled_axes


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, with the principal components and the residual error for each vector length."""

    grid: QuantizationGrid
    components: dict[int, PrincipalComponents]
    identity_errors: dict[int, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int = 16,
        grid: QuantizationGrid = QuantizationGrid(),
    ) -> WhiteningModel:
        """Fit on the ``embedding`` column, deduplicated after quantization so that duplicates add no weight.

        Vectors that are empty or can't be quantized are skipped, and each vector length is fitted separately. Other
        columns are ignored. An empty input produces a model with no fitted lengths.
        """
        vector = F.col("embedding")
        valid_df = df.where(grid.holds(vector) & (F.size(vector) > 0))
        points = materialize(
            valid_df.select(grid.snap(vector).alias("point")).distinct()
        )

        sums = _exact_sums(points, _count_and_sums)
        means = {
            length: ExactMean.of(totals[0], totals[1:])
            for length, totals in sums.items()
        }
        sums_of_squares = _exact_sums(
            points, lambda chunk: squared_sums(chunk - means[chunk.shape[1]].whole)
        )
        components = {
            length: PrincipalComponents.of(
                mean, mean.covariance(sums_of_squares[length]), n_components
            )
            for length, mean in means.items()
        }
        return cls(grid, components, _identity_errors(points, components))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``whitened`` (one value per component) and the exact ``deviation`` (see ``ExactMean.deviations``).

        Rows are dropped if their vector can't be quantized or has a length that wasn't fitted. All other rows keep
        their columns, including duplicates and rows with null ids. Zero-variance components can't be scaled and are
        null, as are deviations of more than 38 digits. Does not shuffle.
        """
        components = self.components
        vector = F.col("embedding")
        temp_column = unique_column_name(df, "projection")

        @F.arrow_udf(_PROJECTION_TYPE)
        def project(points: pa.Array) -> pa.Array:
            indices, parts = zip(
                *(
                    (idx, _project(chunk, components[chunk.shape[1]]))
                    for idx, chunk in _iter_matrices(points)
                )
            )
            return pa.concat_arrays(parts).take(np.argsort(np.concatenate(indices)))

        return (
            df.where(self.grid.holds(vector) & F.size(vector).isin(list(components)))
            # Mark the UDF as nondeterministic so that Spark doesn't re-evaluate it for a filter on its result.
            .withColumn(
                temp_column, project.asNondeterministic()(self.grid.snap(vector))
            )
            .withColumns(
                {
                    field: F.col(temp_column)[field]
                    for field in ("whitened", "deviation")
                }
            )
            .drop(temp_column)
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return ``(length, component, n, explained, identity_error)`` rows, with components numbered from 1."""
        schema = {
            "length": "int32",
            "component": "int32",
            "n": "int64",
            "explained": "f8",
            "identity_error": "f8",
        }
        rows = [
            dict(
                zip(
                    schema,
                    (
                        length,
                        component,
                        pca.centre.n,
                        variance_ratio,
                        self.identity_errors[length],
                    ),
                )
            )
            for length, pca in self.components.items()
            for component, variance_ratio in enumerate(pca.explained, 1)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(schema)))


def squared_sums(offsets: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension and each pairwise sum of dimensions, as a flat upper triangle."""
    max_pair_sum = 2 * int(np.abs(offsets).max())
    dimensions = _widen_if_needed(
        np.ascontiguousarray(offsets.T), max_pair_sum**2 * len(offsets)
    )
    parts = []
    for i, dimension in enumerate(dimensions):
        pair_sums = dimension + dimensions[i:]
        pair_sums[0] = dimension
        parts.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(parts)


def _count_and_sums(points: np.ndarray) -> np.ndarray:
    sums = _widen_if_needed(points, int(np.abs(points).max()) * len(points)).sum(axis=0)
    return np.array([len(points), *sums.tolist()], object)


def _widen_if_needed(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast the values to arbitrary-precision Python integers if ``max_result`` would overflow int64."""
    return values if max_result < 2**63 else values.astype(object)


def _iter_matrices(points: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group non-empty lists by length and yield them in small chunks, as ``(row indices, matrix)`` pairs."""
    lengths = np.asarray(pc.list_value_length(points))
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        for chunk_indices in np.array_split(
            indices, min(len(indices), 1 + len(indices) * length // _CHUNK_ELEMENTS)
        ):
            yield chunk_indices, flatten_lists(points.take(chunk_indices))[0].reshape(
                -1, length
            )


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch], terms_fn: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    sums = defaultdict(int)
    for batch in batches:
        for _, chunk in _iter_matrices(batch["point"]):
            sums[chunk.shape[1]] += terms_fn(chunk)
    return sums


def _merge_partial_sums(partial_sums: DataFrame) -> dict[int, pa.Table]:
    """Sum the per-partition arrays element-wise for each vector length."""
    sum_columns = partial_sums.columns[1:]
    totals = (
        partial_sums.select(
            "length", F.posexplode(F.arrays_zip(*sum_columns)).alias("place", "terms")
        )
        .groupBy("length", "place")
        .agg(*(F.sum(f"terms.{name}").alias(name) for name in sum_columns))
        .toArrow()
        .sort_by("place")
    )
    return {
        length.as_py(): totals.filter(pc.equal(totals["length"], length))
        for length in totals["length"].unique()
    }


def _exact_sums(
    points: DataFrame, terms_fn: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Apply ``terms_fn`` to each chunk of points and return the exact sums of its integer results per vector length."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limb_type = pa.list_(pa.decimal128(38))
        for length, sums in _compute_partial_sums(
            batches, lambda chunk: terms_fn(chunk).astype(object)
        ).items():
            high, low = (
                pa.array([limb.tolist()], limb_type)
                for limb in (sums // _LIMB_BASE, sums % _LIMB_BASE)
            )
            yield pa.record_batch({"length": [length], "high": high, "low": low})

    totals = _merge_partial_sums(
        points.mapInArrow(
            sum_partition,
            "length long, high array<decimal(38)>, low array<decimal(38)>",
        )
    )
    return {
        length: np.array(
            [
                int(row["high"]) * _LIMB_BASE + int(row["low"])
                for row in limbs.to_pylist()
            ],
            object,
        )
        for length, limbs in totals.items()
    }


def _identity_errors(
    points: DataFrame, components: dict[int, PrincipalComponents]
) -> dict[int, float]:
    """Return the maximum absolute difference between the whitened covariance and the identity, per vector length."""

    def compute_moments(chunk: np.ndarray) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(chunk)), components[chunk.shape[1]].whiten(chunk)]
        )
        return (augmented.T @ augmented).ravel()

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, sums in _compute_partial_sums(batches, compute_moments).items():
            yield pa.record_batch({"length": [length], "moments": [sums]})

    errors = {}
    for length, totals in _merge_partial_sums(
        points.mapInArrow(sum_partition, "length long, moments array<double>")
    ).items():
        size = 1 + components[length].scaled_axes.shape[1]
        means = (
            np.asarray(totals["moments"]).reshape(size, size)
            / components[length].centre.n
        )
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        errors[length] = float(np.abs(covariance - np.eye(size - 1)).max(initial=0))
    return errors


def _project(points: np.ndarray, components: PrincipalComponents) -> pa.StructArray:
    whitened = np.full((len(points), len(components.explained)), np.nan)
    whitened[:, : components.scaled_axes.shape[1]] = components.whiten(points)
    whitened_lists = list_array(
        pa.array(whitened.ravel(), from_pandas=True),
        np.arange(len(points) + 1) * whitened.shape[1],
    )
    deviations = [
        value if value < _DECIMAL_LIMIT else None
        for value in components.centre.deviations(points)
    ]
    return pa.StructArray.from_arrays(
        [whitened_lists, pa.array(deviations, pa.decimal128(38))],
        ["whitened", "deviation"],
    )


def whitening_report(
    df: DataFrame, n_components: int = 16, grid: QuantizationGrid = QuantizationGrid()
) -> DataFrame:
    """Fit a model on ``(vec_id, embedding)`` rows, whiten them, and return one row per input row and component.

    The columns are ``(vec_id, component, n, deviation, whitened, explained, identity_error)``. Deviations that overflow
    int64 are null. See ``WhiteningModel`` for how invalid rows are handled. Components with equal variance are ranked
    in a deterministic order.
    """
    model = WhiteningModel.fit(df, n_components, grid)
    return (
        model.transform(df.select("vec_id", "embedding"))
        .select(
            "vec_id",
            F.size("embedding").alias("length"),
            F.col("deviation").try_cast("long"),
            "whitened",
        )
        .select(
            "vec_id",
            "length",
            "deviation",
            F.posexplode("whitened").alias("place", "whitened"),
        )
        .withColumn("component", F.col("place") + 1)
        # The summary is small enough to broadcast: one row per vector length and component.
        .join(F.broadcast(model.summary(df.sparkSession)), ["length", "component"])
        .select(
            "vec_id",
            "component",
            "n",
            "deviation",
            "whitened",
            "explained",
            "identity_error",
        )
    )


def whiten_embeddings_job(
    spark: SparkSession, data_dir: str, n_components: int = 16
) -> DataFrame:
    """Project every embedding onto the top principal components, each scaled to unit variance."""
    return whitening_report(
        read_corpus_table(spark, data_dir, "embeddings"), n_components
    )
