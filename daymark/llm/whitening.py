"""Whiten embeddings using an exact covariance matrix computed with the polarisation identity.

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

Vectors are quantised to integers and centred, then tasks compute the sum of squares of each dimension and of each
pairwise sum of dimensions. The totals are arbitrary-precision integers, so they are exact for any row count and
independent of partitioning. Only these totals are collected to the driver, which decomposes the resulting matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.storage.scratch import materialize

_LONG_LIMIT = 2**63
# Totals are shuffled as digits of this many bits, so summing digits from billions of tasks cannot overflow a long.
_DIGIT_BITS = 30
# Number of matrix entries a task processes at a time.
_BLOCK_ENTRIES = 2**17

_SAVED_TYPES = (
    "count bigint, whole array<bigint>, remainder array<bigint>, "
    "axes array<double>, variances array<double>, total_variance double"
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Add ``vector``: each element of ``embedding`` multiplied by ``scale``, floored and clamped to the long range.

    Rows whose embedding is null or contains a null or non-finite element are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).withColumn("vector", vector)


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Materialize distinct vectors for reuse across fitting passes. Each task deduplicates before the shuffle."""
    return materialize(df.select("vector").distinct(), "vectors")


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``count`` vectors: ``whole + remainder / count``."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> ExactMean:
        count, width = vectors.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        sums = _aggregate_exact_sums(vectors, width, width, _column_sums)
        return cls(
            count, (sums // count).astype(np.int64), (sums % count).astype(np.int64)
        )

    @property
    def width(self) -> int:
        return len(self.whole)

    def offsets(self, block: np.ndarray) -> np.ndarray:
        """Subtract the integer part of the mean from each vector."""
        return (
            _cast_to_safe_dtype(block, _max_abs(block) + _max_abs(self.whole))
            - self.whole
        )

    def centred(self, block: np.ndarray) -> np.ndarray:
        return self.offsets(block).astype(float) - self.remainder / self.count

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """Return each vector's squared distance from the mean times ``count**2``, or None if it overflows a long."""
        offsets = self.offsets(block)
        scaled = (
            _cast_to_safe_dtype(
                offsets, self.width * (self.count * (_max_abs(offsets) + 1)) ** 2
            )
            * self.count
        )
        totals = np.square(scaled - self.remainder).sum(axis=1).tolist()
        return [total if total < _LONG_LIMIT else None for total in totals]


@dataclass(frozen=True)
class WhiteningModel:
    """Principal ``axes`` as columns, by descending ``variances``. Each axis's largest-magnitude entry is positive."""

    centre: ExactMean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, vectors: DataFrame, max_components: int | None = None
    ) -> WhiteningModel:
        """Fit up to ``max_components`` axes on all rows of ``vectors``, e.g. the output of ``deduplicate_vectors``.

        Short or empty vectors are zero-padded to the longest length. Zero-variance directions cannot be whitened
        and are dropped, so empty or constant input yields no axes. Tied variances get arbitrary but deterministic
        orthogonal axes. Memory use depends only on the vector width and grows quadratically with it.
        """
        mean = ExactMean.of(vectors)
        cov_matrix = covariance(vectors, mean)
        variances, axes = np.linalg.eigh(cov_matrix)
        tolerance = variances.max(initial=0) * mean.width * np.finfo(float).eps
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:max_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(
            mean,
            axes[:, top_indices] * signs,
            variances[top_indices],
            float(cov_matrix.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a bit-exact copy of the model saved at ``path``."""
        count, whole, remainder, axes, variances, total_variance = (
            spark.read.schema(_SAVED_TYPES).parquet(path).first()
        )
        mean = ExactMean(
            count, np.array(whole, np.int64), np.array(remainder, np.int64)
        )
        return cls(
            mean,
            np.reshape(axes, (len(whole), len(variances))),
            np.array(variances),
            total_variance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so that later vectors can be whitened into the same space."""
        arrays = self.centre.whole, self.centre.remainder, self.axes, self.variances
        row = (
            self.centre.count,
            *(values.ravel().tolist() for values in arrays),
            self.total_variance,
        )
        spark.createDataFrame([row], _SAVED_TYPES).write.parquet(path)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each ``vector``'s ``whitened`` coordinates and exact ``deviation`` (see ``ExactMean.deviations``).

        Existing columns with these names are replaced. Rows are processed independently, so duplicates and nulls in
        other columns pass through, and empty input gives empty output.
        """

        @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            whitened, deviations = [], []
            for block in _blocks([vectors], self.centre.width):
                whitened.extend(self._project(block))
                deviations.extend(self.centre.deviations(block))
            columns = pa.array(whitened, pa.list_(pa.float64())), pa.array(
                deviations, pa.int64()
            )
            return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

        return df.drop("whitened", "deviation").select(
            "*", F.inline(F.array(whiten_vectors("vector")))
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Whiten ``vectors`` and return the maximum absolute difference between their covariance and the identity."""
        num_components = len(self.variances)

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = np.zeros((num_components + 1, num_components + 1))
            for block in _blocks(
                (batch["vector"] for batch in batches), self.centre.width
            ):
                augmented = np.column_stack([self._project(block), np.ones(len(block))])
                products += augmented.T @ augmented
            yield pa.record_batch(
                dict(place=np.arange(products.size), value=products.ravel())
            )

        totals = (
            _sum_partition_results(
                vectors, compute_moments, "place bigint, value double"
            )
            .sort_by("place")["value"]
            .to_numpy()
        )
        if not totals.any():
            return 0.0
        means = totals.reshape(num_components + 1, num_components + 1) / totals[-1]
        cov_matrix = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
        return float(np.abs(cov_matrix - np.eye(num_components)).max(initial=0))

    def _project(self, block: np.ndarray) -> np.ndarray:
        return self.centre.centred(block) @ self.axes / np.sqrt(self.variances)


def covariance(vectors: DataFrame, mean: ExactMean) -> np.ndarray:
    """Compute the population covariance matrix (divisor n). Entries are exact until one final rounding to double."""
    row_idx, col_idx = np.triu_indices(mean.width)
    sums_of_squares = _aggregate_exact_sums(
        vectors,
        mean.width,
        len(row_idx),
        lambda block: _pairwise_sums_of_squares(mean.offsets(block)),
    )

    # Variances scaled by n squared. Tasks subtracted the integer part of the mean; correct for the remainder here.
    remainder = mean.remainder.astype(object)
    scaled_variances = np.empty((mean.width, mean.width), object)
    pair_remainders = remainder[row_idx] + np.where(
        row_idx == col_idx, 0, remainder[col_idx]
    )
    scaled_variances[row_idx, col_idx] = scaled_variances[col_idx, row_idx] = (
        mean.count * sums_of_squares - pair_remainders**2
    )

    diagonal = scaled_variances.diagonal()
    scaled_covariance = scaled_variances - diagonal[:, None] - diagonal[None, :]
    np.fill_diagonal(scaled_covariance, 2 * diagonal)
    return (scaled_covariance / (2 * mean.count**2)).astype(float)


def _column_sums(block: np.ndarray) -> np.ndarray:
    return _cast_to_safe_dtype(block, len(block) * _max_abs(block)).sum(axis=0)


def _pairwise_sums_of_squares(offsets: np.ndarray) -> np.ndarray:
    """Return, for each dimension i in order, ``sum(x_i**2)`` followed by ``sum((x_i + x_j)**2)`` for each j > i."""
    dimensions = _cast_to_safe_dtype(
        np.ascontiguousarray(offsets.T), len(offsets) * (2 * _max_abs(offsets)) ** 2
    )
    totals = []
    for i, dimension in enumerate(dimensions):
        pair_sums = dimensions[i:] + dimension
        pair_sums[0] = dimension
        totals.append(np.square(pair_sums, out=pair_sums).sum(axis=1))
    return np.concatenate(totals)


def _aggregate_exact_sums(
    vectors: DataFrame,
    width: int,
    num_sums: int,
    block_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the ``num_sums`` integers returned by ``block_fn`` element-wise over all blocks, as Python integers."""

    def sum_partition_as_digits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = _blocks((batch["vector"] for batch in batches), width)
        partial_sums = sum(
            (block_fn(block).astype(object) for block in blocks),
            np.zeros(num_sums, object),
        )
        for shift in range(0, _max_abs(partial_sums).bit_length(), _DIGIT_BITS):
            digits = (
                np.sign(partial_sums)
                * ((np.abs(partial_sums) >> shift) % 2**_DIGIT_BITS)
            ).astype(np.int64)
            yield pa.record_batch(
                dict(
                    place=np.arange(num_sums),
                    shift=np.full(num_sums, shift),
                    value=digits,
                )
            )

    totals = np.zeros(num_sums, object)
    if num_sums:
        digit_sums = _sum_partition_results(
            vectors, sum_partition_as_digits, "place bigint, shift bigint, value bigint"
        )
        indices, shifts, digits = (column.to_numpy() for column in digit_sums.columns)
        np.add.at(totals, indices, digits.astype(object) << shifts.astype(object))
    return totals


def _sum_partition_results(
    vectors: DataFrame, partition_fn: Callable, schema: str
) -> pa.Table:
    """Apply ``partition_fn`` to each partition and sum ``value``, grouped by all other output columns."""
    partial_df = vectors.select("vector").mapInArrow(partition_fn, schema)
    return (
        partial_df.groupBy(partial_df.columns[:-1])
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )


def _blocks(batches: Iterable[pa.Array], width: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size, zero-padding short vectors."""
    rows_per_block = _BLOCK_ENTRIES // (width + 1) + 1
    for vectors in (
        batch.slice(start, rows_per_block)
        for batch in batches
        for start in range(0, len(batch), rows_per_block)
    ):
        lengths = vectors.value_lengths().to_numpy()
        block = np.zeros((len(vectors), width), np.int64)
        if lengths.max() > width:
            raise ValueError(
                f"a vector has {lengths.max()} entries, but the fitted ones had at most {width}"
            )
        block[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        yield block


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _cast_to_safe_dtype(values: np.ndarray, bound: int) -> np.ndarray:
    """Cast to Python integers if results up to ``bound`` would overflow a long; otherwise return ``values`` as is."""
    return values if bound < _LONG_LIMIT else values.astype(object)
