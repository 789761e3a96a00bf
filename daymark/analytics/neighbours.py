"""Approximate nearest neighbour search for the most correlated funds, avoiding an all-pairs comparison.

Each return series is centred and scaled to a unit vector (the ``shape`` column), so the dot product of two vectors
is their correlation. An inverted file (IVF) index assigns vectors to cells around k-means centroids. Each query
first searches its own cell and stops if its matches are within tolerance of perfect correlation. The remaining
queries probe every cell whose centroid distance, relative to the nearest centroid, is within a maximum ratio (the
``reach``), so well-clustered vectors probe few cells and outliers probe many. The ratio is tuned on a sample, whose
exact neighbours are found in one linear scan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.operators.skew import salted_join
from daymark.storage.scratch import materialize

_log = logging.getLogger(__name__)

_TRAINING_ITERATIONS = 2
_TUNING_SAMPLE_SIZE = 256
_PROBE_DISTANCE_RATIOS = [1.0, *(1 + 0.01 * 1.25**step for step in range(24)), math.inf]
_MATMUL_BATCH_SIZE = 512


def find_most_correlated(
    series: DataFrame,
    k: int = 5,
    tolerance: float = 0.03,
    target_recall: float = 0.97,
    group_size: int = 4096,
) -> DataFrame:
    """Return the ``k`` most correlated other codes for each ``code`` with a non-constant ``series``.

    Reported correlations are exact. The search is widened until, on the tuning sample, a ``target_recall`` fraction
    of matches is within ``tolerance`` of the exact result at the same rank. Regardless of cell skew, a task compares
    only about ``group_size`` queries with ``group_size`` indexed vectors at a time.
    """
    vectors = materialize(_normalize_series(series), "shapes")
    # Fetch one extra match because a code can match itself. Duplicate vectors beyond that could never be selected.
    num_matches = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("shape_id").orderBy("code"))
    candidates = materialize(
        vectors.withColumn("copy_no", duplicate_rank).filter(
            F.col("copy_no") <= num_matches
        ),
        "members",
    )
    queries = candidates.filter(F.col("copy_no") == 1)
    index = _IvfIndex.learn(candidates, queries, group_size)

    results = materialize(index.search(queries, 1.0, num_matches), "matches")
    resolved = results.filter(F.array_min("matches.correlation") >= 1 - tolerance)
    remaining_queries = materialize(
        queries.join(resolved, "shape_id", "left_anti"), "searchers"
    )
    sample = _sample_vectors(remaining_queries, _TUNING_SAMPLE_SIZE, seed=2)
    if (
        len(sample)
        and (
            max_ratio := index.needed_reach(
                sample, num_matches, tolerance, target_recall
            )
        )
        > 1
    ):
        results = resolved.unionByName(
            index.search(remaining_queries, max_ratio, num_matches)
        )

    neighbours = F.slice(
        F.filter("matches", lambda match: match.other_code != F.col("code")), 1, k
    )
    ranked = salted_join(
        vectors.select("code", "shape_id"), results, ["shape_id"], "inner"
    ).select("code", F.posexplode(neighbours).alias("index", "match"))
    return ranked.select(
        "code",
        (F.col("index") + 1).alias("place"),
        "match.other_code",
        "match.correlation",
    )


def _normalize_series(series: DataFrame) -> DataFrame:
    def sum_array(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def repeat_per_element(value: Column) -> Column:
        # Pass the scalar to zip_with as an array, because Spark would re-evaluate it per element inside a lambda.
        return F.array_repeat(value, F.size("series"))

    mean = sum_array("series") / F.size("series")
    norm = F.sqrt(sum_array(F.transform("centred", lambda x: x * x)))
    vectors = (
        series.filter(F.array_min("series") < F.array_max("series"))
        .withColumn(
            "centred",
            F.zip_with("series", repeat_per_element(mean), lambda x, y: x - y),
        )
        .select(
            "code",
            F.zip_with("centred", repeat_per_element(norm), lambda x, y: x / y).alias(
                "shape"
            ),
        )
    )
    # Quantize so that vectors differing only by floating-point error are treated as duplicates.
    quantized = F.transform("shape", lambda x: F.rint(x * 1e9).cast("bigint"))
    return vectors.withColumn("shape_id", F.md5(quantized.cast("string")))


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> np.ndarray:
    sample = vectors.orderBy(F.xxhash64("code", F.lit(seed)), "code").limit(size)
    return np.array([row.shape for row in sample.select("shape").collect()])


@dataclass(frozen=True)
class _IvfIndex:
    """Inverted file index with sqrt(n) cells for n distinct vectors.

    ``filed`` holds the indexed vectors with their ``cell``, ``centres`` the centroids and ``sizes`` the cell sizes.
    """

    filed: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    group_size: int

    @classmethod
    def learn(
        cls, vectors: DataFrame, distinct_vectors: DataFrame, group_size: int
    ) -> _IvfIndex:
        centroids = _sample_vectors(
            distinct_vectors, math.isqrt(distinct_vectors.count()), seed=1
        )
        for _ in range(_TRAINING_ITERATIONS if len(centroids) else 0):
            sums = (F.sum(F.get("shape", dim)) for dim in range(centroids.shape[1]))
            for cell, *vector_sum in (
                distinct_vectors.groupBy(_nearest_cell(centroids)).agg(*sums).collect()
            ):
                centroids[cell] = np.divide(vector_sum, np.linalg.norm(vector_sum) or 1)
        indexed = materialize(
            vectors.select("code", "shape", _nearest_cell(centroids).alias("cell")),
            "cells",
        )
        return cls(
            indexed, centroids, _counts_by_cell(indexed, len(centroids)), group_size
        )

    def search(self, queries: DataFrame, max_ratio: float, k: int) -> DataFrame:
        """Return each query's top ``k`` ``matches`` from the cells within a distance ratio of ``max_ratio``."""

        def search_tile(query_tile: pa.Table, index_tile: pa.Table) -> pa.Table:
            indices, correlations = _top_k_by_dot_product(
                _to_matrix(query_tile["shape"]), _to_matrix(index_tile["shape"]), k
            )
            return pa.table(
                {
                    "shape_id": query_tile["shape_id"].take(
                        np.repeat(np.arange(len(indices)), indices.shape[1])
                    ),
                    "correlation": np.clip(correlations.ravel(), -1, 1),
                    "other_code": index_tile["code"].take(indices.ravel()),
                }
            )

        query_tiles, index_tiles = (
            df.groupBy("cell", "row", "column")
            for df in self.tiles(queries, max_ratio, k)
        )
        schema = "shape_id string, correlation double, other_code string"
        candidates = query_tiles.cogroup(index_tiles).applyInArrow(search_tile, schema)
        rank = F.row_number().over(
            Window.partitionBy("shape_id").orderBy(F.desc("correlation"), "other_code")
        )
        top_k = candidates.withColumn("place", rank).filter(F.col("place") <= k)
        matches = F.sort_array(
            F.collect_list(F.struct("place", "other_code", "correlation"))
        )
        return top_k.groupBy("shape_id").agg(matches.alias("matches"))

    def tiles(
        self, queries: DataFrame, max_ratio: float, k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split each ``cell`` into a grid, hash partitioning queries into rows and indexed vectors into columns."""
        probe_cells = _cells_to_probe(self.centres, self.sizes, max_ratio, k)
        queries_with_cells = materialize(
            queries.select("shape_id", "shape", probe_cells.alias("cell")), "probes"
        )
        probes = queries_with_cells.withColumn("cell", F.explode("cell"))
        probe_counts = _counts_by_cell(probes, len(self.centres))
        _log.info(
            "comparing %d pairs of %d shapes at a reach of %.2f",
            probe_counts @ self.sizes,
            self.sizes.sum(),
            max_ratio,
        )
        num_rows, num_columns = (
            -(-counts // self.group_size) for counts in (probe_counts, self.sizes)
        )
        grid = pa.table(
            {
                "cell": np.arange(len(probe_counts)),
                "rows": num_rows,
                "columns": num_columns,
            }
        ).filter(probe_counts > 0)

        def assign_tiles(
            vectors: DataFrame, key: str, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            with_grid = vectors.join(
                F.broadcast(vectors.sparkSession.createDataFrame(grid)), "cell"
            )
            bucketed = with_grid.withColumn(
                hash_axis, F.pmod(F.hash(key), F.col(f"{hash_axis}s"))
            )
            return bucketed.withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )

        return assign_tiles(probes, "shape_id", "row", "column"), assign_tiles(
            self.filed, "code", "column", "row"
        )

    def needed_reach(
        self, sample: np.ndarray, k: int, tolerance: float, target_recall: float
    ) -> float:
        """Return the smallest distance ratio at which ``sample`` meets ``target_recall`` against exhaustive search."""
        centroids = self.centres

        def search_at_each_ratio(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ratios = _distance_ratios(sample, centroids)
            for batch in batches:
                correlations = sample @ _to_matrix(batch["shape"]).T
                batch_ratios = ratios[:, batch["cell"].to_numpy()]
                for max_ratio in _PROBE_DISTANCE_RATIOS:
                    top_k = -np.sort(
                        -np.where(batch_ratios <= max_ratio, correlations, -np.inf),
                        axis=1,
                    )[:, :k]
                    sample_ids = np.repeat(np.arange(len(sample)), top_k.shape[1])
                    yield pa.record_batch(
                        {
                            "reach": np.full(top_k.size, max_ratio),
                            "trial_no": sample_ids,
                            "correlation": top_k.ravel(),
                        }
                    )

        correlation = F.col("correlation")
        candidates = self.filed.mapInArrow(
            search_at_each_ratio, "reach double, trial_no bigint, correlation double"
        )
        rank = F.row_number().over(
            Window.partitionBy("reach", "trial_no").orderBy(correlation.desc())
        )
        ranked = (
            candidates.withColumn("place", rank)
            .filter(F.col("place") <= k)
            .filter(F.col("place") > 1)
        )
        is_close = (
            correlation
            >= F.max(correlation).over(Window.partitionBy("trial_no", "place"))
            - tolerance
        )
        recalls = (
            ranked.withColumn("hit", is_close.cast("int"))
            .groupBy("reach")
            .agg(F.avg("hit").alias("share"))
        )
        return (
            recalls.filter(F.col("share") >= target_recall)
            .agg(F.min("reach"))
            .first()[0]
            or math.inf
        )


def _counts_by_cell(df: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)], np.int64)


def _nearest_cell(centroids: np.ndarray) -> Column:
    @F.arrow_udf("bigint")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _top_k_by_dot_product(_to_matrix(vectors), centroids, 1)[0][:, 0]
        )

    return find_nearest_centroid("shape")


def _cells_to_probe(
    centroids: np.ndarray, cell_sizes: np.ndarray, max_ratio: float, k: int
) -> Column:
    """Select the non-empty cells within ``max_ratio``, adding the next nearest until they hold ``k`` vectors."""

    @F.arrow_udf("array<bigint>")
    def select_cells(vectors: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(vectors), _MATMUL_BATCH_SIZE):
            ratios = _distance_ratios(
                _to_matrix(vectors.slice(start, _MATMUL_BATCH_SIZE)), centroids
            )
            sorted_cells = np.argsort(ratios, axis=1)
            sorted_sizes = cell_sizes[sorted_cells]
            is_needed = (np.sort(ratios, axis=1) <= max_ratio) | (
                sorted_sizes.cumsum(axis=1) - sorted_sizes < k
            )
            is_probed = is_needed & (sorted_sizes > 0)
            offsets = np.append(0, is_probed.sum(axis=1).cumsum())
            chunks.append(pa.ListArray.from_arrays(offsets, sorted_cells[is_probed]))
        return pa.concat_arrays(chunks)

    return select_cells("shape")


def _distance_ratios(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each vector's distance to each centroid, divided by its distance to the nearest centroid."""
    distances = np.sqrt(np.maximum(1 - vectors @ centroids.T, np.finfo(float).eps))
    return distances / distances.min(axis=1, keepdims=True)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(list(vectors.to_numpy(zero_copy_only=False)))


def _top_k_by_dot_product(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each query's top ``k`` candidates by dot product."""
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.int64)
    products = np.empty((len(queries), k))
    for start in range(0, len(queries) if k else 0, _MATMUL_BATCH_SIZE):
        batch = slice(start, start + _MATMUL_BATCH_SIZE)
        scores = queries[batch] @ candidates.T
        indices[batch] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        products[batch] = np.take_along_axis(scores, indices[batch], axis=1)
    return indices, products
