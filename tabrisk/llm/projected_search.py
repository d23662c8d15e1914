"""Approximate maximum inner product search with a compact random projection index (SRS; Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. A Gaussian
(2-stable) projection then reduces them to a few dimensions, where the ratio of projected to true squared distance
follows a chi-square distribution. A query traverses a kd-tree of the projected points, nearest leaves first, and scores
candidates exactly on their original vectors. It terminates early once any point better than its k-th best would already
have been visited with the chosen confidence, so each true neighbour is found with at least that probability.

The top levels of the tree partition the table into *cells*, and each task builds a subtree over one shard of a cell.
Every query searches its own cell first, then only the cells that the early termination test cannot prune. The speedup
depends on the data: if the k-th neighbour is barely closer than any other row, most rows must be scored exactly.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabrisk.llm.corpus import arrow_schema
from tabrisk.llm.kd_tree import KdTree, box_distances
from tabrisk.operators.ordering import get_top_n_per_group
from tabrisk.runtime import broadcast_object, local_frame, materialize, get_parallelism

CELL_ROWS = 8192
SAMPLE_ROWS = 131_072

_LEAF_ROWS = 64
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, computed by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + i for i in range(int(value) + 60))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _to_padded_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix of ``width`` columns, zero-padding short lists and truncating long ones."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


@dataclass(frozen=True)
class _Projection:
    """Random projection of vectors with ``width`` components and norm at most ``radius`` to low-dimensional points."""

    width: int
    radius: float
    dimensions: int
    seed: int

    def points(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.width + 1, self.dimensions)
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if as_queries:
            return vectors / np.where(norms > 0, norms, 1) @ directions[1:]
        # All queries differ from the indexed rows along the extra axis, so scale it to exactly its expected length.
        extra_axis = (
            directions[0] * math.sqrt(self.dimensions) / np.linalg.norm(directions[0])
        )
        return (
            vectors / self.radius @ directions[1:]
            + np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0)) * extra_axis
        )

    def add_points(self, rows: DataFrame, as_queries: bool) -> DataFrame:
        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return _matrix_to_list_array(
                self.points(_to_padded_matrix(vectors, self.width), as_queries)
            )

        return rows.withColumn("point", project("vector"))

    def reach(
        self, norms: np.ndarray, scores: np.ndarray, quantile: float
    ) -> np.ndarray:
        """Return the pruning bound: the squared projected distance beyond which no row should exceed ``scores``."""
        cosines = scores / np.maximum(self.radius * norms, sys.float_info.min)
        return quantile * np.maximum(2 - 2 * cosines, 0) + 1e-9


class _PartitionIndex:
    """A kd-tree over one task's rows. Leaves are padded to equal size with NaN points, which never match."""

    def __init__(
        self, rows: pa.Table, projection: _Projection, count: int, quantile: float
    ):
        self.projection = projection
        self.count = count
        self.quantile = quantile
        self.ids = rows["id"].to_numpy()
        self.vectors = _to_padded_matrix(
            rows["vector"].combine_chunks(), projection.width
        )
        points = _to_padded_matrix(
            rows["point"].combine_chunks(), projection.dimensions
        )
        _, leaves = KdTree.build(points, len(points) / _LEAF_ROWS)
        self.leaves = np.full((len(leaves), max(map(len, leaves))), -1)
        for padded, leaf in zip(self.leaves, leaves, strict=True):
            padded[: len(leaf)] = leaf
        self.points = np.vstack([points, np.full(projection.dimensions, np.nan)])[
            self.leaves
        ]
        self.squares = (self.points**2).sum(axis=2)
        self.lows, self.highs = np.nanmin(self.points, axis=1), np.nanmax(
            self.points, axis=1
        )

    def search(self, queries: pa.RecordBatch) -> list[np.ndarray]:
        """Return each query's top matches with a score of at least its ``floor``, as result columns."""
        query_ids = queries["query_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        vectors = _to_padded_matrix(queries["vector"], self.projection.width)
        points = _to_padded_matrix(queries["point"], self.projection.dimensions)
        query_args = zip(
            query_ids,
            min_scores,
            vectors,
            points,
            box_distances(points, self.lows, self.highs),
            strict=True,
        )
        ids, scores = zip(*(self._walk(*args) for args in query_args), strict=True)
        return [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]

    def _walk(
        self,
        query_id: int,
        min_score: float,
        vector: np.ndarray,
        point: np.ndarray,
        distances: np.ndarray,
    ) -> tuple:
        """Scan leaves in growing batches, ordered by ``distances``, and score the points within the pruning bound."""
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        norm = np.linalg.norm(vector)
        pending = np.argsort(distances, kind="stable")
        batch_size = 1
        while len(pending) and distances[pending[0]] <= (
            bound := self.projection.reach(norm, min_score, self.quantile)
        ):
            leaves = pending[:batch_size][distances[pending[:batch_size]] <= bound]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            dot_products = self.points[leaves].reshape(-1, len(point)) @ point
            candidates = self.leaves[leaves].ravel()[
                self.squares[leaves].ravel() - 2 * dot_products <= bound - point @ point
            ]
            exact_scores = np.einsum(
                "pd,d->p", self.vectors.take(candidates, axis=0), vector
            )
            if len(hits := np.flatnonzero(exact_scores >= min_score)):
                hits = hits[self.ids[candidates[hits]] != query_id]
                ids = np.append(ids, self.ids[candidates[hits]])
                scores = np.append(scores, exact_scores[hits])
                top_k = np.lexsort((ids, -scores))[: self.count]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == self.count else min_score
        return ids, scores


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and a double-precision ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    vectors = df.selectExpr(
        "CAST(vec_id AS bigint) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    return vectors.withColumn("square", squared_norm).filter(
        "id IS NOT NULL AND square > 0 AND square < double('inf')"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return get_top_n_per_group(filter_valid_vectors(df), ["id"], ["vector"], 1).drop(
        "place"
    )


def _with_cell(rows: DataFrame, tree: Broadcast) -> DataFrame:
    @arrow_udf("int")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(
            tree.value.leaf_of(points.flatten().to_numpy().reshape(len(points), -1)),
            pa.int32(),
        )

    return rows.withColumn("cell", assign_cell("point"))


class ProjectedIndex:
    """An index over the valid rows of ``embeddings``, which must have ``vec_id`` and ``embedding`` columns.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded and other columns ignored.

    Cell boundaries are computed from at most ``sample_rows`` rows, which also bounds the number of cells and therefore
    the amount of data collected or broadcast. A skewed cell with more than ``cell_rows`` rows or queries, for example
    one with many duplicate vectors, is searched in multiple shards.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        dimensions: int = 12,
        cell_rows: int = CELL_ROWS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 42,
    ):
        self.spark = embeddings.sparkSession
        self.cell_rows = cell_rows
        stats = filter_valid_vectors(embeddings).selectExpr(
            "count(*)", "max(size(vector))", "max(square)"
        )
        self.size, width, max_squared_norm = stats.first()
        if not self.size:
            return
        self.projection = _Projection(
            width, math.sqrt(max_squared_norm), dimensions, seed
        )
        rows = materialize(
            self.projection.add_points(
                _deduplicate_by_id(embeddings).drop("square"), as_queries=False
            )
        )
        sample = (
            rows.select("id", "point")
            .orderBy(xxhash64("id"), "id")
            .limit(sample_rows)
            .toArrow()
        )
        tree, _ = KdTree.build(
            _to_padded_matrix(sample["point"].combine_chunks(), dimensions),
            self.size / cell_rows,
        )
        self.tree = broadcast_object(self.spark, tree)
        self.rows = _with_cell(rows, self.tree)
        bounds = (
            array(*(agg_fn(col("point")[axis]) for axis in range(dimensions)))
            for agg_fn in (F.min, F.max)
        )
        cells = self.rows.groupBy("cell").agg(
            ceil(F.count("*") / cell_rows).cast("int"), *bounds
        )
        self.cells = cells.toDF("cell", "pieces", "low", "high").toArrow()

    def _visit(self, probes: DataFrame, count: int, quantile: float) -> DataFrame:
        """Search each query's ``cell`` by cogrouping every query block with every row shard (``piece``) of the cell."""
        projection = self.projection
        schema = arrow_schema(_RESULT_SCHEMA)

        def search_shard(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(rows):
                return schema.empty_table()
            index = _PartitionIndex(rows.sort_by("id"), projection, count, quantile)
            batches = filter(len, queries.to_batches(_QUERY_BATCH_SIZE))
            results = [
                pa.record_batch(index.search(batch), schema=schema) for batch in batches
            ]
            return pa.Table.from_batches(results, schema)

        probes = materialize(probes)
        block_counts = dict(
            probes.groupBy("cell").agg(ceil(F.count("*") / self.cell_rows)).collect()
        )
        shard_counts = zip(
            self.cells["cell"].to_pylist(),
            self.cells["pieces"].to_pylist(),
            strict=True,
        )
        grid_shapes = [
            (cell, num_shards, block_counts[cell])
            for cell, num_shards in shard_counts
            if cell in block_counts
        ]

        def salt_and_group(df: DataFrame, key: str, salt_col: str, replica_col: str):
            grid = broadcast(
                local_frame(self.spark, grid_shapes, "cell int, pieces int, blocks int")
            )
            salted = df.join(grid, "cell").withColumn(
                salt_col, pmod(F.hash(key), col(f"{salt_col}s"))
            )
            replicated = salted.withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            group_cols = ["cell", "piece", "block"]
            return (
                replicated.drop("pieces", "blocks")
                .repartition(get_parallelism(self.spark), *group_cols)
                .groupBy(*group_cols)
            )

        rows = salt_and_group(self.rows, "id", "piece", "block")
        queries = salt_and_group(probes, "query_id", "block", "piece")
        return rows.cogroup(queries).applyInArrow(search_shard, _RESULT_SCHEMA)

    def _further_visits(self, queries: DataFrame, quantile: float) -> DataFrame:
        """Replicate each query to every other cell within the pruning bound for its minimum score (``floor``)."""
        projection = self.projection
        bounds = [
            _to_padded_matrix(self.cells[name].combine_chunks(), projection.dimensions)
            for name in ("low", "high")
        ]
        bounding_boxes = broadcast_object(
            self.spark, (self.cells["cell"].to_numpy(), *bounds)
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells, lows, highs = bounding_boxes.value
            batch_size = max(1, (1 << 16) // len(cells))
            for batch in (
                batch.slice(start, batch_size)
                for batch in batches
                for start in range(0, len(batch), batch_size)
            ):
                norms = np.linalg.norm(
                    _to_padded_matrix(batch["vector"], projection.width), axis=1
                )
                max_distances = projection.reach(
                    norms, batch["floor"].to_numpy(), quantile
                )
                in_range = (
                    box_distances(
                        _to_padded_matrix(batch["point"], projection.dimensions),
                        lows,
                        highs,
                    )
                    <= max_distances[:, None]
                )
                query_idx, cell_idx = np.nonzero(
                    in_range & (cells != batch["cell"].to_numpy()[:, None])
                )
                yield batch.take(query_idx).set_column(
                    batch.schema.names.index("cell"), "cell", pa.array(cells[cell_idx])
                )

        return queries.mapInArrow(route_queries, queries.schema)

    def search(
        self, queries: DataFrame, count: int, confidence: float = 0.97
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact inner product ``score`` for the top ``count`` matches.

        ``queries`` follows the same schema and validation rules as the indexed table. A query never matches the row
        with its own id, and ties are broken by the smaller id. If there are fewer than ``count`` other rows, all of
        them are returned; an empty index returns no matches.
        """
        if count < 1 or not 0 < confidence < 1:
            raise ValueError("count must be positive and confidence between 0 and 1")

        def get_top_k(matches: DataFrame) -> DataFrame:
            return get_top_n_per_group(
                matches, ["query_id"], [desc("score"), "vec_id"], count
            )

        matches = local_frame(self.spark, [], _RESULT_SCHEMA)
        if self.size:
            quantile = chi_square_quantile(confidence, self.projection.dimensions)
            valid_queries = _deduplicate_by_id(queries).select(
                col("id").alias("query_id"), "vector"
            )
            routed_queries = materialize(
                _with_cell(
                    self.projection.add_points(valid_queries, as_queries=True),
                    self.tree,
                )
            )
            local_matches = materialize(
                get_top_k(
                    self._visit(
                        routed_queries.withColumn("floor", lit(-math.inf)),
                        count,
                        quantile,
                    )
                )
            )
            min_scores = local_matches.filter(col("place") == count).select(
                "query_id", col("score").alias("floor")
            )
            bounded_queries = routed_queries.join(
                min_scores, "query_id", "left"
            ).fillna(-math.inf, "floor")
            matches = local_matches.drop("place").union(
                self._visit(
                    self._further_visits(bounded_queries, quantile), count, quantile
                )
            )
        return get_top_k(matches).select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )
