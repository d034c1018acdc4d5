"""Exact top-k search by inner product, as a Voronoi kNN join.

Vectors are lifted onto a unit sphere with one more dimension, where a higher inner product is a
shorter distance and the triangle inequality holds. There, queries and data fall into the cells of
their nearest pivots. A few numbers per cell bound how far from its pivot any answer to the cell's
queries can lie, and only data within that reach are copied to them.

Neighbouring cells form groups of a bounded number of queries; a crowded cell spans several. A
group's data are cut into as many shards as they fill, each solved in memory, and the shards' best
hits are merged. Bounds only ever save work. On vectors without clusters they save none, and every
group sees all data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    hypot,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ebbline.llm.arrays import lengths_to_offsets
from ebbline.llm.corpus import get_shuffle_partitions
from ebbline.operators.joins import join_lookup
from ebbline.session import materialize

# Covers the rounding of distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
_QUERIES_PER_TILE = 128
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class PartitionConfig:
    """How the join is cut up; none of this changes the result.

    Attributes:
        max_pivots: The bound on the sample of vectors that serve as pivots.
        group_queries: The queries in a group. Data are copied once per group that needs them.
        shard_rows: The data rows that a task holds at once.
    """

    max_pivots: int = 1024
    group_queries: int = 8192
    shard_rows: int = 16384


def quantize(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all of them are finite."""
    steps = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(_is_finite(vector), steps)


def top_k_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Each query's ``k`` highest inner products with data of another id, or all if there are fewer.

    Ties go to the smaller ``vec_id``. A row takes no part if its id, its vector or a component is
    null, or a component is not finite. Shorter vectors are filled up with zeros. Every data row
    is a candidate, repeated or not; distinct queries with the same id share one ranking. Other
    columns are ignored, and an empty side gives no rows.

    Args:
        queries, data: ``vec_id`` and ``vector``.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. If both sides hold integers, the
        score is an exact long, held at the ends of that type's range; otherwise it is a double.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kinds = (side.schema["vector"].dataType.elementType for side in (queries, data))
    number = (
        "long" if all(isinstance(kind, IntegralType) for kind in kinds) else "double"
    )
    schema = f"query_id long, vec_id long, score {number}"

    queries = _filter_valid_vectors(queries, number).distinct()
    # Identical rows are folded; no ranking has room for more than k of them.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    data = _filter_valid_vectors(data, number).groupBy("vec_id", "vector").count()
    data = data.select("vec_id", "vector", copies).select("vec_id", "vector")
    queries, data = materialize(queries), materialize(data)
    if queries.isEmpty() or data.isEmpty():
        hits = data.sparkSession.createDataFrame([], schema)
    else:
        hits = VoronoiJoin(queries, data, k, layout).local_hits(schema)

    best_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(best_first).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


class VoronoiJoin:
    """The cells, bounds and groups for some queries and data, both clean and not empty."""

    def __init__(
        self, queries: DataFrame, data: DataFrame, k: int, layout: PartitionConfig
    ) -> None:
        context = data.sparkSession.sparkContext
        norm = aggregate("vector", lit(0.0), lambda total, x: hypot(total, x))
        width = F.max(F.size("vector"))
        n_rows, data_width, radius = data.agg(F.count("*"), width, F.max(norm)).first()
        sphere = _SphereProjection(
            max(data_width, queries.agg(width).first()[0]), radius or 1.0
        )

        n_pivots = min(layout.max_pivots, math.isqrt(n_rows))
        sample = data.orderBy(xxhash64("vec_id", "vector")).limit(n_pivots).toArrow()
        pivots = _order_pivots_by_proximity(
            np.unique(sphere.lift_data(sample["vector"]), axis=0)
        )
        shared_pivots = context.broadcast(pivots)
        self._queries = materialize(
            _assign_cells(queries, sphere.lift_queries, shared_pivots)
        )
        cells = _assign_cells(data, sphere.lift_data, shared_pivots)

        self._bounds = _bounds(self._queries, cells, pivots, k, layout)
        # A broadcast holds plain values only, since executors may lack the library's classes.
        self._shared_bounds = context.broadcast(vars(self._bounds))
        self._data = data
        self._sphere = sphere
        self._k = k
        self._shards = materialize(self._shard_counts(layout.shard_rows))

    def grouped_queries(self) -> DataFrame:
        """The queries with their ``cell`` and ``group``."""
        bounds, cell = self._bounds, col("cell")
        first = lit(bounds.slots[:-1])[cell]
        size = lit(np.diff(bounds.slots))[cell]
        slot = first + pmod(xxhash64("vec_id", "vector"), size)
        return self._queries.withColumn("group", floor(slot / bounds.group_queries))

    def query_copies(self) -> DataFrame:
        """Each query once for every ``shard`` of its group, which has so many ``shards``."""
        queries = join_lookup(self.grouped_queries(), self._shards, ["group"])
        return queries.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))

    def replicas(self) -> DataFrame:
        """Each data row once for every ``group`` that may need it."""
        shared, sphere = self._shared_bounds, self._sphere

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bounds = _CellBounds(**shared.value)
            for batch in batches:
                for group, needed in enumerate(
                    bounds.needs(sphere.lift_data(batch["vector"]))
                ):
                    rows = batch.filter(needed)
                    yield rows.append_column("group", pa.repeat(group, len(rows)))

        return self._data.mapInArrow(
            replicate, f"{self._data.schema.toDDL()}, group long"
        )

    def local_hits(self, schema: str) -> DataFrame:
        """Each query's best hits in each shard of its group's data."""
        shared = self._shared_bounds
        sphere = self._sphere
        k = self._k
        n_blocks = self._shards.agg(F.sum("shards")).first()[0]
        tasks = min(n_blocks, get_shuffle_partitions(self._data.sparkSession))

        def by_block(rows: DataFrame):
            block = col("group") * col("shards") + col("shard")
            rows = rows.withColumn("task", (block % tasks).cast("int")).drop("shards")
            return rows.repartitionById(tasks, "task").groupBy("task", "group", "shard")

        def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
            return _compute_top_k(queries, data, sphere, _CellBounds(**shared.value), k)

        data = join_lookup(self.replicas(), self._shards, ["group"])
        data = data.withColumn("shard", pmod(xxhash64("vec_id", "vector"), "shards"))
        return (
            by_block(self.query_copies())
            .cogroup(by_block(data))
            .applyInArrow(solve, schema)
        )

    def _shard_counts(self, shard_rows: int) -> DataFrame:
        """Each ``group`` with the number of ``shards`` that the data within its reach fill."""
        shared, sphere = self._shared_bounds, self._sphere

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bounds = _CellBounds(**shared.value)
            sizes = np.zeros(bounds.n_groups, np.int64)
            for batch in batches:
                points = sphere.lift_data(batch["vector"])
                sizes += [needed.sum() for needed in bounds.needs(points)]
            yield pa.record_batch(
                {"group": np.flatnonzero(sizes), "size": sizes[sizes > 0]}
            )

        sizes = self._data.mapInArrow(count, "group long, size long")
        return sizes.groupBy("group").agg(
            ceil(F.sum("size") / shard_rows).alias("shards")
        )


@dataclass(frozen=True)
class _SphereProjection:
    """The lift for vectors of up to ``width`` components and data no longer than ``radius``."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = pa.chunked_array(vectors).combine_chunks()
        values = vectors.flatten().to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), self.width), values.dtype)
        rows[np.arange(self.width) < lengths[:, None]] = values
        return rows

    def lift_data(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        rows = self.matrix(vectors) / self.radius
        return np.column_stack(
            (rows, np.sqrt(np.maximum(0, 1 - (rows * rows).sum(axis=1))))
        )

    def lift_queries(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """A zero query stays at the centre, as far from all data as its scores are equal."""
        rows = self.matrix(vectors).astype(float)
        norms = np.hypot.reduce(rows, axis=1, keepdims=True, initial=0)
        return np.column_stack(
            (rows / np.where(norms > 0, norms, 1), np.zeros(len(rows)))
        )


@dataclass(frozen=True)
class _CellBounds:
    """What the summaries say about each cell.

    Attributes:
        reach: No answer to the cell's queries is further from its pivot; negative without queries.
        slots: The bounds of the cell's queries when all cells are laid end to end. Each
            ``group_queries`` slots make a group.
    """

    pivots: np.ndarray
    reach: np.ndarray
    slots: np.ndarray
    group_queries: int

    @property
    def n_groups(self) -> int:
        return math.ceil(self.slots[-1] / self.group_queries)

    def cells_of(self, group: int) -> slice:
        first = np.searchsorted(self.slots, group * self.group_queries, "right") - 1
        return slice(
            first, np.searchsorted(self.slots, (group + 1) * self.group_queries)
        )

    def within_reach(self, points: np.ndarray, cells: slice | np.ndarray) -> np.ndarray:
        return _pivot_distances(points, self.pivots[cells]) <= self.reach[cells]

    def needs(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For one group after the other, which of the points may answer a query of it."""
        near = self.within_reach(points, slice(None))
        return (
            near[:, self.cells_of(group)].any(axis=1) for group in range(self.n_groups)
        )


def _bounds(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    layout: PartitionConfig,
) -> _CellBounds:
    """Bound each query cell from its radius and each data cell's k + 1 innermost distances.

    Some k + 1 ids, so k besides a query's own, lie within ``near`` of the cell's pivot. A query
    then has its answers within ``radius + near``, and these within ``2 * radius + near`` of the
    pivot.
    """
    innermost = (
        data.groupBy("vec_id")
        .agg(F.min(struct("cell", "distance")).alias("one"))
        .select("one.*")
        .withColumn(
            "place", row_number().over(Window.partitionBy("cell").orderBy("distance"))
        )
        .filter(col("place") <= k + 1)
        .toArrow()
    )
    homes = innermost["cell"].to_numpy()
    depths = innermost["distance"].to_numpy()
    between = _pivot_distances(pivots, pivots)
    reach = np.full(len(pivots), -1.0)
    sizes = np.zeros(len(pivots), np.int64)
    query_cells = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, size, radius in query_cells.collect():
        near = (
            np.partition(between[cell, homes] + depths, k)[k]
            if len(homes) > k
            else np.inf
        )
        reach[cell], sizes[cell] = 2 * radius + near + _DISTANCE_TOLERANCE, size
    return _CellBounds(pivots, reach, lengths_to_offsets(sizes), layout.group_queries)


def _compute_top_k(
    queries: pa.Table,
    data: pa.Table,
    sphere: _SphereProjection,
    bounds: _CellBounds,
    k: int,
) -> pa.Table:
    queries = queries.sort_by("cell")
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    cells = queries["cell"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    points = sphere.lift_data(data["vector"])
    left = sphere.matrix(queries["vector"])
    right = sphere.matrix(data["vector"])

    found = [(query_ids[:0], data_ids[:0], np.empty(0, left.dtype))]
    for first in range(0, len(queries), _QUERIES_PER_TILE):
        tile = slice(first, first + _QUERIES_PER_TILE)
        near = bounds.within_reach(points, np.unique(cells[tile])).any(axis=1)
        near_ids = data_ids[near]
        for query_id, scores in zip(
            query_ids[tile], _inner_products(left[tile], right[near])
        ):
            others = near_ids != query_id
            ids, scores = near_ids[others], scores[others]
            best = _top_k_indices(scores, k)
            found.append((np.full(len(best), query_id), ids[best], scores[best]))
    return pa.table(
        list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if len(scores) <= k:
        return np.arange(len(scores))
    lowest = np.partition(scores, -k)[-k]
    return np.concatenate(
        (np.flatnonzero(scores > lowest), np.flatnonzero(scores == lowest))
    )[:k]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integers are multiplied as doubles where that is exact, else without a limit on digits."""
    if left.dtype.kind == "f":
        return left @ right.T
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).sum(axis=1).max() * np.abs(b).max(initial=0) < 2**52:
        return (a @ b.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _assign_cells(rows: DataFrame, lift, pivots: Broadcast) -> DataFrame:
    """Add the ``cell`` of each row's nearest pivot and the ``distance`` to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pivot_distances(lift(batch["vector"]), pivots.value)
            batch = batch.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    return rows.mapInArrow(assign, f"{rows.schema.toDDL()}, cell int, distance double")


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = points @ (-2 * pivots.T)
    squares += (points * points).sum(axis=1, keepdims=True)
    squares += (pivots * pivots).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0, out=squares), out=squares)


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Follow each pivot by the nearest one left, so that a run of cells needs similar data."""
    distances = _pivot_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _filter_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    clean = rows.filter(isnotnull("vec_id") & _is_finite("vector"))
    return clean.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{number}>")
    )


def _is_finite(vector: str) -> Column:
    # NaN sorts above infinity.
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
