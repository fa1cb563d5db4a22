"""Centroid clustering over vectors approximated by small cells.

Every dimension is cut into 256 cells, so a vector's approximation takes eight bits a
dimension. For each centroid a lookup table holds the least and greatest squared distance
that a cell can add. Summed over the dimensions they bound the distance between vector
and centroid. Where one centroid's interval lies below all others the vector's cluster is
known; only where intervals overlap, its components are compared themselves.

A round looks at the centroids before and after the last move. Vectors that provably keep
their cluster add nothing; the others are moved between the clusters' exact sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed, unpacked
from chronodim.session import new_work_dir
from chronodim.sources.tables import write_table

_CELLS = 256
# Components below this keep every squared distance of up to 512 dimensions within a long.
_LARGEST = 2**26


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, vectors by centroids."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class CellGrid:
    """Cuts each dimension into cells: even ones around its mean, the outermost up to its ends."""

    def __init__(self, low: np.ndarray, high: np.ndarray, mean: np.ndarray, spread: np.ndarray):
        inner = np.linspace(mean - 2.5 * spread, mean + 2.5 * spread, _CELLS - 1)
        self.starts = np.vstack([low, np.clip(np.ceil(inner), low, high + 1).astype(np.int64)])
        self.ends = np.vstack([self.starts[1:] - 1, high])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each component's cell."""
        return np.column_stack([
            np.searchsorted(starts, values, side="right").astype(np.uint8)
            for starts, values in zip(self.starts[1:].T, vectors.T)
        ])

    def tables(self, centroids: np.ndarray) -> np.ndarray:
        """By dimension and cell: what a component in it adds at least, then at most, to the
        squared distance from each centroid.

        The component's own square is left out. It is the same for all centroids, and
        without it the intervals are much narrower.
        """
        ends = np.stack([self.starts, self.ends])[..., None]
        added = centroids.T**2 - 2 * ends * centroids.T
        return np.concatenate([added.min(axis=0), added.max(axis=0)], axis=2).transpose(1, 0, 2)


def _nearest(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The centroid certain to be nearest, or -1 where distance intervals overlap."""
    bounds = np.zeros((len(cells), tables.shape[2]), np.int64)
    for numbers, table in zip(cells.T, tables):
        bounds += table[numbers]
    least, most = np.split(bounds, 2, axis=1)
    nearest = most.argmin(axis=1)
    rows = np.arange(len(most))
    reach = most[rows, nearest]
    least[rows, nearest] = np.iinfo(np.int64).max
    return np.where(least.min(axis=1) > reach, nearest, -1)


def _cells(batch: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(batch.to_pylist()), np.uint8).reshape(len(batch), -1)


def _open_rows(grid: CellGrid, before: np.ndarray | None, after: np.ndarray) -> Column:
    """Whether a vector's cluster can differ between the two sets of centroids."""

    @F.arrow_udf("boolean")
    def is_open(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        old, new = grid.tables(before), grid.tables(after)
        for batch in batches:
            cells = _cells(batch)
            now = _nearest(cells, new)
            yield pa.array((now < 0) | (now != _nearest(cells, old)))

    return is_open("cells") if before is not None else F.lit(True)


def _moves(rows: DataFrame, before: np.ndarray | None, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What vectors that change their cluster add to each one's count and sums."""
    clusters, dimensions = after.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch["components"], dimensions)
            new = _distances(vectors, after).argmin(axis=1)
            old = _distances(vectors, before).argmin(axis=1) if before is not None else np.full(len(new), -1)
            counted = np.column_stack([np.ones(len(vectors), np.int64), vectors])
            for n in range(clusters):
                totals[n] += counted[(new == n) & (old != n)].sum(axis=0)
                totals[n] -= counted[(old == n) & (new != n)].sum(axis=0)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.flat[place])], ["place", "amount"])

    parts = rows.select("components").mapInArrow(add_up, "place long, amount long")
    sums = parts.groupBy("place").agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"))
    totals = np.zeros(clusters * (dimensions + 1), object)
    for place, amount in sums.collect():
        totals[place] = int(amount)
    totals = totals.reshape(clusters, -1)
    return totals[:, 0], totals[:, 1:]


def _grid(vectors: DataFrame, dimensions: int) -> CellGrid:
    """A grid fitted to all vectors."""
    parts = vectors.select(F.posexplode("components")).groupBy("pos").agg(
        F.min("col"), F.max("col"), F.avg("col"), F.coalesce(F.stddev_pop("col"), F.lit(0.0))
    )
    _, low, high, mean, spread = zip(*sorted(map(tuple, parts.collect())))
    return CellGrid(np.array(low), np.array(high), np.array(mean), np.array(spread))


def cluster_vectors(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: str = "3",
) -> DataFrame:
    """Rows with a usable vector, each with ``cluster``, ``distance`` and ``centroid``.

    Components are scaled and rounded down to whole numbers, and everything after that is
    exact: squared distances, ties (the smaller cluster number) and centroids (each
    component the rounded-down mean; a cluster without vectors keeps its centroid). The
    result is that of comparing every vector with every centroid in every round.

    The first centroids are the vectors whose ``seed:key`` has the smallest SHA-256; at a tie,
    as with a repeated key, the smaller vector comes first, and missing keys come last.

    Vectors that are null, have another number of components, or hold a component that is
    null, not finite or, scaled, 2^26 or more are left out. Repeated vectors count each time.
    With fewer vectors than ``clusters`` there are fewer clusters; without any, the result
    is empty. Input columns named like a result are replaced.
    """
    spark = df.sparkSession
    whole = F.transform(column(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = (F.size(column(vector)) == dimensions) & F.forall(
        column(vector),
        lambda x: F.coalesce(F.abs(x.cast("double")) < _LARGEST / scale, F.lit(False)) & ~F.isnan(x),
    )
    kept = packed(df.where(usable), id=column(key), components=whole)
    starts = (
        kept.select("components", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("hash"))
        .orderBy(F.asc_nulls_last("hash"), "components")
        .limit(clusters)
        .collect()
    )
    results = ("cluster", "distance", "centroid")
    if not starts:
        empty = kept.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("components").alias("centroid"))
        return unpacked(empty, df.columns, *results)

    grid = _grid(kept, dimensions)

    @F.arrow_udf("binary")
    def approximate(vectors: pa.Array) -> pa.Array:
        return pa.array([bytes(cells) for cells in grid.cells(_matrix(vectors, dimensions))], pa.binary())

    folder = new_work_dir(spark, "cell-clusters")
    write_table(kept.withColumn("cells", approximate("components")), folder)
    stored = spark.read.parquet(folder)

    before, after = None, np.array([r.components for r in starts], np.int64)
    counts, sums = 0, 0
    for _ in range(rounds):
        rows = stored.where(_open_rows(grid, before, after))
        more, added = _moves(rows, before, after)
        counts, sums = counts + more, sums + added
        moved = np.array([s // n if n else c for s, n, c in zip(sums, counts, after)], np.int64)
        before, after = after, moved
        if (before == after).all():
            break  # all later rounds would repeat this one

    @F.arrow_udf("cluster int, distance long")
    def assign(vectors: pa.Array) -> pa.Array:
        distances = _distances(_matrix(vectors, dimensions), after)
        nearest = distances.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(nearest.astype(np.int32)), pa.array(distances.min(axis=1))], ["cluster", "distance"]
        )

    centroids = F.lit([[int(x) for x in c] for c in after])
    assigned = stored.select("row", assign("components").alias("found")).select("row", "found.*")
    return unpacked(assigned.withColumn("centroid", F.get(centroids, F.col("cluster"))), df.columns, *results)
