"""k-means that looks again only at vectors which may have changed their cluster.

When a vector is compared with all centroids, the gap between its nearest and its
second nearest centroid tells how far centroids must move before it can change
sides.  Each cluster keeps its vectors ordered by the drift at which that gap is
used up: the gap plus the drift that the cluster had gathered by then.  After
every move of the centroids, the vectors whose mark has been passed are taken from
the front of that order and compared with all centroids again; the others are not
even read.

The order is kept as one sorted table per round.  A vector's newest entry is the
only one whose mark has not been passed, so entries are never deleted, and taking
from the front is a range filter that Parquet's statistics serve.  Only centroids,
their sums and their drift (all bounded by the number of clusters) reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.common import slices, stored
from depotflow.llm.integer_vectors import integer_vectors, matrix, squared_distances

_ENTRY = "id {id}, vector array<int>, cluster int, before int, passed_at double"
_SLACK = 1e-9   # keeps rounding from leaving out a vector on a border


def _first_centroids(rows: DataFrame, k: int, seed: int, width: int) -> np.ndarray:
    """The vectors whose hashed ids come first: a draw that stays the same from run to run."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in first], np.int64).reshape(-1, width)


def _compared(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray, passed: np.ndarray | None) -> DataFrame:
    """New entries of the vectors in ``rows``; given ``passed``, only of entries whose mark lies between it and ``drift``."""
    id_type = rows.schema["id"].dataType.simpleString()

    def compare(batches):
        for batch in slices(batches, 4000):
            before = None
            if passed is not None:
                cluster, mark = batch["cluster"].to_numpy(), batch["passed_at"].to_numpy()
                batch = batch.filter(pa.array((mark > passed[cluster]) & (mark <= drift[cluster])))
                before = batch["cluster"]
            if not batch.num_rows:
                continue
            far = squared_distances(matrix(batch["vector"], centroids.shape[1]), centroids)
            cluster = far.argmin(1)                         # the smaller number wins ties
            nearest = np.sqrt(far[np.arange(len(far)), cluster])
            far[np.arange(len(far)), cluster] = np.iinfo(np.int64).max
            second = np.sqrt(far.min(1)) if len(centroids) > 1 else np.full(len(far), np.inf)
            gap = second - nearest - _SLACK * (1 + nearest + np.where(np.isinf(second), 0, second))
            mark = np.maximum(drift[cluster] + gap, np.nextafter(drift[cluster], np.inf))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(cluster, pa.int32()),
                 pa.nulls(len(far), pa.int32()) if before is None else before, pa.array(mark)],
                ["id", "vector", "cluster", "before", "passed_at"])

    entries = rows.mapInArrow(compare, _ENTRY.format(id=id_type))
    return stored(entries.sortWithinPartitions("cluster", "passed_at"), "cluster-order")


def _moved(entries: DataFrame, k: int, width: int) -> np.ndarray:
    """What the new entries add to each cluster: its number of vectors, then the sum of each component."""
    def sums(cluster, x):
        order = np.argsort(cluster, kind="stable")
        starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
        out = np.zeros((k, width + 1), np.int64)
        if len(starts):
            out[cluster[order][starts]] = np.add.reduceat(x[order], starts)
        return out

    def total(batches):
        change = np.zeros((k, width + 1), np.int64)
        for batch in slices(batches, 4000):
            x = np.column_stack([np.ones(batch.num_rows, np.int64), matrix(batch["vector"], width)])
            before = batch["before"].fill_null(-1).to_numpy()
            change += sums(batch["cluster"].to_numpy(), x) - sums(before[before >= 0], x[before >= 0])
        cluster, place = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(change[cluster, place])],
                                         ["cluster", "place", "change"])

    changes = (entries.select("vector", "cluster", "before").mapInArrow(total, "cluster long, place long, change long")
               .groupBy("cluster", "place").agg(F.sum("change").alias("change")))
    out = np.zeros((k, width + 1), np.int64)
    for r in changes.collect():                             # at most k * (width + 1) rows
        out[r.cluster, r.place] = r.change
    return out


def _distances(entries: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of the entries that still hold."""
    id_type = entries.schema["id"].dataType.simpleString()

    def measure(batches):
        for batch in slices(batches, 4000):
            batch = batch.filter(pa.array(batch["passed_at"].to_numpy() > drift[batch["cluster"].to_numpy()]))
            own = matrix(batch["vector"], centroids.shape[1]) - centroids[batch["cluster"].to_numpy()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], pa.array((own * own).sum(1))],
                                             ["id", "cluster", "distance"])

    return entries.drop("before").mapInArrow(measure, f"id {id_type}, cluster int, distance long")


def clustered(vectors: DataFrame, k: int, width: int, rounds: int = 5, seed: int = 0,
              id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(``id``, ``cluster``, squared ``distance``) of every usable vector, and the centroids.

    Vectors and centroids are whole numbers (see ``integer_vectors``, which also says
    which vectors are left out), so the result equals plain k-means exactly: in each
    round every vector goes to its nearest centroid, the smaller number winning ties,
    and each centroid to the rounded-down mean of its vectors; one without vectors
    stays.  With fewer than ``k`` vectors there are as many clusters as vectors.
    Repeated ids are separate vectors.  An empty table gives an empty result.
    """
    rows = stored(integer_vectors(vectors, width, id_col=id_col, vector_col=vector_col), "integer-vectors")
    centroids = _first_centroids(rows, k, seed, width)
    k = len(centroids)
    if not k:
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    drift, totals = np.zeros(k), np.zeros((k, width + 1), np.int64)
    order = [_compared(rows, centroids, drift, None)]
    for _ in range(rounds):
        totals += _moved(order[-1], k, width)
        count = totals[:, :1]
        new = np.where(count > 0, totals[:, 1:] // np.maximum(count, 1), centroids)
        step = np.sqrt(((new - centroids) ** 2).sum(1))
        others = np.array([np.delete(step, i).max(initial=0) for i in range(k)])
        passed, drift, centroids = drift, drift + step + others, new
        waiting = reduce(DataFrame.unionByName, order)
        due = waiting.where((F.col("passed_at") > float(passed.min())) & (F.col("passed_at") <= float(drift.max())))
        order.append(_compared(due, centroids, drift, passed))
    found = reduce(DataFrame.unionByName, order).where(F.col("passed_at") > float(drift.min()))
    return stored(_distances(found, centroids, drift), "clusters"), centroids
