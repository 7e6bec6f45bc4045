"""Near-duplicate embeddings: cosine comparison within cells of spherical k-means.

The centres are fitted on a bounded sample.  Every vector has a home, the cell
of its nearest centre, and visits the cells whose border is near, so that close
pairs on two sides of a border meet.  In each cell its own vectors are compared
with all that are there, in double precision and in blocks of bounded size.  A
vector's links are all found in its home cell, so nothing is counted twice and
pairs never leave a task.

Equal vectors travel as one node with a weight.  Recall depends on how far from a
border a vector still visits the other side.  That margin is measured: the links of
some vectors are looked up among all, and it covers nearly all of those that cross a
border.  It is never less than ``reach`` standard deviations of a step between linked
vectors that differ evenly in all dimensions; a large ``reach`` finds every pair.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.common import groups, slices, stored
from depotflow.llm.components import components, local_labels

BLOCK = 2048             # vectors on each side of a comparison
PROBES = 1024            # vectors whose links are looked up to measure the margin
COVERED = 0.995          # of their links
SAMPLE = 20_000          # vectors that the centres are fitted on
MOST_CENTRES = 16_384    # with 1000 dimensions, 130 MB to every worker
REACH = 1.5


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Rows of ``width`` doubles; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        v = np.frombuffer(v, "<f8")[:width]
        row[:len(v)] = v
    return out


def _directions(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def spherical_centres(x: np.ndarray, k: int, closest: float, rounds: int = 8) -> np.ndarray:
    """At most ``k`` unit vectors, each the direction of the mean of the unit vectors nearest to it.

    Of centres with a cosine of ``closest`` or more one stays, so that no
    border runs through a dense group.
    """
    centres = x[np.random.default_rng(1).permutation(len(x))[:k]]
    for _ in range(rounds):
        total = np.zeros_like(centres)
        for i in range(0, len(x), 2000):
            np.add.at(total, (x[i:i + 2000] @ centres.T).argmax(1), x[i:i + 2000])
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    kept = np.zeros_like(centres)
    n = 0
    for centre in centres:
        if not n or (kept[:n] @ centre).max() < closest:
            kept[n] = centre
            n += 1
    return kept[:n]


def _packed(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Per row its id and the vector as bytes of doubles, null if it can't be compared."""
    def pack(batches):
        for batch in slices(batches, 2000):
            out = []
            for v in batch.column(1).to_pylist():
                x = np.array([np.nan if e is None else e for e in v or []], "<f8")
                out.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "vector"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return (vectors.select(id_col, vector_col).mapInArrow(pack, f"id {kind}, vector binary")
            .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))


def _apart(centres: np.ndarray) -> np.ndarray:
    """The distance between any two centres."""
    return np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + 1e-12


def _measured_margin(nodes: DataFrame, centres: np.ndarray, probes: np.ndarray, threshold: float) -> float:
    """How far from a border vectors must visit the other side to find nearly all links of ``probes``."""
    apart, probe_home = _apart(centres), (probes @ centres.T).argmax(1)

    def measure(batches):
        count = np.zeros(1001, np.int64)                    # by thousandths, rounded up
        for batch in slices(batches, 2000):
            x = _directions(_matrix(batch.column(0).to_pylist(), centres.shape[1]))
            row, probe = np.nonzero(x @ probes.T >= threshold)
            near = x @ centres.T
            home, other = near.argmax(1)[row], probe_home[probe]
            far = np.where(home == other, 0, (near[row, home] - near[row, other]) / apart[home, other])
            count += np.bincount(np.ceil(np.clip(far, 0, 1) * 1000).astype(int), minlength=1001)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at])], ["far", "links"])

    found = nodes.select("vector").mapInArrow(measure, "far long, links long").groupBy("far").agg(F.sum("links").alias("links"))
    steps = sorted(map(tuple, found.collect()))             # at most 1001 rows
    sought, so_far = COVERED * sum(n for _, n in steps), 0
    for far, n in steps:
        so_far += n
        if so_far >= sought:
            return far / 1000
    return 0.0


def _in_cells(nodes: DataFrame, centres: np.ndarray, margin: float) -> DataFrame:
    """(``cell``, ``home``, ``node``, ``weight``, ``vector``): each node at home and on visits."""
    apart = _apart(centres)

    def assign(batches):
        for batch in slices(batches, 2000):
            near = _directions(_matrix(batch.column(2).to_pylist(), centres.shape[1])) @ centres.T
            home = near.argmax(1)
            to_border = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
            to_border[np.arange(len(near)), home] = 0
            rows, cells = np.nonzero(to_border <= margin)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(cells == home[rows]), *taken.columns],
                                             ["cell", "home", "node", "weight", "vector"])

    return nodes.select("node", "weight", "vector").mapInArrow(
        assign, "cell int, home boolean, node long, weight long, vector binary")


def _links(placed: DataFrame, threshold: float) -> DataFrame:
    """Per node: the weight of its links, and the smallest node of its group in a comparison."""
    # Part i's own vectors (targets) meet all vectors of part j, for every i and j.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("other")
    parted = placed.join(sizes, "cell").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    same = F.col("part") == other
    as_target = parted.where(F.col("home")).select(
        F.xxhash64("cell", "part", "other").alias("block"), F.lit(True).alias("target"), same.alias("met"), "node", "weight", "vector")
    as_met = parted.where(~same | ~F.col("home")).select(
        F.xxhash64("cell", "other", "part").alias("block"), F.lit(False).alias("target"), F.lit(True).alias("met"), "node", "weight", "vector")

    def compare(batches):
        for table in groups(batches, "block"):
            raw = table["vector"].to_pylist()
            length = np.array([len(v) for v in raw])
            x = _directions(_matrix(raw, length.max() // 8))
            node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
            left = np.flatnonzero(table["target"].to_numpy(zero_copy_only=False))
            right = np.flatnonzero(table["met"].to_numpy(zero_copy_only=False))
            found = ((x[left] @ x[right].T >= threshold) & (length[left][:, None] == length[right])
                     & (left[:, None] != right))
            if found.any():
                total = np.zeros(len(node), np.int64)
                total[left] = (found * weight[right]).sum(1)
                label = local_labels(node, left, right, found)
                some = np.union1d(left[found.any(1)], right[found.any(0)])
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(total[some]), pa.array(label[some])],
                                                 ["node", "links", "label"])

    blocks = as_target.unionByName(as_met).repartition("block").sortWithinPartitions("block")
    return stored(blocks.mapInArrow(compare, "node long, links long, label long"), "links")


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, reach: float = REACH,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine is ``threshold`` or more.  Null and zero
    vectors, vectors with a null or non-finite component, and vectors of
    different length are linked with nothing.  ``component_id`` is the smallest
    id that can be reached by links; the row with that id is ``kept``.  Rows with the
    same id are separate vectors, and a row without an id is never ``kept``.
    """
    rows = stored(_packed(vectors, id_col, vector_col), "vectors")
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.count("*").alias("weight"), F.first("vector").alias("vector")), "distinct-vectors")
    count = nodes.count()
    sample = [r.vector for r in nodes.orderBy("node").select("vector").limit(SAMPLE).collect()]
    width = max(map(len, sample), default=8) // 8
    k = min(MOST_CENTRES, ceil(sqrt(count)) or 1)
    drawn = _directions(_matrix(sample, width))
    centres = spherical_centres(drawn, k, threshold) if sample else np.ones((1, width))
    margin = max(sqrt(1 - threshold ** 2) * min(1.0, reach / threshold / sqrt(width)),
                 _measured_margin(nodes, centres, drawn[:PROBES], threshold))
    links = _links(stored(_in_cells(nodes, centres, margin), "cells"), threshold)

    labels = components(links.where("label != node").select("node", "label").toDF("a", "b"))
    known = stored(nodes.select("node", "weight").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                   .join(labels, "node", "left")
                   .select("node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("label", "node").alias("label")), "classes")
    own = rows.where("node is not null").select("id", "node").join(known, "node")
    first = stored(own.groupBy("label").agg(F.min("id").alias("component_id")), "components")
    alone = rows.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (own.join(first, "label").select("id", "n_links", "component_id").unionByName(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))
