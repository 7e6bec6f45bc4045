"""Near-duplicate texts: a similarity join on sets of five-word runs.

Chosen-path join: a set's runs are sampled by min-hashing.  All sets start in
one bucket, which is split by one or two sampled runs; parts that are still
large are split again by other runs, small parts are compared by brute force.
Similar sets share most samples and so mostly stay together; independent
repetitions find the pairs that one of them separates, up to the target recall.
Links are decided on the whole sets, so no pair below the threshold is linked.

Equal sets travel as one node with a weight.  Buckets that share nodes are
merged before the comparison, because the repetitions find mostly the same
groups; a large group is compared in blocks of bounded size.  Pairs never leave
a task: it returns how much each node is linked and to whose group it belongs.
"""

from __future__ import annotations

from math import ceil, floor, log, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.common import groups, slices, stored
from depotflow.llm.components import components, local_labels
from depotflow.llm.shingles import STEP, mixed, shingle_sets

SAMPLES = 64       # min-hash values of a set
LEAF = 256         # buckets up to this size are compared at once
BLOCK = 1024       # nodes of a large group that meet in one task, twice
_FACTORS = np.random.default_rng(5).integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(6).integers(0, 1 << 32, SAMPLES, np.uint32)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    short, out = (hashes >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(out, (short[i:i + 4096, None] * _FACTORS + _SHIFTS).min(0), out=out)
    return out


def split(paths: np.ndarray, samples: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Send each row of a bucket (``paths``) on by 1 / ``threshold`` of its samples on average.

    The bucket alone decides which samples count.  Result: the rows and their new buckets.
    """
    whole, rest = divmod(1 / threshold, 1)
    draws = mixed(paths + STEP)
    at = (draws & np.uint64(0xFFFF)) % np.uint64(SAMPLES)
    stride = ((draws >> np.uint64(16)) & np.uint64(0xFFFF)) % np.uint64(SAMPLES // 2) * np.uint64(2) + np.uint64(1)
    more = (draws >> np.uint64(32)).astype(float) < rest * 2.0 ** 32
    rows, children = [], []
    for k in range(int(whole) + 1):
        use = np.arange(len(paths)) if k < whole else np.flatnonzero(more)
        column = (at[use] + np.uint64(k) * stride[use]) % np.uint64(SAMPLES)
        value = samples[use, column.astype(np.int64)].astype(np.uint64)
        rows.append(use)
        children.append(mixed(paths[use] * STEP + mixed(value + (column << np.uint64(32)))))
    return np.concatenate(rows), np.concatenate(children)


def repetitions(threshold: float, recall: float, depth: int) -> int:
    """How many runs find a pair right at the threshold with probability ``recall``."""
    whole, rest = floor(1 / threshold), 1 / threshold % 1
    together = 1.0
    for _ in range(depth):
        apart = 1 - threshold * together
        together = (1 - rest) * (1 - apart ** whole) + rest * (1 - apart ** (whole + 1))
    return ceil(log(1 - recall) / log(1 - together))


def row_key(id_col: str, text_col: str) -> Column:
    """A hash of a row's id and text."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, text_col)


def _sketches(docs: DataFrame, id_col: str, text_col: str, threshold: float, runs: int) -> DataFrame:
    """Per document: row number, id, key, node (a hash of its set), samples, buckets after two splits, set."""
    roots = mixed(np.arange(1, runs + 1, dtype=np.uint64))

    def sketch(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1))
            samples = np.array([min_hashes(s) for s in sets])
            rows, paths = np.repeat(np.arange(len(sets)), runs), np.tile(roots, len(sets))
            for _ in range(2):
                chosen, paths = split(paths, samples[rows], threshold)
                rows = rows[chosen]
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(len(sets) + 1))
            node = np.array([mixed(s + STEP).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(sets))), batch.column(0), batch.column(2), pa.array(node.view(np.int64)),
                 pa.array([s.tobytes() for s in samples], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(paths[order].view(np.int64))),
                 pa.array([(s >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary())],
                ["row", "id", "row_key", "node", "samples", "paths", "hashes"])
            row += len(sets)

    kind = docs.schema[id_col].dataType.simpleString()
    return stored(docs.select(id_col, text_col, row_key(id_col, text_col).alias("row_key")).mapInArrow(
        sketch, f"row long, id {kind}, row_key long, node long, samples binary, paths array<long>, hashes binary"), "shingle-sets")


def _buckets(nodes: DataFrame, threshold: float) -> DataFrame:
    """(``bucket``, ``node``) of all buckets with two nodes at least, split as far as it helps."""
    def resplit(batches):
        for batch in batches:
            samples = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, SAMPLES)
            rows, paths = split(batch.column(0).to_numpy().view(np.uint64), samples, threshold)
            taken = batch.select([0, 1, 3]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), taken.column(1), taken.column(2)],
                                             ["bucket", "node", "before"])

    todo, done = nodes.select(F.explode("paths").alias("bucket"), "node", F.lit(None).cast("long").alias("before")), None
    while True:
        sizes = todo.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        sized = stored(todo.join(sizes, "bucket"), "buckets")
        # A part with most of the bucket's nodes holds near copies; no split takes them apart.
        settled = (F.col("size") <= LEAF) | F.coalesce(F.col("size") > F.col("before") / 2, F.lit(False))
        small = sized.where(settled).select("bucket", "node", "size")
        done = small if done is None else done.union(small)
        large = sized.where(~settled)
        if large.isEmpty():
            return done
        todo = (large.join(nodes.select("node", "samples"), "node").select("bucket", "node", "samples", "size")
                .mapInArrow(resplit, "bucket long, node long, before long"))


def _merged(buckets: DataFrame) -> DataFrame:
    """Move each bucket as a whole into the largest bucket that one of its nodes belongs to."""
    for _ in range(2):
        rank = F.struct("size", "bucket")
        largest = buckets.groupBy("node").agg(F.max(rank).alias("top"))
        homes = buckets.join(largest, "node").groupBy("bucket").agg(F.max("top").alias("home"))
        buckets = stored(buckets.join(homes, "bucket").select(F.col("home.bucket").alias("bucket"), "node",
                                                              F.col("home.size").alias("size")).distinct(), "groups")
    return buckets.select("bucket", "node")


def _common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each of the sets ``left`` shares with each of the sets ``right`` (row numbers)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    rare = count[column] <= 12
    order = np.argsort(column[rare], kind="stable")
    by_column, owners = column[rare][order], owner[rare][order]
    for n in range(2, 13):                                     # few owners: count their pairs
        of_n = owners[count[by_column] == n].reshape(-1, n)
        if len(of_n):
            a, b = np.triu_indices(n, 1)
            pairs = (of_n[:, a].astype(np.int64) * len(sets) + of_n[:, b]).ravel()
            out += np.bincount(pairs, minlength=len(sets) ** 2).reshape(out.shape)
    out += out.T
    out = out[np.ix_(left, right)]
    owner, column = owner[~rare], np.unique(column[~rare], return_inverse=True)[1]
    for start in range(0, int(column.max()) + 1 if len(column) else 0, 2048):  # many owners: a matrix product
        part = (column >= start) & (column < start + 2048)
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[part], column[part] - start] = 1
        out += has[left] @ has[right].T
    return out


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets ``left`` reach the threshold with which sets ``right``."""
    size = np.array([len(s) for s in sets], float)
    common = _common_counts(sets, left, right)
    return common >= threshold * (size[left][:, None] + size[right] - common) - 1e-6


def _links(cells: DataFrame, threshold: float) -> DataFrame:
    """Per cell and node: the weight of its links and the smallest node of its group there."""
    def compare(batches):
        for table in groups(batches, "cell"):
            if table.num_rows < 2:
                continue
            sets = [np.frombuffer(x, "<u4") for x in table["hashes"].to_pylist()]
            node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
            side = table["side"].to_numpy()
            own = side[0] == 0                                 # a block with itself, else two blocks
            left, right = (np.arange(len(sets)),) * 2 if own else (np.flatnonzero(side < 0), np.flatnonzero(side > 0))
            if not len(left) or not len(right):
                continue
            found = linked(sets, left, right, threshold)
            if own:
                np.fill_diagonal(found, False)
            # A pair that meets in several groups counts in the first of them.
            group = table["bucket"][0].as_py()
            earlier = [[b for b in all_ if b < group] for all_ in table["buckets"].to_pylist()]
            names = {b: i for i, b in enumerate({b for e in earlier for b in e})}
            if names and found.any():
                member = np.zeros((len(sets), len(names)), np.float32)
                for row, e in zip(member, earlier):
                    row[[names[b] for b in e]] = 1
                counted = found & (member[left] @ member[right].T == 0)
            else:
                counted = found
            total = np.zeros(len(sets), np.int64)
            np.add.at(total, left, (counted * weight[right]).sum(1))
            if not own:
                np.add.at(total, right, (counted * weight[left][:, None]).sum(0))
            label = local_labels(node, left, right, found)
            some = np.zeros(len(sets), bool)
            some[left[found.any(1)]] = some[right[found.any(0)]] = True
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(total[some]), pa.array(label[some])],
                                             ["node", "links", "label"])

    return stored(cells.mapInArrow(compare, "node long, links long, label long"), "links")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_links``, ``kept`` and ``row_key``.

    Two documents are linked if their sets of five-word runs have a Jaccard
    similarity of ``threshold`` or more; texts without words are alike.
    ``class_id`` is the smallest id that can be reached by links, ``n_links``
    the number of other documents linked directly, and ``kept`` marks one
    document of each class, the one with the smallest id (of repeated ids, one
    row).  Null ids take part and come last.
    """
    depth = max(2, ceil(log2(docs.count() + 2) / 5))
    sketches = _sketches(docs, id_col, text_col, threshold, repetitions(threshold, recall, depth))
    weights = sketches.groupBy("node").agg(F.count("*").alias("weight"), F.min("row").alias("row"))
    nodes = stored(sketches.select("row", "samples", "paths").join(weights, "row"), "nodes")
    members = _merged(_buckets(nodes, threshold))

    # Groups above the block size are cut into parts; every two parts meet in a cell.
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    of_node = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    placed = (members.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("node", "bucket"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("cell", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
              .select("cell", "bucket", "node", F.signum(F.col("part") - F.col("other")).cast("int").alias("side")))
    sets = (of_node.join(nodes.select("node", "row", "weight"), "node")
            .join(sketches.select("row", "hashes"), "row").drop("row"))
    cells = (placed.join(stored(sets, "grouped-sets"), "node").repartition("cell").sortWithinPartitions("cell"))
    links = _links(cells, threshold)

    labels = components(links.where("label != node").select("node", "label").toDF("a", "b"))
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = stored(weights.select("node", "weight").join(degree, "node", "left").join(labels, "node", "left")
                   .select("node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("label", "node").alias("label")), "classes")
    own = sketches.select("row", "id", "row_key", "node").join(known, "node")
    first = own.groupBy("label").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return (own.join(stored(first, "first-of-class"), "label")
            .select(F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "n_links",
                    (F.col("row") == F.col("first.row")).alias("kept"), "row_key"))


def one_of_each_group(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    kept = near_duplicates(docs, threshold, id_col=id_col, text_col=text_col).where("kept").select(F.col("row_key").alias("key"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row_key(id_col, text_col).alias("key"))
    once = F.row_number().over(Window.partitionBy("key").orderBy("key"))   # a row may be there twice
    return rows.join(kept, "key").withColumn("copy", once).where("copy = 1").select("doc.*")
