"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its own kind.

An anchor's positives are the rows of its label with the highest scores; around each
positive opens a window of scores in which its negatives are looked for.

1. Blocks of anchors meet blocks of rows, as whole-number products.  Each block keeps an
   anchor's best positives; of those of all blocks the first few count.
2. The blocks meet again and keep, for each positive, the first negatives in its window.
   What a block leaves out has better rows before it, so nothing is lost.
3. The pairs that are left get a key of (anchor, descending score, id) and are dealt and
   sorted by it.  An iterator reads them in that order: a positive opens its window, a
   negative goes to every open window that it fits, and a full window is closed.  It holds
   the open windows of one anchor, never the anchor's pairs.

Blocks grow with the square root of the table, and so does what has to be sent to them.
"""

from __future__ import annotations

from itertools import groupby
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.common import slices, stored
from depotflow.llm.integer_vectors import integer_vectors, matrix, products

ANCHORS = 16_384            # at most about so many in a block
_CHUNK = 1024               # rows and anchors that are multiplied at once
_NONE = -(1 << 62)          # below every score


class _Best:
    """The highest scores of each line, with the ids they belong to; of equal scores the earlier stays."""

    def __init__(self, lines: int, places: int):
        self.score = np.full((lines, places), _NONE, np.int64)
        self.id = np.zeros((lines, places), np.int64)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Take the ``scores`` that ``fits`` marks; their lines start at ``first``, ``ids`` are the columns'."""
        places = self.score.shape[1]
        line, column = np.nonzero(fits & (scores > self.score[first:first + len(scores), -1:]))
        if not len(line):
            return
        touched = np.unique(line)
        all_lines = np.concatenate([np.repeat(touched, places), line])
        all_scores = np.concatenate([self.score[first + touched].ravel(), scores[line, column]])
        all_ids = np.concatenate([self.id[first + touched].ravel(), ids[column]])
        order = np.lexsort((-all_scores, all_lines))        # stable: earlier ones stay in front
        start = np.searchsorted(all_lines[order], touched)
        first_ones = order[start[:, None] + np.arange(places)]
        self.score[first + touched], self.id[first + touched] = all_scores[first_ones], all_ids[first_ones]

    def rows(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, place, id and score of what was found."""
        line, place = np.nonzero(self.score > _NONE)
        return anchors[line], place, self.id[line, place], self.score[line, place]


def _blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int) -> DataFrame:
    """Every block of anchors beside every block of rows: first the anchors, then the rows by id."""
    across, down = ceil(sqrt(n_rows) / 32) or 1, ceil(n_anchors / ANCHORS) or 1
    known = [c for c in ("positives",) if c in anchors.columns]
    block = F.xxhash64("row_block", "anchor_block").alias("block")

    def one(n):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.withColumn("anchor_block", one(down)).withColumn("row_block", each(across))
    right = rows.withColumn("row_block", one(across)).withColumn("anchor_block", each(down))
    both = (left.select(block, F.lit(False).alias("is_row"), "id", "label", "vector", *known)
            .unionByName(right.select(block, F.lit(True).alias("is_row"), "id", "label", "vector"), allowMissingColumns=True))
    return both.repartition(max(across * down, 1), "block").sortWithinPartitions("block", "is_row", "id")


def _meetings(batches, width: int):
    """For each block, its anchors and an iterator of (first anchor, scores, the rows' ids and labels)."""
    pieces = ((block, piece) for batch in slices(batches, _CHUNK) for block, piece in _by_block(batch))
    for _, parts in groupby(pieces, key=itemgetter(0)):
        anchors, rows = [], None
        for _, piece in parts:
            is_row = piece["is_row"].to_numpy(zero_copy_only=False)
            if (~is_row).any():
                anchors.append(piece.filter(pa.array(~is_row)))
            if is_row.any():
                rows = piece.filter(pa.array(is_row))
                break
        if not anchors or rows is None:
            for _ in parts:
                pass
            continue
        table = pa.Table.from_batches(anchors).combine_chunks()
        x = matrix(table["vector"].combine_chunks(), width)

        def scored(rows=rows, parts=parts, x=x):
            while rows is not None:
                y, ids, labels = matrix(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()
                for first in range(0, len(x), _CHUNK):
                    yield first, products(x[first:first + _CHUNK], y), ids, labels
                rows = next((piece for _, piece in parts), None)

        yield table, scored()


def _by_block(batch: pa.RecordBatch):
    ends = pc.run_end_encode(batch["block"])
    start = 0
    for end, block in zip(ends.run_ends.to_pylist(), ends.values.to_pylist()):
        yield block, batch.slice(start, end - start)
        start = end


def _positives(blocks: DataFrame, width: int, most: int) -> DataFrame:
    """The ``most`` best other rows of its label for every anchor, found block by block."""
    def find(batches):
        for table, scored in _meetings(batches, width):
            anchor, label = table["id"].to_numpy(), table["label"].to_numpy()
            best = _Best(len(anchor), most)
            for first, scores, ids, labels in scored:
                own = slice(first, first + len(scores))
                best.offer(first, scores, ids, (label[own, None] == labels) & (anchor[own, None] != ids))
            a, _, i, s = best.rows(anchor)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(i), pa.array(s)], ["anchor", "id", "score"])

    found = blocks.mapInArrow(find, "anchor long, id long, score long")
    by_score = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")   # a few rows from each block
    return found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= most)


def _candidates(blocks: DataFrame, width: int, most: int, each: int, low: int, high: int) -> DataFrame:
    """The first ``each`` negatives in the window of every positive, found block by block."""
    def find(batches):
        for table, scored in _meetings(batches, width):
            anchor, label = table["id"].to_numpy(), table["label"].to_numpy()
            positive = np.full((len(anchor), most), -1, np.int64)           # no score fits the window of -1
            for line, scores in zip(positive, table["positives"].to_pylist()):
                line[:len(scores)] = scores
            best = [_Best(len(anchor), each) for _ in range(most)]
            for first, scores, ids, labels in scored:
                own = slice(first, first + len(scores))
                other, percent = label[own, None] != labels, 100 * scores
                for place in range(most):
                    p = positive[own, place, None]
                    best[place].offer(first, scores, ids, other & (percent >= low * p) & (percent <= high * p))
            a, i, s = (np.concatenate(c) for c in zip(*((a, i, s) for a, _, i, s in (b.rows(anchor) for b in best))))
            once = np.unique(np.column_stack([a, i, s]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(once[:, c]) for c in range(3)], ["anchor", "id", "score"])

    return blocks.mapInArrow(find, "anchor long, id long, score long")


def _windows(pairs, each: int, low: int, high: int):
    """Negatives of one task's pairs, which arrive sorted by (anchor, descending score, kind, id)."""
    anchor, windows = None, []
    for (of, descending, is_negative, row_id), _ in pairs:
        if of != anchor:
            anchor, windows = of, []
        score = -descending
        if not is_negative:
            windows.append([row_id, score, 0])
            continue
        for window in windows:
            if low * window[1] <= 100 * score <= high * window[1]:
                window[2] += 1
                yield of, window[0], window[2], row_id, window[1], score
        windows = [w for w in windows if w[2] < each]


def hard_negatives(vectors: DataFrame, is_anchor: Column, width: int, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the first negatives in the positive's window.

    A row's score is its whole-number inner product with the anchor (see
    ``integer_vectors``, which also says which vectors take no part; nor do rows without
    a label or an id).  Higher scores come first, ties by smaller id.  The positives of
    an anchor are its first ``positives`` other rows of the same label; a negative has
    another label and between ``low`` and ``high`` percent of the positive's score.
    Where there are fewer rows than asked for, all are returned.  ``is_anchor`` is a
    condition on the id, as column ``id``.  Ids must be unique whole numbers.

    Columns: ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.
    """
    labelled = (vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.xxhash64(label_col).alias("label")))
    rows = stored(integer_vectors(labelled, width, id_col="id", vector_col="vector", keep=("label",)), "labelled-vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    found = stored(_positives(_blocks(rows, anchors, n_rows, n_anchors), width, positives), "positives")
    scores = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    judged = _blocks(rows, anchors.join(scores, "id"), n_rows, n_anchors)
    candidates = stored(_candidates(judged, width, positives, negatives, low, high), "candidates")

    def keyed(df: DataFrame, is_negative: int):
        return df.select("anchor", "score", "id").rdd.map(lambda r: ((r.anchor, -r.score, is_negative, r.id), None))

    pairs = keyed(found, 0).union(keyed(candidates, 1))
    in_order = pairs.repartitionAndSortWithinPartitions(pairs.getNumPartitions(), lambda key: hash(key[0]))
    return vectors.sparkSession.createDataFrame(
        in_order.mapPartitions(lambda part: _windows(part, negatives, low, high)),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
