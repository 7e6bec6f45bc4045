"""Removing passages that occurred before, byte by byte, with levelled suffix arrays.

A passage is a string of ``LENGTH`` bytes.  Of all suffixes of a text, only those
are indexed that start with the smallest of the ``GRAM``-byte strings in some
passage; every occurrence of a passage chooses the same one.  Passages that
choose the same suffix lie next to each other and form a cell.  A suffix array
holds the cells in the order of their gram, then of their whole content, both
as hashes; each content is there once, with the first document that has it.

Every batch of documents gets its own array.  Scanning it together with the
arrays of earlier batches finds the cells that have been there before.  Arrays of the
same level merge into one of the next level, so an entry is rewritten only a
logarithmic number of times.  Cells with the same gram but
different content may still share some passages; those are compared one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import slices, stored
from depotflow.llm.line_runs import id_ranges
from depotflow.llm.shingles import STEP, mixed
from depotflow.session import new_run_dir

LENGTH = 100
GRAM = 40
_WIDTH = LENGTH - GRAM + 1                                     # grams in a passage
_BASE = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)
_CELL = "gram long, cell long, doc long, at long"              # at: 128 * first start + number of passages
#: In a scan, ``at`` is negative for cells of earlier batches, and has _COPY added for known copies.
BEFORE, UNCLEAR, NEW = 0, 1, 2
_COPY = 64


def _joined(h: np.ndarray, n: int, more: np.ndarray, m: int) -> np.ndarray:
    """Hashes of strings of n + m bytes from those of n and of m bytes."""
    size = min(len(h), len(more) - n)
    return h[:size] * np.uint64(pow(_BASE, m, 1 << 64)) + more[n:n + size]


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for each string of ``length`` bytes."""
    part, n, out, done = _BYTES[data], 1, None, 0
    while True:
        if length & n:
            out, done = (part, n) if out is None else (_joined(part, n, out, done), n + done)
        if done == length:
            return out
        part, n = _joined(part, n, part, n), 2 * n


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        x, n = np.minimum(x[:-n], x[n:]), 2 * n
    return np.minimum(x[:len(x) - width + n], x[width - n:]) if n < width else x


def cells(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram, content and place (``at``) of each cell of one text of at least ``LENGTH`` bytes."""
    grams = hashes(data, GRAM)
    place = np.arange(len(grams), dtype=np.uint64)
    chosen = _smallest((mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | place, _WIDTH)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], len(chosen)) - 1
    middle, rest = grams[GRAM:], hashes(data, LENGTH - 2 * GRAM)

    def passage(start):
        h = grams[start] * np.uint64(pow(_BASE, GRAM, 1 << 64)) + middle[start]
        return mixed(h * np.uint64(pow(_BASE, LENGTH - 2 * GRAM, 1 << 64)) + rest[start + 2 * GRAM])

    count = last - first + 1
    content = mixed(passage(first) * STEP + passage(last) + count.astype(np.uint64))
    # 48 bits will do: grams that collide only make more cells unclear.
    gram = mixed(grams[(chosen[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]) >> np.uint64(16)
    return gram.view(np.int64), content.view(np.int64), first * 128 + count


def _bytes(texts: pa.Array) -> list[np.ndarray]:
    texts = texts.cast(pa.large_binary())
    return [np.frombuffer(t, np.uint8) if t else np.empty(0, np.uint8) for t in texts.to_pylist()]


def _copies_apart(gram: np.ndarray, cell: np.ndarray, doc: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Mark the cells that repeat an earlier one of these, and give each a gram of its own.

    They need no comparison any more, so a passage that very many documents share
    sends one cell from here to where its gram is compared, and not all of them.
    """
    order = np.lexsort((at, doc, cell, gram))
    same = (gram[order[1:]] == gram[order[:-1]]) & (cell[order[1:]] == cell[order[:-1]])
    copy = np.zeros(len(gram), bool)
    copy[order[1:][same]] = True
    own = (mixed(doc.astype(np.uint64) * STEP + at.astype(np.uint64)) >> np.uint64(16)).view(np.int64)
    return [pa.array(c) for c in (np.where(copy, own, gram), cell, doc, at + _COPY * copy)]


def _suffixes(docs: DataFrame) -> DataFrame:
    def index(batches):
        for batch in slices(batches, 200):
            found = [(doc, *cells(data)) for doc, data in zip(batch.column(0).to_pylist(), _bytes(batch.column(1)))
                     if len(data) >= LENGTH]
            if found:
                doc, gram, content, at = zip(*found)
                of_doc = np.repeat(doc, [len(g) for g in gram])
                yield pa.RecordBatch.from_arrays(
                    _copies_apart(np.concatenate(gram), np.concatenate(content), of_doc, np.concatenate(at)),
                    ["gram", "cell", "doc", "at"])
    return docs.select("doc", "text").mapInArrow(index, _CELL)


def _scan(batches):
    """Say of each cell, in the order of the array, whether it was there before, is new, or is unclear.

    Unclear is the first of each content if its gram has other contents.  Only
    one row ever waits for the next batch.
    """
    gram = cell = waiting = None                               # of the row before; the only content of its gram so far
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        if waiting:
            columns = [np.concatenate(c) for c in zip(waiting, columns)]
            gram = None
        new_gram = np.concatenate([[gram is None or columns[0][0] != gram], columns[0][1:] != columns[0][:-1]])
        new_cell = np.concatenate([[cell is None or columns[1][0] != cell], columns[1][1:] != columns[1][:-1]]) | new_gram
        gram, cell = columns[0][-1], columns[1][-1]
        kind = np.where(new_gram, NEW, np.where(new_cell, UNCLEAR, BEFORE))
        starts = np.flatnonzero(new_gram)
        owner = np.searchsorted(starts, np.flatnonzero(new_cell & ~new_gram), "right") - 1
        kind[starts[owner[owner >= 0]]] = UNCLEAR              # -1: the gram began in an earlier batch
        waiting = None
        if len(starts) and kind[starts[-1]] == NEW:
            waiting = [c[starts[-1]:starts[-1] + 1].copy() for c in columns]
            columns, kind = [np.delete(c, starts[-1]) for c in columns], np.delete(kind, starts[-1])
        yield _scanned(columns, kind)
    if waiting:
        yield _scanned(waiting, np.array([NEW]))


def _scanned(columns: list[np.ndarray], kind: np.ndarray) -> pa.RecordBatch:
    *others, at = columns
    copy = (at > 0) & (at & _COPY > 0)
    columns, kind = [*others, at - _COPY * copy], np.where(copy, BEFORE, kind)
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(kind, pa.int32())],
                                      ["gram", "cell", "doc", "at", "kind"])


def _in_order(suffixes: DataFrame) -> DataFrame:
    return suffixes.repartition("gram").sortWithinPartitions("gram", "cell", "doc", "at")


class SuffixLevels:
    """Suffix arrays of the batches added so far; later batches must have higher document numbers.

    The arrays lie in a folder of their own, which leaving the ``with`` block deletes.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_run_dir(spark, "suffix-arrays")
        self._levels: list[DataFrame | None] = []
        self._written = 0

    def __enter__(self) -> SuffixLevels:
        return self

    def __exit__(self, *_) -> None:
        if self._written:
            files, folder = fs.FileSystem.from_uri(self._folder)
            files.delete_dir(folder)

    def _write(self, array: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._folder}/{self._written}"
        array.write.parquet(path)
        return self._spark.read.schema(array.schema).parquet(path)

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Scan a batch (``doc``, ``text``) against all levels and index it.

        Result: ``doc``, ``at`` and ``kind`` of the batch's cells that were there
        before and of all unclear cells, old ones too.  The ``last`` batch is
        not indexed.
        """
        earlier = [level.withColumn("at", -F.col("at")) for level in self._levels if level is not None]
        scanned = _in_order(reduce(DataFrame.unionByName, earlier, _suffixes(docs))).mapInArrow(_scan, _CELL + ", kind int")
        if not last:
            scanned = self._write(scanned.where("at > 0 or kind < 2"))
            array = scanned.where((F.col("at") > 0) & (F.col("kind") != BEFORE)).drop("kind")
            for level, other in enumerate(self._levels):
                if other is None:
                    self._levels[level] = array
                    break
                array, self._levels[level] = self._write(_in_order(array.unionByName(other))), None
            else:
                self._levels.append(array)
        return stored(scanned.where(F.col("kind") != NEW).select("doc", F.abs("at").alias("at"), "kind"), "passages")


def _places(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(F.collect_set("at").alias("places"))


def _unclear_passages(docs: DataFrame, unclear: DataFrame) -> DataFrame:
    """Compare the passages of unclear cells one by one; those that were there before."""
    def list_passages(batches):
        for batch in slices(batches, 200):
            out = []
            for doc, data, places in zip(batch.column(0).to_pylist(), _bytes(batch.column(1)), batch.column(2).to_pylist()):
                at = np.array(places)
                count = at & 127
                start = np.repeat(at >> 7, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                out.append((np.full(len(start), doc), mixed(hashes(data, LENGTH)[start]).view(np.int64), start * 128 + 1))
            doc, passage, at = map(np.concatenate, zip(*out))
            gram, _, *rest = _copies_apart(passage, passage, doc, at)
            yield pa.RecordBatch.from_arrays([gram, *rest], ["gram", "doc", "at"])

    passages = (docs.select("doc", "text").join(_places(unclear), "doc").select("doc", "text", "places")
                .mapInArrow(list_passages, "gram long, doc long, at long"))
    return (passages.repartition("gram").sortWithinPartitions("gram", "doc", "at")
            .select("gram", F.col("gram").alias("cell"), "doc", "at").mapInArrow(_scan, _CELL + ", kind int")
            .where(F.col("kind") == BEFORE).select("doc", "at"))


def _cut(docs: DataFrame, found: DataFrame, kind: str) -> DataFrame:
    def cut(batches):
        for batch in slices(batches, 200):
            kept, spans = [], []
            for data, places in zip(_bytes(batch.column(1)), batch.column(2).to_pylist()):
                at = np.array(places or [], np.int64)
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, at >> 7, 1)
                np.add.at(edge, (at >> 7) + (at & 127) - 1 + LENGTH, -1)
                gone = np.cumsum(edge) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False))
                kept.append(data[~gone[:-1]].tobytes())
                spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, _bytes(batch.column(1)))), pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "n_bytes", "kept", "spans"])

    return (docs.join(stored(_places(found), "removed"), "doc", "left").select("id", "text", "places")
            .mapInArrow(cut, f"id {kind}, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"))


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and a number ``doc`` in the order of ids; the id itself where it serves."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if rows.schema["id"].dataType.typeName() in ("long", "integer", "short", "byte"):
        if rows.groupBy("id").count().where("id is null or count > 1").isEmpty():
            return rows.withColumn("doc", F.col("id").cast("long"))
    order = [F.col("id").asc_nulls_first(), F.col("text")]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("doc", F.monotonically_increasing_id()), "numbered")


def without_repeated_passages(docs: DataFrame, batches: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte of a string of 100 bytes that also starts earlier.

    Earlier is in a document with a smaller id, or further ahead in the same
    one; rows with the same id are ordered by text, null ids come first.
    Strings are judged on the whole input, so overlapping copies go as well.
    Result: ``doc_id``, ``n_bytes`` of the UTF-8 text (null: 0), the ``kept``
    bytes, and ``spans``, the maximal removed runs.
    """
    numbered = _numbered(docs, id_col, text_col)
    parts = id_ranges(numbered, batches, "doc")
    with SuffixLevels(docs.sparkSession) as levels:
        found = reduce(DataFrame.unionByName, [levels.add(part, last=part is parts[-1]) for part in parts])
    clear = found.where(F.col("kind") == BEFORE).select("doc", "at")
    passages = _unclear_passages(numbered, found.where(F.col("kind") == UNCLEAR))
    return (_cut(numbered, clear.unionByName(passages), docs.schema[id_col].dataType.simpleString())
            .withColumnRenamed("id", id_col))
