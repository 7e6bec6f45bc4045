"""Packing documents into training sequences of a fixed length, with few gaps.

Each task packs its documents by best-fit decreasing.  A lower bound from
dual-feasible functions then certifies its number of sequences: no packing of
these documents needs fewer.  Certified tasks keep all but their emptiest
sequence; tasks with a gap keep only their full sequences.  What is left over
meets the leftovers of other tasks and is packed anew, until nothing can be
gained.  Only lengths move between tasks, never texts.

Where the order of the documents matters, a task packs short runs of neighbours
instead, and a run hands what leaves gaps to the next one.  Sequences are always
numbered in the order of their middle pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from depotflow.llm.common import slices, stored
from depotflow.llm.tokens import TEXTS_AT_ONCE, shared_encoder

MOST_GAPS = 0.001   # of the ids that a run of neighbours places
_PLACED = "_rank long, sequence_id long, offset long, _settled boolean"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int,
                 id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (),
                 specials_as_text: bool = True) -> DataFrame:
    """Every document's ids with ``end_id`` behind them, in pieces of at most ``size``.

    Per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as unsigned little-endian
    32-bit integers) and the document's columns ``keep``.  A null text counts as empty;
    rows with the same or a null id are separate documents.  Strings of special tokens
    are plain text unless ``specials_as_text`` is off, so that ``end_id`` stays unique.
    """
    def cut(batches):
        encoder = shared_encoder(tokenizer, specials_as_text)
        for batch in slices(batches, TEXTS_AT_ONCE):
            at, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                for s in range(0, len(ids), size):
                    part = ids[s:s + size]
                    at.append(row), piece.append(s // size), start.append(s), length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 *(column.take(pa.array(at)) for column in batch.columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", *keep])

    key = docs.schema[id_col].dataType.simpleString()
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(id_col, text_col, *keep).mapInArrow(
        cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long{kept}")


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For a threshold e, pieces longer than size - e count as whole sequences,
    those shorter than e as nothing, others as they are; this never counts
    more than one sequence's worth for any set of pieces that fits into one.
    The best threshold gives the bound.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    longer = np.cumsum(count[::-1])[::-1]                   # pieces of at least i
    volume = np.cumsum(count * np.arange(size + 1))         # ids in pieces of at most i
    e = np.arange(0, size // 2 + 1)
    whole = np.where(e > 0, longer[np.minimum(size - e + 1, size)], 0) * size
    rest = volume[size - e] - np.where(e > 0, volume[np.maximum(e, 1) - 1], 0)
    return int(-(-(whole + rest).max() // size)) if len(lengths) else 0


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and how full each sequence is."""
    sequence, offset, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0                                               # bit r: some sequence has r ids of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, s = size, len(filled)
            filled.append(0)
        sequence[i], offset[i] = s, filled[s]
        filled[s] += n
        if room > n:
            with_room[room - n].append(s)
            rooms |= 1 << (room - n)
    return sequence, offset, np.array(filled, np.int64)


def pack_runs(lengths: np.ndarray, size: int, run: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece: the middle piece of its sequence, its offset there, and whether it is settled.

    Without ``run`` all pieces are packed at once.  Else so many neighbours are,
    together with the pieces of earlier runs that are not settled yet.
    """
    middle, offset, settled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), bool)
    waiting = np.zeros(0, np.int64)
    for start in range(0, len(lengths), run or len(lengths)):
        at = np.append(waiting, np.arange(start, min(start + (run or len(lengths)), len(lengths))))
        own = lengths[at]
        sequence, offset[at], filled = best_fit_decreasing(own, size)
        keep = filled == size
        if run:                                             # later pieces may still fill larger gaps
            fullest = np.argsort(-filled, kind="stable")
            keep[fullest] = np.cumsum(size - filled[fullest]) <= MOST_GAPS * own.sum()
        elif len(filled) == fewest_sequences(own, size):
            keep[:] = True
            keep[filled.argmin()] = filled.min() == size
        members, count = np.argsort(sequence, kind="stable"), np.bincount(sequence)
        middle[at] = at[members[np.cumsum(count) - count + count // 2]][sequence]
        settled[at] = keep[sequence]
        waiting = at[~settled[at]]
        if run and len(waiting) > 2 * run:
            waiting = waiting[:0]
    return middle, offset, settled


def pack(pieces: DataFrame, size: int, pieces_per_task: int = 1_000_000, run: int | None = None) -> DataFrame:
    """Place every piece: its ``sequence_id`` and gapless ``offset`` (from 0) there.

    ``pieces`` needs a column ``length`` (1 to ``size``) and keeps its others, but for
    earlier ``sequence_id`` and ``offset``.  An empty table gives an empty result.
    The first round packs each task's rows as they come, so pieces that lie
    near each other in the input stay near each other: in the same task, or
    within a few times ``run`` pieces if that is given.  Later rounds gather at
    most about ``pieces_per_task`` leftovers in a task.  ``sequence_id`` grows
    with the place of a sequence's middle piece in the input.
    """
    fields = pieces.drop("_rank", "sequence_id", "offset", "_settled").schema
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in fields)}, {_PLACED}"

    def placing(run: int | None, last: bool):
        def place(batches):
            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            if "_rank" in table.column_names:
                rank = table["_rank"].to_numpy()
            else:
                rank = (TaskContext.get().partitionId() << 34) + np.arange(table.num_rows)
                table = table.append_column("_rank", pa.array(rank))
            middle, offset, settled = pack_runs(table["length"].to_numpy(), size, run)
            for name, values in (("sequence_id", rank[middle]), ("offset", offset), ("_settled", settled | last)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(max_chunksize=100_000)
        return place

    todo, done, waiting, last = pieces.select(fields.names), None, inf, False
    while True:
        placed = stored(todo.mapInArrow(placing(None if done else run, last), schema), "packing")
        kept = placed.where("_settled")
        done = done.unionByName(kept) if done else kept
        left = placed.where("not _settled").select(*fields.names, "_rank")
        n = 0 if last else left.count()
        if not n:
            return done.drop("_settled", "_rank")
        tasks = ceil(n / pieces_per_task)
        last = tasks == 1 or n >= waiting                   # the last round settled nothing
        waiting = n
        todo = left.repartition(tasks).sortWithinPartitions("_rank")
