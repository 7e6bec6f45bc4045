"""How far fingerprints move when texts are edited.

Each text is compared with a copy whose last third is replaced by the start of
the next document (in descending order of ids, the first following the last),
and with that next document itself.  Useful fingerprints keep the copy near
and the neighbour far.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.common import slices, stored
from depotflow.llm.order_sketch import fingerprint, likeness

_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _compared(doc_id, text: str, own, following: str, next_own) -> dict:
    cut = len(text) // 3
    edited = text[:len(text) - cut] + following[:cut]
    changed = fingerprint(edited) if cut else own
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, next_own)}


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """One row per document; a null text counts as empty, rows with the same id stay apart.

    Tasks hold ranges of ids.  A task's first and last text are set aside, and
    the last of each range is then compared with the first of the next one;
    these are two rows per task.
    """
    spark = docs.sparkSession
    schema = _RESULT + ", part int, at_end boolean, text string"
    fields = [f.split()[0] for f in schema.split(", ")]

    def within(batches):
        part, before = TaskContext.get().partitionId(), None
        for batch in slices(batches, 200):
            out = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = fingerprint(text)
                if before is None:
                    out.append({"doc_id": doc_id, "part": part, "at_end": False, "text": text})
                else:
                    out.append(_compared(*before, text, own))
                before = doc_id, text, own
            yield from _batch(out)
        if before:
            yield from _batch([{"doc_id": before[0], "part": part, "at_end": True, "text": before[1]}])

    def _batch(rows):
        return pa.Table.from_pylist([dict.fromkeys(fields) | r for r in rows], arrow_schema).to_batches()

    def across(batches):
        for batch in slices(batches, 200):
            yield from _batch([_compared(r["doc_id"], r["text"], fingerprint(r["text"]), r["following"],
                                         fingerprint(r["following"])) for r in batch.to_pylist()])

    arrow_schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
                                   "string": pa.string()}[t]) for n, t in (f.split() for f in schema.split(", "))])
    last_first = F.col("doc_id").desc_nulls_last()
    found = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .repartitionByRange(last_first).sortWithinPartitions(last_first, "text")
                   .mapInArrow(within, schema), "fingerprints")
    ends = found.where("part is not null")
    in_order = Window.orderBy("part")                       # numbers only, one for each task
    everywhere = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = ends.select("part").distinct().select(
        "part", F.coalesce(F.lead("part").over(in_order), F.first("part").over(everywhere)).alias("next_part"))
    firsts = ends.where("not at_end").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    seams = (ends.where("at_end").select("doc_id", "text", "part").join(parts, "part").join(firsts, "next_part")
             .select("doc_id", "text", "following").mapInArrow(across, schema))
    columns = [f.split()[0] for f in _RESULT.split(", ")]
    return found.where("part is null").unionByName(seams).select(columns)
