"""Interleaving the documents of several sources in target proportions.

Each source is cut into blocks of equal volume.  Fair scheduling gives a
source's n-th block a release time and a deadline on the line that its target
share prescribes; always taking the released block with the earliest deadline
keeps every source within one block of its target at any point of the mixture.

Shares are whole parts, so the schedule repeats after as many slots as there are
parts.  A source that has less left than one round takes keeps its full share up
to its last block; from there on the other sources divide the slots in their own
proportions.  So only a few short rounds are scheduled, and documents find their
slot from their place in their source.  No document is left out or repeated.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from itertools import accumulate
from math import ceil, log2
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.common import stored

MAX_SOURCES = 10_000
_PLAN = ("source string, phases array<struct<first_block long, end_block long, first_slot long, "
         "slots_per_round long, slots array<long>>>")


def smoothed_parts(volumes: dict[str | None, int], exponent: float = 0.7, parts: int = 1000) -> dict[str | None, int]:
    """Target parts that favour small sources: volume to the power ``exponent``, at least one part each."""
    raised = {source: max(1, volume) ** exponent for source, volume in volumes.items()}
    total = sum(raised.values())
    return {source: max(1, round(parts * r / total)) for source, r in raised.items()}


def fair_round(parts: dict, blocks: dict | None = None) -> dict:
    """The slots of each source in one round, by earliest deadline first.

    A source keeps its full share up to the last of its ``blocks`` (at most and
    by default its parts); from there on the others divide the slots in their
    own proportions.
    """
    blocks = blocks or parts
    ends = sorted((blocks[source] / q, blocks[source], q) for source, q in parts.items())
    ended = list(accumulate((n for _, n, _ in ends), initial=0))
    going = list(accumulate((-q for *_, q in ends), initial=sum(parts.values())))

    def due(n: int, q: int) -> int:
        """``q`` times the moment at which a source with ``q`` parts is due its first ``n`` blocks."""
        i = bisect_right(ends, n / q, key=itemgetter(0))
        return ended[i] * q + going[i] * n

    released = sorted((due(n, q) // q, -(due(n + 1, q) // -q), at, source)
                      for at, (source, q) in enumerate(parts.items()) for n in range(blocks[source]))
    slots, waiting, i = {source: [] for source in parts}, [], 0
    for slot in range(len(released)):
        while i < len(released) and released[i][0] <= slot:
            heapq.heappush(waiting, released[i][1:])
            i += 1
        slots[heapq.heappop(waiting)[2]].append(slot)
    return slots


def schedule(blocks: dict, parts: dict) -> dict[object, list[tuple]]:
    """For each source its phases: first and end block, first slot, slots per round, slots in a round."""
    left, slot = dict(blocks), 0
    phases: dict[object, list[tuple]] = {source: [] for source in blocks}
    while active := {s: min(parts[s], n) for s, n in left.items() if n}:
        rounds = min(left[s] // q for s, q in active.items())
        total = sum(active.values())
        for source, slots in fair_round({s: parts[s] for s in active}, active).items():
            first = blocks[source] - left[source]
            left[source] -= rounds * len(slots)
            phases[source].append((first, blocks[source] - left[source], slot, total, slots))
        slot += rounds * total
    return phases


def _key(source_col: str) -> Column:
    """A join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def source_volumes(docs: DataFrame, source_col: str, size: Column) -> dict[str | None, int]:
    """Total size of each source; one small row per source reaches the driver."""
    rows = (docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(size).alias("volume"))
            .limit(MAX_SOURCES + 1).collect())
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    return {r.source: r.volume or 0 for r in rows}


def mixed(docs: DataFrame, parts: dict[str | None, int], size: Column, block: int,
          id_col: str = "doc_id", source_col: str = "source", volumes: dict | None = None) -> DataFrame:
    """Give every document its slot in the mixture.

    ``parts`` holds each source's target parts (a source that it lacks gets
    one), ``size`` a document's volume (null: 0) and ``block`` the volume of a
    block.  A null source is a source of its own.  Within a source the order
    is a shuffle that stays the same from run to run.  Result: a struct ``doc``
    with the unchanged row, ``block`` (number in its source), ``slot``, and
    ``before``, the volume before the document in its source; the mixture is
    the order of (``slot``, ``before``).
    """
    spark = docs.sparkSession
    volumes = source_volumes(docs, source_col, size) if volumes is None else volumes
    phases = schedule({s: max(1, ceil(v / block)) for s, v in volumes.items()},
                      {s: parts.get(s, 1) for s in volumes})
    plan = stored(spark.createDataFrame([("" if s is None else f"={s}", p) for s, p in phases.items()], _PLAN)
                  .coalesce(1), "mixing-plan")

    # Places within a source: groups of about the square root of all rows are
    # ordered by themselves, and their totals added up before them.
    groups = 1 << max(0, round(log2(max(1, docs.count())) / 2))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       _key(source_col).alias("source"), F.xxhash64(id_col).alias("draw"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size")).withColumn("part", F.pmod("draw", F.lit(groups)))
    up_to_here = (Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = (rows.groupBy("source", "part").agg(F.sum("size").alias("total"))
             .select("source", "part", F.coalesce(F.sum("total").over(up_to_here), F.lit(0)).alias("base")))
    bases = stored(bases, "mixing-bases")
    within = (Window.partitionBy("source", "part").orderBy("draw", F.col(f"doc.`{id_col}`"), "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(bases, ["source", "part"])
              .withColumn("before", F.col("base") + F.col("inner")))
    numbered = (placed.join(plan, "source")
                .withColumn("last", F.element_at("phases", -1).end_block - 1)
                .withColumn("block", F.least(F.floor(F.col("before") / block), F.col("last")))
                .withColumn("phase", F.filter("phases", lambda p: F.col("block") < p.end_block)[0]))
    in_phase, per_round = F.col("block") - F.col("phase.first_block"), F.size("phase.slots")
    return numbered.select(
        "doc", "block",
        (F.col("phase.first_slot") + F.floor(in_phase / per_round) * F.col("phase.slots_per_round")
         + F.get("phase.slots", (in_phase % per_round).cast("int"))).alias("slot"), "before")
