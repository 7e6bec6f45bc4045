"""Removing lines that many documents repeat: menus, notices, footers.

The index keeps sorted runs of line keys, each key with the number of documents
that hold it.  Every batch of documents adds one run on the lowest level; when a
level has ``fanout`` runs, they are merged into one run of the next level, so
each key is rewritten only a logarithmic number of times.  A line is common if
enough of all documents hold it, also those of later batches.  So no document is
cleaned before the last batch is added: then the runs are summed once, and all
lines are joined with the common ones.

A line's key is the line without white space at both ends and with A to Z in
lower case.  Keys travel as 128-bit digests.  Everything is a DataFrame
operation.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import stored

BLANKS = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """128-bit digest of a line's key, null for a line of white space."""
    key = F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    return F.when(key != "", F.unhex(F.md5(key)))


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self._spark = spark
        self._fanout = fanout
        self._levels: list[list[DataFrame]] = [[]]

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Add a batch's run; merge full levels.  Every row counts as a document."""
        keys = F.array_distinct(F.transform(lines_of(F.col(text_col)), line_key))
        run = (docs.select(F.explode(keys).alias("key")).where("key is not null")
               .groupBy("key").agg(F.count("*").alias("n_docs")))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        runs = self._levels[level]
        runs.append(stored(run.sortWithinPartitions("key"), "line-run"))
        if len(runs) == self._fanout:
            self._levels[level] = []
            self._put(self._merged(runs), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def common_keys(self, min_docs: int) -> DataFrame:
        """The keys that at least ``min_docs`` of the added documents hold."""
        runs = [run for level in self._levels for run in level]
        if not runs:
            return self._spark.createDataFrame([], "key binary")
        return stored(self._merged(runs).where(F.col("n_docs") >= min_docs).select("key"), "common-lines")


def drop_lines(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines whose key is in ``keys``.

    Result: a struct ``doc`` with the unchanged row, ``n_lines`` before dropping,
    ``n_dropped`` and ``kept_text``, the other lines joined by line breaks (empty
    if none is left).  Ids may repeat or be null: rows are matched by id and text.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        lines_of(F.col(text_col)).alias("lines"))
    lines = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         F.posexplode(F.transform(lines_of(F.col(text_col)), line_key)).alias("place", "key")))
    found = lines.join(keys.withColumn("common", F.lit(True)), "key", "left")
    marks = (found.groupBy("id", "text_hash")
             .agg(F.sort_array(F.collect_set(F.struct("place", F.col("common").isNull().alias("stays")))).alias("marks"))
             .select(F.col("id").alias("id_"), F.col("text_hash").alias("text_hash_"), F.col("marks.stays").alias("stays")))
    kept = F.filter("lines", lambda line, place: F.get("stays", place))
    return (whole.join(marks, F.col("id").eqNullSafe(F.col("id_")) & (F.col("text_hash") == F.col("text_hash_")))
            .select("doc", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
            .select("doc", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("kept_text")))


def id_ranges(docs: DataFrame, batches: int, id_col: str = "doc_id") -> list[DataFrame]:
    """``docs`` cut into ``batches`` ranges of ids of about the same number of rows."""
    cuts = docs.agg(F.percentile_approx(id_col, [i / batches for i in range(1, batches)])).first()[0] or []
    cuts = sorted(set(cuts))
    if not cuts:
        return [docs]
    at = F.col(id_col)
    return ([docs.where((at < cuts[0]) | at.isNull())]
            + [docs.where((at >= low) & (at < high)) for low, high in zip(cuts, cuts[1:])]
            + [docs.where(at >= cuts[-1])])


def without_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them hold; see ``drop_lines``."""
    runs = LineRuns(docs.sparkSession)
    for batch in id_ranges(docs, batches, id_col):
        runs.add(batch, text_col)
    return drop_lines(docs, runs.common_keys(min_docs), id_col, text_col)
