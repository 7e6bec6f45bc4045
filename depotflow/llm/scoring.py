"""Fitting a text model on labelled documents and scoring all documents with it."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from depotflow.llm.common import slices


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def fit(model: Callable, docs: DataFrame, labels: DataFrame, label: str, usable: Column,
        max_texts: int = 6000):
    """``model(texts, labels)`` fitted on at most ``max_texts`` labelled documents.

    They are the ``usable`` rows of ``labels`` with a label whose ids hash
    lowest, a uniform draw that stays the same from run to run.  Only this
    bounded sample reaches the driver.
    """
    drawn = (labels.where(usable & F.col(label).isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("_label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", "_label").toArrow().sort_by("doc_id"))
    return model(rows["text"].to_pylist()[:2 * max_texts], rows["_label"].to_pylist()[:2 * max_texts])


def with_score(docs: DataFrame, model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the model's score (0 to 1) of each whole text; null counts as empty.

    A column that already has the score's name is replaced.
    """
    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)

    def score(batches):
        for batch in slices(batches):
            values = model.score(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             [*batch.schema.names, score_col])

    schema = StructType([*kept.schema.fields, StructField(score_col, DoubleType())])
    return kept.mapInArrow(score, schema)
