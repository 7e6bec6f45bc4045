"""Stages of the training-data pipeline: ``(spark, docs, snapshot folder) -> docs``.

``docs`` has the columns of the ``documents`` table; every stage but the last
returns the same columns.  Source mixing adds ``mixture_place``, which grows along
the mixture: files don't keep the order of rows for whoever reads them in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import jaccard_join, line_runs, mixing, packing, scoring
from depotflow.llm.common import stored
from depotflow.llm.quality import QualityModel
from depotflow.llm.queries import ACCEPT, MIXING_BLOCK, SEQUENCE_TOKENS
from depotflow.llm.tokens import tokenizer_file

_SCORE = "_quality"
_PLACE = "mixture_place"
PACKING_RUN = 500   # pieces; a few blocks of the mixture


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = scoring.fit(QualityModel, docs, labels, "quality", F.lit(True))
    return (scoring.with_score(docs, model, score_col=_SCORE)
            .where(F.col(_SCORE) >= ACCEPT).select(docs.columns))


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the lines that ten or more documents share; a document left without text stays, empty."""
    cleaned = line_runs.without_common_lines(docs, min_docs=10)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put all documents in an order in which small sources get more than their natural share."""
    size = F.length("text")
    volumes = mixing.source_volumes(docs, "source", size)
    mixture = mixing.mixed(docs, mixing.smoothed_parts(volumes), size, MIXING_BLOCK, volumes=volumes)
    return (mixture.repartitionByRange("slot", "before").sortWithinPartitions("slot", "before")
            .select("doc.*", F.monotonically_increasing_id().alias(_PLACE)))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents in training sequences, which are numbered along the mixture."""
    pieces = stored(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, size=SEQUENCE_TOKENS,
                                         keep=[_PLACE]), "pieces")
    in_order = pieces.repartitionByRange(_PLACE, "piece").sortWithinPartitions(_PLACE, "piece")
    return packing.pack(in_order, SEQUENCE_TOKENS, run=PACKING_RUN).drop(_PLACE)
