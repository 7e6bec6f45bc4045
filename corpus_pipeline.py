"""Turn a raw ``documents`` table into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm import stages
from depotflow.llm.common import stored

STAGES = [
    ("quality classifier", stages.keep_good_texts),
    ("line dedup", stages.drop_common_lines),
    ("n-gram Jaccard join", stages.drop_near_copies),
    ("source mixing", stages.mix_sources),
    ("best-fit packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a snapshot folder; each result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
