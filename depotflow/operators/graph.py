"""Connected components of positions linked by shared barcodes.

Positions and barcodes form a bipartite graph (an edge per distinct
(barcode, position) pair), so a barcode on many positions costs one edge per
position, never all pairs.  Labels are minimum position ids propagated
position -> barcode -> position, with a pointer-jumping step each round that
halves the remaining distance; every round is a few aggregations and
joins, and the label table is checkpointed to the shared checkpoint folder
so lineage stays short and a lost executor only re-runs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import shared_dir


def barcode_edges(barcodes: DataFrame) -> DataFrame:
    return (barcodes.where(F.col("curr_stk_id").isNotNull() & F.col("barcode").isNotNull()
                           & (F.col("barcode") != ""))
            .select("barcode", F.col("curr_stk_id").alias("node")).distinct())


def connected_positions(barcodes: DataFrame) -> DataFrame:
    """Per linked position: ``group_id`` (smallest id in its group) and ``group_size``."""
    spark = barcodes.sparkSession
    shared_dir(spark)  # make sure checkpoints have a home
    edges = barcode_edges(barcodes).checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        by_code = (edges.join(labels, "node").groupBy("barcode")
                   .agg(F.min("label").alias("code_label")))
        pulled = (edges.join(by_code, "barcode").groupBy("node")
                  .agg(F.min("code_label").alias("pulled")))
        stepped = labels.join(pulled, "node", "left").select(
            "node", F.least("label", F.coalesce("pulled", "label")).alias("label"))
        parents = stepped.select(F.col("node").alias("_parent"), F.col("label").alias("_grand"))
        jumped = (stepped.join(parents, F.col("label") == F.col("_parent"), "left")
                  .select("node", F.least("label", F.coalesce("_grand", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("curr_stk_id"),
                                             F.col("label").alias("group_id"), "group_size")
