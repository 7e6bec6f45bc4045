"""Connected components of a graph whose edges and labels stay distributed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (its smallest reachable node) for every node of ``edges`` (a, b).

    Each round passes the smallest label on along the edges and then follows
    every label to its own label, so that long chains shrink to half.  The
    labels are written each round; a lost executor costs one round at most.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct().toDF("node", "other"), "edges")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        passed = (both.join(labels.toDF("other", "passed"), "other").groupBy("node").agg(F.min("passed").alias("passed")))
        lower = stored(labels.join(passed, "node").select("node", "label", F.least("label", "passed").alias("lower")), "labels")
        if lower.where("lower < label").isEmpty():
            return labels
        ahead = lower.select(F.col("node").alias("lower"), F.col("lower").alias("ahead"))
        labels = stored(lower.select("node", "lower").join(ahead, "lower").select("node", F.least("lower", "ahead").alias("label")),
                        "labels")


def local_labels(node: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches, given which ``left`` rows are linked with which ``right`` rows."""
    label, before, high = node.copy(), None, np.iinfo(np.int64).max
    while before is None or (label != before).any():
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(linked, label[right], high).min(1, initial=high))
        label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], high).min(0, initial=high))
    return label
