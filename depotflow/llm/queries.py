"""Each text operator applied to a whole table of a snapshot folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import centroid_clusters, embedding_groups, jaccard_join, line_runs, mixing, order_sketch_stability, packing, repeated_passages, scoring, token_counts, token_files
from depotflow.llm.common import stored
from depotflow.llm.quality import QualityModel
from depotflow.llm.tokens import tokenizer_file
from depotflow.llm.toxicity import ToxicityModel
from depotflow.session import new_run_dir

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024
ACCEPT = 0.3
MIXING_BLOCK = 200_000   # characters


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def texts_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines that ten or more documents share, and digest what stays of each document."""
    cleaned = line_runs.without_common_lines(_table(spark, root, "documents").select("doc_id", "text"), min_docs=10)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Interleave all documents so that small sources get more than their natural share."""
    docs = _table(spark, root, "documents").select("doc_id", "source", F.length("text").alias("size"))
    volumes = mixing.source_volumes(docs, "source", F.col("size"))
    mixture = mixing.mixed(docs, mixing.smoothed_parts(volumes), F.col("size"), MIXING_BLOCK, volumes=volumes)
    return mixture.select("doc.doc_id", "doc.source", "doc.size", "block", "slot", "before")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link documents that share most of their five-word runs; keep one of each group."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents")).drop("row_key")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link vectors with a cosine of 0.9 or more; keep one of each group."""
    return embedding_groups.near_duplicates(_table(spark, root, "embeddings"), threshold=0.9)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 100 bytes that occurred before, and digest what stays of each document."""
    cut = repeated_passages.without_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest each document."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), folder,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents and mark those that exceed a context of 1024."""
    return token_counts.token_counts(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                     new_run_dir(spark, "token-counts"), CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  end_id=0, size=SEQUENCE_TOKENS)
    return packing.pack(stored(pieces, "pieces"), SEQUENCE_TOKENS)


def _scores(spark: SparkSession, root: str, model, label: str, folds: int, fold: int) -> DataFrame:
    docs = _table(spark, root, "documents")
    held = scoring.held_out(F.col("doc_id"), folds, fold)
    fitted = scoring.fit(model, docs, _table(spark, root, "labels"), label, ~held)
    return (scoring.with_score(docs.select("doc_id", "text"), fitted)
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a reader calls each document toxic."""
    return _scores(spark, root, ToxicityModel, "toxic", 4, 2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a reader calls each document good."""
    return _scores(spark, root, QualityModel, "quality", 5, 0)


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them."""
    return order_sketch_stability.compare_with_edits(_table(spark, root, "documents"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Assign all vectors to 40 clusters, and show how tight each cluster is."""
    found, centroids = centroid_clusters.clustered(_table(spark, root, "embeddings"), k=40, width=64, rounds=5, seed=2)
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(of_cluster, "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
