"""Token counts of texts, each different text being encoded once and never again.

A cache table holds the number of tokens by the digest of a text and that of the
tokenizer file, so another version of the tokenizer starts from nothing.  Texts that
the cache lacks are reduced to distinct ones and encoded, and their counts appended;
then every document takes its count from the cache.  Only digests are joined, unless
so many texts are missing that they have to be gathered by digest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import slices, stored
from depotflow.llm.tokens import TEXTS_AT_ONCE, shared_encoder
from depotflow.sources.sinks import read_parquet

_ENTRY = "content binary, n_tokens long"


def normalised(text: Column) -> Column:
    """The text as it is counted: null is empty; anything else could change the count."""
    return F.coalesce(text, F.lit(""))


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


class TokenCountCache:
    """Stored counts of one tokenizer version, in a folder that all executors share.

    Runs may append at the same time: the same text may then be stored twice, always
    with the same count, and is read once.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str):
        self._spark, self._tokenizer = spark, tokenizer
        self.path = f"{folder}/tokenizer={tokenizer_version(tokenizer)}"

    def counts(self) -> DataFrame:
        """``content`` (a text's digest) and ``n_tokens``."""
        return read_parquet(self._spark, self.path, _ENTRY).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def add(self, texts: DataFrame) -> None:
        """Encode the distinct texts (``content``, ``text``) that are not stored yet, and append their counts."""
        missing = stored(texts.select("content").distinct().join(self.counts(), "content", "left_anti"), "uncounted")
        tokenizer = self._tokenizer

        def count(batches):
            encoder = shared_encoder(tokenizer, specials_as_text=False)
            for batch in slices(batches, TEXTS_AT_ONCE):
                n = [len(ids) for ids in encoder.encode(batch["text"])]
                yield pa.RecordBatch.from_arrays([batch["content"], pa.array(n, pa.int64())], ["content", "n_tokens"])

        # Copies are dropped before texts are sent anywhere; they all equal their minimum.
        once = texts.groupBy("content").agg(F.min("text").alias("text")).join(missing, "content", "left_semi")
        once.select("content", "text").mapInArrow(count, _ENTRY).write.mode("append").parquet(self.path)


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Texts are encoded whole, without begin or end tokens; the string of a special token
    counts as the tokenizer counts it by default.  A null text is an empty one.  Rows with
    the same or a null id are counted one by one.  ``cache`` is the folder of the stored
    counts, which this call extends.
    """
    text = normalised(F.col(text_col))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    store = TokenCountCache(docs.sparkSession, cache, tokenizer)
    store.add(docs.select(digest.alias("content"), text.alias("text")))
    sizes = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("content"))
    # Joined as a table of its own, so that Spark can split the rows of a text with very many copies.
    return (sizes.join(stored(store.counts(), "token-counts"), "content")
            .select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
