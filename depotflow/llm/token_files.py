"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder of token files holds, per shard:

* ``<shard>.ids``: the ids of its documents one after another, unsigned
  little-endian integers of 16 bits (32 if the vocabulary needs them);
* ``<shard>.offsets``: unsigned 64-bit positions in ids, where each document
  starts, and last the end of the shard;
* ``<shard>.keys``: a Parquet file with the documents' ids in the same order;

and one Parquet table ``manifest`` with a row per shard: its order, file name,
width, number of documents and ids, and its base (the ids in all shards
before it, a prefix sum).  Documents lie in ascending order of their id.

A retried or repeated task writes files under a new name and only the names
of finished tasks reach the manifest, so a lost executor leaves at most unused
files behind.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.common import slices
from depotflow.llm.tokens import TEXTS_AT_ONCE, shared_encoder

_SHARD = "shard int, name string, width int, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", specials_as_text: bool = True) -> None:
    """Encode every text (null: empty), end it with ``end_id``, write the files.

    Repeated ids stay as separate documents next to each other; a null id comes
    first.  An empty table gives an empty manifest.  Other columns are ignored.
    Strings of special tokens are plain text unless ``specials_as_text`` is off.
    """
    key_type = docs.schema[id_col].dataType

    def write(batches):
        filesystem, root = fs.FileSystem.from_uri(folder)
        encoder = shared_encoder(tokenizer, specials_as_text)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        name, keys, ends, total = uuid.uuid4().hex, [], [0], 0
        out = None
        for batch in slices(batches, TEXTS_AT_ONCE):
            out = out or filesystem.open_output_stream(f"{root}/{name}.ids")
            keys.append(batch.column(0))
            for ids in encoder.encode(batch.column(1)):
                out.write(np.append(ids, end_id).astype(f"<u{width}").tobytes())
                total += len(ids) + 1
                ends.append(total)
        if out is None:
            return
        out.close()
        with filesystem.open_output_stream(f"{root}/{name}.offsets") as offsets:
            offsets.write(np.array(ends, "<u8").tobytes())
        pq.write_table(pa.table({"key": pa.chunked_array(keys)}), f"{root}/{name}.keys", filesystem=filesystem)
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
            "width": pa.array([width], pa.int32()), "n_docs": [len(ends) - 1], "n_ids": [total]})

    fs_, root_ = fs.FileSystem.from_uri(folder)
    fs_.create_dir(root_, recursive=True)
    ordered = (docs.select(F.col(id_col).cast(key_type), text_col)
               .repartitionByRange(F.col(id_col).asc_nulls_first())
               .sortWithinPartitions(F.col(id_col).asc_nulls_first()))
    ordered.mapInArrow(write, _SHARD).write.parquet(f"{folder}/shards")
    shards = docs.sparkSession.read.schema(_SHARD).parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    (shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit integers)."""
    manifest = spark.read.schema(_SHARD + ", base long").parquet(f"{folder}/manifest")

    def read(batches):
        filesystem, root = fs.FileSystem.from_uri(folder)
        local = isinstance(filesystem, fs.LocalFileSystem)

        def content(path, dtype):
            if local:
                return np.memmap(path, dtype, "r")
            with filesystem.open_input_file(path) as f:
                return np.frombuffer(f.read(), dtype)

        for batch in batches:
            for shard in batch.to_pylist():
                at = f"{root}/{shard['name']}"
                ids, ends = content(f"{at}.ids", f"<u{shard['width']}"), content(f"{at}.offsets", "<u8").astype("i8")
                keys = pq.read_table(f"{at}.keys", filesystem=filesystem)["key"]
                for i in range(0, len(keys), 500):
                    cut = ends[i:i + 501]
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(i, 500).combine_chunks(), pa.array(cut[:-1] + shard["base"]), pa.array(np.diff(cut)),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    n = max(1, manifest.count())
    return (manifest.repartition(n, "shard")
            .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary"))
