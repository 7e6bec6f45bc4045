"""Fingerprints whose likeness follows the edit distance of texts.

Order min-hashing: a text is seen as its runs of ``K`` characters, each
numbered by how often it has occurred before.  Every one of ``SAMPLES`` hash
functions picks the two runs with the smallest values, puts them back into
text order and hashes the pair.  Two texts agree in a sample when they share
both runs in the same order, so moved passages count as changes, unlike with
plain min-hashing.  A fingerprint is the list of these hashes, 16 bits each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.llm.common import slices

K = 8
SAMPLES = 64
_BLOCK = 1 << 14
_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, SAMPLES, np.uint32)
_M1, _M2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _numbered_runs(text: str) -> np.ndarray:
    """A hash for each run of K characters together with its occurrence number."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(codes) < K:
        codes = np.concatenate([codes + np.uint64(1), np.zeros(K - len(codes), np.uint64)])
    runs = len(codes) - K + 1
    h = np.zeros(runs, np.uint64)
    for i in range(K):
        h = h * _STEP + codes[i:i + runs]
    h = _mixed(h)
    order = np.argsort(h, kind="stable")
    ranked = h[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(runs)
    occurrence = np.empty(runs, np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(occurrence > 0, _mixed(h + occurrence * _STEP), h)


def fingerprint(text: str | None) -> np.ndarray:
    """The ``SAMPLES`` 16-bit hashes of a text; null counts as empty."""
    h = _numbered_runs(text or "")
    short, rows = (h >> np.uint64(32)).astype(np.uint32), np.arange(SAMPLES)
    values, places = [], []
    for start in range(0, len(h), _BLOCK):
        block = short[None, start:start + _BLOCK] * _FACTORS[:, None] + _SHIFTS[:, None]
        for _ in range(min(2, block.shape[1])):
            at = block.argmin(1)
            values.append(block[rows, at].astype(np.uint64))
            places.append(at + start)
            block[rows, at] = 0xFFFFFFFF
    two = np.argsort(np.array(values), axis=0, kind="stable")[:2]
    chosen = np.sort(np.array(places)[two, rows], axis=0)
    return (_mixed(h[chosen[0]] * _M1 + h[chosen[-1]]) >> np.uint64(48)).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of samples in which two fingerprints agree (0 to 1)."""
    return float((a == b).mean())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``fingerprint`` in hexadecimal digits."""
    def sketch(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t).tobytes().hex() for t in batch.column(1).to_pylist()], pa.string())],
                ["doc_id", "fingerprint"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sketch, f"doc_id {key}, fingerprint string")
