"""Held-out accuracy of the text scores; fingerprints of edited texts."""

import hashlib
import os

import pytest

from depotflow.llm import order_sketch, queries, scoring
from depotflow.llm.order_sketch import fingerprint, likeness
from depotflow.llm.order_sketch_stability import compare_with_edits
from depotflow.llm.quality import QualityModel
from depotflow.llm.toxicity import ToxicityModel


@pytest.mark.parametrize("query, label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_scores_rank_held_out_labels(spark, query, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    scored = query(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    high, low = ([r.score for r in rows if r[label] == side] for side in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low))
    assert wins > 0.9, wins


def test_fingerprints_follow_edits(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in queries.fingerprint_stability(spark, folder).collect()}
    assert set(got) == set(texts)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc], len(texts[doc]) // 3
        edited = text[:len(text) - cut] + texts[following][:cut]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc].near_next == likeness(fingerprint(text), fingerprint(texts[following]))
    assert sum(r.near_edited > r.near_next for r in got.values()) > 0.95 * len(got)


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_odd_texts_get_a_score(spark, model):
    # Made-up labels and texts: nulls, no text, a very long one, repeated and missing ids, a column named like the score.
    texts = [None, "", " ", "x" * 300_000, "word " * 100_000, "漢字 кириллица", "you are an idiot"] * 3
    fitted = model(["good day to all of you", "you idiot", None, ""] * 20, [0, 1, 0, 0] * 20)
    docs = spark.createDataFrame([(i % 4 or None, t, 7.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = scoring.with_score(docs, fitted).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    of_text = {r.text: r.score for r in rows}
    assert all(r.score == of_text[r.text] for r in rows) and of_text[None] == of_text[""]
    assert scoring.with_score(docs.limit(0), fitted).count() == 0
    untrained = model([], [])
    assert [0 <= s <= 1 for s in untrained.score(["text", None])] == [True, True]


def test_fingerprints_equal_a_plain_reading(spark):
    """Pick the two numbered runs with the smallest values one by one, as the module describes it."""
    def mix(x):
        x = (x ^ x >> 30) * int(order_sketch._M1) % 2 ** 64
        x = (x ^ x >> 27) * int(order_sketch._M2) % 2 ** 64
        return x ^ x >> 31

    def plain(text):
        codes, step, seen, runs = [ord(c) for c in text], int(order_sketch._STEP), {}, []
        for i in range(len(codes) - order_sketch.K + 1):
            h = 0
            for c in codes[i:i + order_sketch.K]:
                h = (h * step + c) % 2 ** 64
            h = mix(h)
            n = seen[h] = seen.get(h, -1) + 1
            runs.append(mix((h + n * step) % 2 ** 64) if n else h)
        out = []
        for factor, shift in zip(order_sketch._FACTORS.tolist(), order_sketch._SHIFTS.tolist()):
            values = [((h >> 32) * factor + shift) % 2 ** 32 for h in runs]
            a, b = sorted(sorted(range(len(runs)), key=lambda i: (values[i], i))[:2])
            out.append(mix((runs[a] * int(order_sketch._M1) + runs[b]) % 2 ** 64) >> 48)
        return out

    for text in ("the quick brown fox jumps over the lazy dog", "abababababababab" * 3, "Größe é 漢字 12345 \n\n x"):
        assert fingerprint(text).tolist() == plain(text)


def test_fingerprints_of_odd_rows(spark):
    # Made-up rows: repeated and missing ids, null and empty texts, one very long text.
    rows = [(1, "a"), (1, None), (None, ""), (3, "long text " * 50_000), (3, "long text " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int").repartition(3)
    got = compare_with_edits(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in got) == sorted((str(i), len(t or "")) for i, t in rows)
    assert compare_with_edits(docs.limit(0)).count() == 0
