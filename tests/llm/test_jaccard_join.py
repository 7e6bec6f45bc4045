"""The similarity join against all pairs; the texts are made up for the test."""

import os
import random
from itertools import combinations

import pytest
from graphs import smallest_reachable

from depotflow.llm import jaccard_join


def runs(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts, threshold):
    sets = {i: runs(t) for i, t in texts.items()}
    return [(a, b) for a, b in combinations(texts, 2)
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]


def check(spark, texts, threshold=0.8, extra=None):
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node int")
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs, threshold).collect()}
    pairs = all_pairs(texts, threshold)
    label = smallest_reachable(texts, pairs)
    links = dict.fromkeys(texts, 0)
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    assert {i: r.n_links for i, r in got.items()} == links
    assert {i: r.class_id for i, r in got.items()} == label
    assert {i for i, r in got.items() if r.kept} == set(label.values())
    return pairs


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10 ** 6)}"
    return " ".join(words)


def test_odd_and_near_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)             # the large group is compared in many cells
    monkeypatch.setattr(jaccard_join, "LEAF", 8)
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three four five", "x" * 9000, "x" * 9000 + "y"]
    passage = [f"p{i}" for i in range(12)]
    for group in range(30):
        base = [f"g{group}_{i}" for i in range(draw.randint(20, 300))] + passage
        texts += [edited(draw, base, draw.randint(0, len(base) // 40)) for _ in range(draw.randint(1, 6))]
    base = [f"large{i}" for i in range(400)]
    texts += [edited(draw, base, draw.randint(0, 9)) for _ in range(90)] + [" ".join(base)] * 20
    texts += [" ".join(f"long{i % 7000}" for i in range(30_000))] * 2
    assert len(check(spark, dict(enumerate(texts)))) > 2000


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    assert check(spark, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


@pytest.mark.parametrize("texts", [[], [(None, "a b"), (None, "a b"), (4, "a b"), (4, "c"), (5, None)]])
def test_empty_table_null_and_repeated_ids(spark, texts):
    got = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert (sorted((str(r.doc_id), str(r.class_id), r.n_links, r.kept) for r in got)
            == ([("4", "4", 0, True), ("4", "4", 2, True), ("5", "5", 0, True), ("None", "4", 2, False), ("None", "4", 2, False)]
                if texts else []))
