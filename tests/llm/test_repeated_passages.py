"""Passage removal against a table of all strings seen; the texts are made up for the test."""

import os
import random

import pytest

from depotflow.llm.repeated_passages import without_repeated_passages


def cut(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), kept, sum(g > before for g, before in zip(gone, b"\0" + gone))))
    return out


def check(spark, rows, batches):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, at int")
    got = without_repeated_passages(docs, batches).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] is not None, r[1] or "")))
    assert (sorted((str(r.doc_id), r.n_bytes, bytes(r.kept), len(r.spans)) for r in got)
            == sorted((str(i), *e) for (i, _), e in zip(ordered, cut([t for _, t in ordered]))))


def odd_texts():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeé\n", k=draw.randint(1, 9))) for _ in range(400)]
    passages = [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(12)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "b" * 700, "ab" * 300, "b" * 350 + "c" + "b" * 350]
    for _ in range(120):
        parts = [draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choices(words, k=draw.randint(1, 50)))
                 for _ in range(draw.randint(1, 6))]
        whole = "".join(parts)
        texts.append(whole[draw.randint(0, 30):])
    return texts + texts[-4:] + [passages[0] * 40]


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_odd_texts(spark, batches):
    texts = odd_texts()
    random.Random(batches).shuffle(texts)
    check(spark, [(3 * i - 50, t) for i, t in enumerate(texts)], batches)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    texts = odd_texts()[:60]
    check(spark, [(None if i % 9 == 0 else i // 3, t) for i, t in enumerate(texts)], 2)
    check(spark, [], 2)


def test_given_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    check(spark, [(r.doc_id, r.text) for r in table.collect()], 2)
