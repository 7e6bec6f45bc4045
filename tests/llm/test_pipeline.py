"""The whole pipeline and its stages on small made-up tables."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from depotflow.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def made_up_documents():
    """Good texts of common words, bad ones of random letters; copies, a line that all share, and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeioustrnl", k=draw.randint(2, 8))) for _ in range(300)]
    rows, labels = [], []
    quality = [draw.random() < 0.7 for _ in range(240)]
    for i, good in enumerate(quality):
        text = (" ".join(draw.choices(words, k=200)) if good else
                " ".join("".join(draw.choices("qxzjkvw#%0123456789", k=12)) for _ in range(80)))
        rows.append((i, f"{text}\nall rights reserved", "en", f"s{i % 3}", len(text)))
        labels.append((i, int(good), 0))
    liked = [text for (_, text, *_), good in zip(rows, quality) if good]
    rows += [(1000 + i, text, "en", "copies", 1) for i, text in enumerate(liked[:20])]
    return rows + [(2000, None, None, None, None), (2001, "", "en", "s1", 0), (2002, "\n".join([liked[30]] * 300), "en", "s1", 1)], labels


def test_every_stage_takes_effect(spark, tmp_path):
    rows, labels = made_up_documents()
    write_tables(spark, tmp_path, rows, labels)
    root = str(tmp_path)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = stages.keep_good_texts(spark, docs, root)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns
    right = sum((i in kept) == bool(q) for i, q, _ in labels)
    assert right > 0.95 * len(labels)
    lines = stages.drop_common_lines(spark, docs, root)
    assert lines.count() == len(rows) and lines.where("text like '%all rights reserved%'").isEmpty()
    distinct = {r.doc_id for r in stages.drop_near_copies(spark, docs, root).collect()}
    assert not distinct & set(range(1000, 1020)) and set(range(240)) <= distinct
    assert (2000 in distinct) + (2001 in distinct) == 1

    packed = defaultdict(list)
    for p in corpus_pipeline.run(spark, root).collect():
        packed[p.sequence_id].append((p.offset, p.length))
        assert p.doc_id in kept and p.doc_id not in range(1000, 1020)
    for places in packed.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= stages.SEQUENCE_TOKENS


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_an_empty_table_goes_through(spark, tmp_path, labels):
    write_tables(spark, tmp_path, [], labels)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
