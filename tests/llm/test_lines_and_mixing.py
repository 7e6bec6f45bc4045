"""Line removal and source mixing against plain Python; all texts are made up for the test."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from depotflow.llm import line_runs, mixing

ID_TEXT = "doc_id long, text string, lines string"


def without_lines(texts, min_docs):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    count = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(4)
    pool = ["menu", " MENU\t", "Menu \r", "Übersicht", "übersicht", "", "  ", "a", "terms | login", " menu", "x" * 5000]
    texts = [None, "", "\n", "\n\n", "menu", "menu\n"] + ["\n".join(draw.choices(pool, k=draw.randint(1, 9))) for _ in range(60)]
    return texts + texts[-3:] + ["\n".join(["menu", "own"] * 3000)]


@pytest.mark.parametrize("min_docs", [2, 10, 30])
def test_common_lines_go(spark, odd_texts, min_docs):
    rows = [(None if i == 7 else i // 2, t, "clashing name") for i, t in enumerate(odd_texts)]
    got = line_runs.without_common_lines(spark.createDataFrame(rows, ID_TEXT), min_docs).collect()
    expected = without_lines(odd_texts, min_docs)
    assert (sorted((str(r.doc.doc_id), r.n_lines, r.n_dropped, r.kept_text) for r in got)
            == sorted((str(row[0]), *e) for row, e in zip(rows, expected)))
    assert {r.doc.lines for r in got} == {"clashing name"}


def test_runs_are_merged_and_later_batches_are_checked_against_them(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    for n in range(5):
        runs.add(spark.createDataFrame([(n, f"footer\nown {n}", "")], ID_TEXT))
    assert [len(level) for level in runs._levels] == [1, 0, 1]
    late = spark.createDataFrame([(9, "Footer\nnew", "")], ID_TEXT)
    assert line_runs.drop_lines(late, runs.common_keys(5)).first().kept_text == "new"
    assert line_runs.drop_lines(late, runs.common_keys(6)).first().n_dropped == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_runs.without_common_lines(empty).count() == 0
    assert mixing.mixed(empty, {}, F.length("text"), 100).count() == 0


def test_one_round_keeps_every_source_within_one_block():
    for parts in ({"a": 1}, {"a": 3, "b": 1}, {"a": 500, "b": 333, "c": 166, "d": 1}, dict.fromkeys("abcdefg", 1)):
        slots, total = mixing.fair_round(parts), sum(parts.values())
        assert sorted(s for own in slots.values() for s in own) == list(range(total))
        for source, own in slots.items():
            served = 0
            for t in range(total):
                served += t in own
                assert abs(served - parts[source] * (t + 1) / total) < 1


def due_blocks(blocks, parts, slots):
    """What each source is due after so many slots, if it keeps its share until it runs out."""
    due, going = {}, dict(blocks)
    while going:
        level = Fraction(slots - sum(due.values()), sum(parts[s] for s in going))
        ended = {s: n for s, n in going.items() if n <= parts[s] * level}
        if not ended:
            return due | {s: parts[s] * level for s in going}
        due |= ended
        going = {s: n for s, n in going.items() if s not in ended}
    return due


@pytest.mark.parametrize("blocks, parts", [
    ({"a": 33, "b": 10, "c": 5, "d": 1}, {"a": 400, "b": 250, "c": 200, "d": 150}),      # fewer blocks than parts
    ({"a": 90, "b": 31, "c": 8, "d": 1}, {"a": 7, "b": 5, "c": 3, "d": 2}),              # sources end in different rounds
    ({"a": 1, "b": 60}, {"a": 9, "b": 1}),
])
def test_whole_mixture_keeps_every_source_within_one_block(blocks, parts):
    at = {}
    for source, phases in mixing.schedule(blocks, parts).items():
        for first, end, slot, per_round, slots in phases:
            for n in range(end - first):
                at[slot + n // len(slots) * per_round + slots[n % len(slots)]] = source
    assert sorted(at) == list(range(sum(blocks.values())))
    served = Counter()
    for slot in range(len(at)):
        served[at[slot]] += 1
        due = due_blocks(blocks, parts, slot + 1)
        assert all(abs(served[s] - due[s]) < 1 for s in blocks)
    assert served == blocks


def test_mixture_follows_targets_and_keeps_all(spark):
    draw = random.Random(1)
    size = {None: 150, "big": 1500, "small": 300, "tiny": 1}
    rows = [(i, s, draw.randint(0, 20), "x") for i, s in enumerate(s for s, n in size.items() for _ in range(n))]
    rows += [(i, "small", None, "y") for i in range(3)]                      # repeated ids, no size
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, slot string")
    parts = {None: 1, "big": 6, "small": 2, "tiny": 1}
    got = mixing.mixed(docs, parts, F.col("n"), block=20).collect()
    assert Counter((r.doc.doc_id, r.doc.source, r.doc.n) for r in got) == Counter(r[:3] for r in rows)
    assert len({(r.slot, r.doc.source) for r in got}) == len({r.slot for r in got})  # a slot has one source
    blocks = defaultdict(set)
    for r in got:
        blocks[r.doc.source].add((r.block, r.slot))
    for own in blocks.values():
        assert [b for b, _ in sorted(own)] == [b for b, _ in sorted(own, key=lambda x: x[1])]
    volume, first = Counter(), sorted(got, key=lambda r: (r.slot, r.before))
    at = 0
    for r in first:                                                          # while none has run out
        if r.slot > 500:
            break
        volume[r.doc.source] += r.doc.n or 0
        at = r.slot + 1
    for source in (None, "big", "small"):
        # "tiny" leaves nine parts after one block; a document that starts in a block counts there as a whole
        assert abs(volume[source] / 20 - parts[source] / 9 * (at - 1)) < 2
