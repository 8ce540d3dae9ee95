"""Similarity operators against brute force, on small rows that the tests make up."""

import random

import numpy as np
import pytest

from crystalsieve.llm import jaccard_join, multiset_hash
from crystalsieve.llm.nearest_neighbours import nearest_neighbours


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def near_copies(seed, families=12, copies=14):
    """Made-up texts: families of edited copies, some with a passage that all families share."""
    r = random.Random(seed)
    shared = " ".join(f"common{i}" for i in range(55))
    rows = [(9000, None), (9001, ""), (9002, " \n"), (9003, "two words"), (9004, "TWO\twords"), (9005, "two"), (9006, "x " * 3000)]
    for f in range(families):
        words = [f"w{r.randrange(10 ** 6)}" for _ in range(r.choice([6, 30, 90, 300]))]
        for c in range(copies):
            edited = list(words)
            for _ in range(r.randrange(1 + len(words) // 25)):
                edited[r.randrange(len(edited))] = f"e{r.randrange(10 ** 6)}"
            rows.append((f * 100 + c, " ".join(edited) + (" " + shared if c % 2 else "")))
    return rows


def expected_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    return {(i, len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("width, percent, task", [(4, 85, 1_000_000), (5, 80, 500)])
def test_components_match_brute_force(spark, monkeypatch, width, percent, task):
    """Also where families exceed a task and are cut again and dealt into blocks."""
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task)
    rows = near_copies(width)
    got = jaccard_join.jaccard_components(documents(spark, rows), width, percent).collect()
    assert {tuple(r) for r in got} == expected_components(rows, width, percent)


def test_one_document_of_each_group_stays(spark):
    rows = near_copies(3, families=4)
    kept = {r["doc_id"] for r in jaccard_join.one_of_each(documents(spark, rows)).collect()}
    assert kept == {c for _, _, c in expected_components(rows, 5, 80)}


def test_one_document_stays_where_ids_are_null_or_repeated(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "four five six"), (2, "seven eight"), (None, "one two three"),
            (None, "nine ten"), (None, "nine ten"), (None, "eleven"), (3, None)]
    kept = jaccard_join.one_of_each(documents(spark, rows)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [
        (1, "one two three"), (2, "four five six"), (2, "seven eight"), (None, "nine ten"), (None, "eleven"), (3, None)]))


def test_components_of_empty_table(spark):
    assert jaccard_join.jaccard_components(documents(spark, [])).collect() == []


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = {i: r.normal(size=8) for i in range(300)}
    vectors[7] = vectors[3]  # a tie
    vectors[11] = vectors[10] * 1e-30
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    unusable = [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] + [1.0] * 7), (504, [None] + [1.0] * 7), (505, [1.0, 2.0])]
    df = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>")
    got = {(x["query_id"], x["rank"]): (x["vec_id"], x["score"]) for x in nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=5).collect()}
    assert len(got) == 6 * 5
    for q in range(0, 300, 50):
        cosine = {i: v @ vectors[q] / np.linalg.norm(v) / np.linalg.norm(vectors[q]) for i, v in vectors.items() if i != q}
        for rank, i in enumerate(sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:5], 1):
            assert got[q, rank][0] == i and got[q, rank][1] == pytest.approx(cosine[i], abs=1e-12)


def test_repeated_ids_take_one_place(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)]
    df = spark.createDataFrame(rows + rows[:3] * 4 + [(7, [1.0, 0.01])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 7), (0, 2, 1), (0, 3, 2), (0, 4, 3), (0, 5, 4)]


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in nearest_neighbours(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1)]


def test_fingerprints_ignore_paragraph_order_only(spark):
    rows = [(1, "one two\nthree four\nfive"), (2, "five\none two\nthree four"), (3, "one two\nthree four\nfive."), (4, None), (5, ""), (6, "one two\nthree four\nfive\nfive")]
    got = {r["doc_id"]: r["fingerprint"] for r in multiset_hash.fingerprints(documents(spark, rows)).collect()}
    assert got[1] == got[2] and got[4] == got[5]
    assert len(set(got.values())) == 4


def test_fingerprints_add_up(spark):
    """Rows that share an id are one document: adding a paragraph later gives the same fingerprint."""
    rows = [(1, "a b c\nd e f"), (2, "a b c"), (2, "d e f")]
    got = {r["doc_id"]: r["fingerprint"] for r in multiset_hash.fingerprints(documents(spark, rows)).collect()}
    assert got[1] == got[2]


def test_edits_are_near_and_other_documents_far(spark):
    r = random.Random(2)
    rows = [(3 * i, "\n".join(" ".join(f"w{r.randrange(5000)}" for _ in range(40)) for _ in range(5))) for i in range(40)] + [(1, None), (2, "x")]
    got = multiset_hash.compare_with_edits(documents(spark, rows)).collect()
    text = dict(rows)
    order = sorted(text)
    assert len(got) == len(rows)
    for x in got:
        assert x["n_chars"] == len(text[x["doc_id"]] or "")
        if x["doc_id"] > 2:
            assert x["near_edited"] > 0.5 > x["near_next"]
    assert order[0] == 0


def test_only_few_members_are_broadcast(spark):
    """A broadcast passes through the driver's memory, so a table that grows with the corpus is joined by a shuffle."""
    texts = spark.createDataFrame([(1, "made up")], "id long, text string")
    hinted = lambda n: "strategy=broadcast" in jaccard_join._with_texts(spark.range(n), texts)._jdf.queryExecution().analyzed().toString()
    assert hinted(1000) and not hinted(900_000)
