"""Runs, exact copies and conversation repair against brute force, on small made-up rows."""

import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from crystalsieve.llm.conversation_repair import repair_conversations
from crystalsieve.llm.exact_dedup import exact_groups, merged_runs
from crystalsieve.llm.periodic_runs import find_runs

SPACE = "[\x20\x09-\x0D]"


def words_of(text):
    return [w for w in re.split(SPACE + "+", text or "") if w]


def brute_force_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(rng):
    words = [rng.choice("abcdé") * rng.randint(1, 2) for _ in range(rng.randint(0, 50))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 7)
        words = words[:start] + [words[start:start + period][i % len(words[start:start + period])] for i in range(len(words) - start)]
    return rng.choice(["", " ", "\n\t"]) + rng.choice([" ", "\r\n", "\x0b "]).join(words) + rng.choice(["", " "])


@pytest.mark.parametrize("least", [4, 12])
def test_runs_equal_brute_force(spark, least):
    rng = random.Random(least)
    texts = [None, "", " \n", "x " * 30, "a a a a " * 8, *[looping_text(rng) for _ in range(300)]]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "b " * 20, "kept"), (3, "x " * 30, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = find_runs(docs.withColumn("source", F.lit(1)), min_words=least)
    assert found.columns == ["doc_id", "source", "runs", "collapsed"]
    got = sorted((r.doc_id if r.doc_id is not None else -1, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = []
    for doc, text, _ in rows:
        words = words_of(text)
        runs = brute_force_runs(words, least)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc if doc is not None else -1, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(want)


def test_runs_of_long_texts_and_none(spark):
    long = " ".join(f"{i} the very same phrase again and again" for i in range(30_000)) + " end" * 20_000
    row = find_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()[0]
    assert [tuple(r) for r in row.runs] == [(240_000, 20_000, 1)] and row.collapsed.endswith("again end")
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_exact_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a b", "ab", "a\nb ", "a b", "é", "é", *["common " * rng.randint(1, 2) for _ in range(200)],
             *["".join(rng.choice("ab \n") for _ in range(rng.randint(0, 6))) for _ in range(300)], "long " * 200_000]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "ab", None), (None, "only here", None), (5, "a\nb ", None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(40)
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(SPACE, "", text or ""), []).append((-len(text or ""), doc is None, doc or 0))
    expected = {}
    for same in groups.values():
        best = min(same)
        for _, none, doc in same:
            expected.setdefault(None if none else doc, []).append((None if best[1] else best[2], len(same)))
    got = exact_groups(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for row in got:
        assert (row.keep_id, row.group_size) in expected[row.doc_id]
        assert not row.kept or row.keep_id == row.doc_id
    assert exact_groups(docs.limit(0)).collect() == []


def test_merging_takes_as_many_rounds_as_the_partitions_need(spark):
    rows = spark.range(20_000).select(
        F.sha2((F.col("id") % 50).cast("string"), 256).cast("binary").alias("digest"), F.lit(1).alias("n_bytes"),
        (F.col("id") % 5000).alias("origin"), F.col("id").alias("rank"))
    got = merged_runs(rows, 5000).collect()
    assert sorted((r.best, r.size) for r in got) == [(i, 400) for i in range(50)]


def plain_repair(turns):
    """Faults and cheapest repair of one conversation, from its rows (turn, role, text)."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, faults, turns_left = set(), [], []
    for _, _, role, text in turns:
        letters = re.sub(SPACE, "", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
        turns_left.append((role, text))
    allowed = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    names = {2: "user", 3: "assistant"}

    @lru_cache(None)
    def least(i, state, inserted):
        found = [(0, "", ())] if i == len(turns_left) and state in (0, 3) else []
        following = 3 if state == 2 else 2

        def add(cost, letter, said, rest):
            if rest:
                found.append((cost + rest[0], letter + rest[1], said + rest[2]))
        if inserted < 3:
            add(5, "I", ((names[following], ""),), least(i, following, inserted + 1))
        if i < len(turns_left):
            (role, text), fault = turns_left[i], faults[i]
            add(2, "D", (), least(i + 1, state, 0))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                add(1 + extra, "R", ((names[following], text),), least(i + 1, following, 0))
                if (state, role[:1]) in allowed:
                    add(extra, "K", ((role, text),), least(i + 1, allowed[state, role[:1]], 0))
        return min(found) if found else None

    numbers = {t for known, t, _, _ in turns if known}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns_left, turns_left[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, said = least(0, 0, 0)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, list(said))


def test_repairs_equal_brute_force(spark):
    rng = random.Random(3)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "Why? ", "cut", "", " \n", None, "ok."]
    rows = [(conv if conv else None, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Number {rng.random()}.")
            for conv in range(150) for _ in range(rng.randint(1, 9))]  # made-up chat turns
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash")).repartition(4)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(turns).collect()}
    for conv in {r[0] for r in rows}:
        assert got[conv] == plain_repair([r[1:] for r in rows if r[0] == conv])
    assert repair_conversations(turns.limit(0)).collect() == []


def test_long_conversation(spark):
    turns = spark.range(40_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.lit("Turn "), "id", F.when(F.col("id") % 1000 == 999, "").otherwise(".")).alias("text"))
    row = repair_conversations(turns).collect()[0]
    # A cut-off answer before a question: both go, or both stay for 5.
    assert (row.cost, row.truncated, set(row.audit)) == (160, 40, {"K", "D"}) and row.audit.count("D") == 80
