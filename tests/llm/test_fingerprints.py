"""Fingerprints of documents and their edited versions against a plain Python version."""

import hashlib
import math
import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from crystalsieve.llm import multiset_hash


def spark_hash(*values):
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<i", v), seed=seed)
    return seed


def plain_lanes(text):
    exact = [sum(spark_hash(p, i) for p in text.split("\n")) % multiset_hash.EXACT_MODULUS for i in range(multiset_hash.EXACT_LANES)]
    lanes = [0] * (multiset_hash.HASHES * multiset_hash.SHIFTS * 3)
    for paragraph in text.split("\n"):
        words = paragraph.split(" ")
        for a, b in zip(words, [*words[1:], None]):
            for i in range(multiset_hash.HASHES):
                h = spark_hash(a, b, i)
                for shift in range(multiset_hash.SHIFTS):
                    for k in range(3):
                        lanes[(i * multiset_hash.SHIFTS + shift) * 3 + k] += 2 * (h >> shift + multiset_hash.SHIFTS * k & 1) - 1
    return exact, lanes


def plain_text(exact, lanes):
    return "".join(f"{x:010x}" for x in exact) + "".join(f"{x % multiset_hash.LIKENESS_MODULUS:05x}" for x in lanes)


def plain_likeness(a, b):
    if a[0] == b[0]:
        return 1.0
    dot = lambda x, y: float(sum(p * q for p, q in zip(x, y)))
    return max(0.0, min(1.0, dot(a[1], b[1]) / (math.sqrt(dot(a[1], a[1])) * math.sqrt(dot(b[1], b[1])))))


@pytest.mark.parametrize("partitions", [1, 4])
def test_edits_equal_plain_python(spark, partitions):
    rng = random.Random(partitions)
    text = lambda: rng.choice([" ", "\n", ", "]).join(rng.choice(["one", "two", "three", "é", "漢字", ""]) for _ in range(rng.randint(0, 40)))
    rows = [(rng.choice([i, i, 7]), text()) for i in rng.sample(range(-500, 500), 200)] + [(7, "same\nrow"), (7, "same\nrow"), (None, "no id"), (None, None), (9999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("range", F.lit("clash")).repartition(partitions)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    order = sorted((d is not None, d or 0, signed(spark_hash(t or "")), t or "") for d, t in rows)
    want = []
    for i, (known, doc, _, text) in enumerate(order):
        after, cut = order[(i + 1) % len(order)][3], len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        own, changed, following = map(plain_lanes, (text, edited, after))
        want.append((doc if known else None, len(text), hashlib.sha256(edited.encode()).hexdigest(), plain_text(*own), plain_text(*changed),
                     round(plain_likeness(own, changed), 9), round(plain_likeness(own, following), 9)))
    got = [(*r[:5], round(r[5], 9), round(r[6], 9)) for r in multiset_hash.compare_with_edits(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_document_and_none(spark):
    one = multiset_hash.compare_with_edits(spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")).collect()
    assert [(r.n_chars, r.edited_sha256, r.near_next) for r in one] == [(8, hashlib.sha256(b"abcdefab").hexdigest(), 1.0)]
    assert multiset_hash.compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert multiset_hash.compare_with_edits(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 1
