"""Shares, categories and the export round trip."""

from pyspark.sql import functions as F

from crystalsieve.functions.text import share_percent
from crystalsieve.operators import diagnose
from crystalsieve.operators.structures import parse_structures
from crystalsieve.plans.jobs import export_cif
from tests.test_cif_parse import DIALECT_A, DIALECT_B, DIALECT_C


def test_share_rounds_half_up(spark):
    df = spark.createDataFrame([(21693, 21844), (76, 21844), (75, 21844), (1, 8), (0, 3)], "n long, t long")
    got = [r[0] for r in df.select(share_percent(F.col("n"), F.col("t"))).collect()]
    assert got == [99.31, 0.35, 0.34, 12.5, 0.0]


def test_category_precedence(spark):
    # Made-up failure rows for the test.
    rows = [(None, False, "No structures"), (0, True, "no structures"), (10, True, "x"),
            (10, False, "  no STRUCTURES could be parsed"), (10, False, "model failed")]
    df = spark.createDataFrame(rows, "size long, flagged boolean, message string")
    got = [r[0] for r in df.select(diagnose.category_of(F.col("size"), F.col("flagged"), F.col("message"))).collect()]
    assert got == ["missing_file", "empty_file", "crystallm_postprocess_failed", "no_structures_parsed", "other"]


def test_export_then_parse_is_identity(spark):
    files = [("A/a.cif", DIALECT_A), ("B/b.cif", DIALECT_B), ("C/c.cif", DIALECT_C)]
    df = spark.createDataFrame([(p, bytearray(t.encode()), len(t)) for p, t in files],
                               "path string, content binary, size_bytes bigint")
    first = parse_structures(df)
    text = export_cif(first).select("path", F.encode("cif_text", "UTF-8").alias("content"),
                                    F.length("cif_text").cast("long").alias("size_bytes"))
    again = {r["path"]: r for r in parse_structures(text).collect()}
    for r in first.collect():
        s = again[r["path"]]
        assert s["ok"]
        for f in ("a", "b", "c", "alpha", "beta", "gamma", "space_group", "symops"):
            assert s[f] == r[f]
        assert [tuple(x) for x in s["sites"]] == [tuple(x) for x in r["sites"]]


def test_gcd_matches_python_including_worst_cases(spark):
    import math
    import random
    from crystalsieve.operators.chemistry import _gcd
    rng = random.Random(7)
    pairs = [(0, 5), (5, 0), (1, 1), (12, 18), (832040, 514229), (2147483647, 1836311903), (288000, 192)]
    pairs += [(rng.randint(0, 10 ** 6), rng.randint(1, 10 ** 6)) for _ in range(200)]
    df = spark.createDataFrame(pairs, "a int, b int")
    got = [r[0] for r in df.select(_gcd(F.col("a"), F.col("b"))).collect()]
    assert got == [math.gcd(a, b) for a, b in pairs]
