"""Properties: any bytes parse without failing the job, and every file gets exactly one outcome."""

from hypothesis import given, settings, strategies as st

from crystalsieve.operators.structures import parse_structures, split_outcomes
from tests.test_cif_parse import DIALECT_A, DIALECT_B, DIALECT_C, DIALECT_D

SAMPLES = [DIALECT_A.encode(), DIALECT_B.encode(), DIALECT_C.encode(), DIALECT_D.encode()]


def _mutations():
    cut = st.tuples(st.sampled_from(SAMPLES), st.integers(0, 2000)).map(lambda t: t[0][: t[1]])
    spliced = st.tuples(st.sampled_from(SAMPLES), st.binary(max_size=40), st.integers(0, 1500)).map(
        lambda t: t[0][: t[2]] + t[1] + t[0][t[2]:])
    return st.one_of(st.binary(max_size=300), cut, spliced)


@settings(max_examples=5, deadline=None)
@given(st.lists(_mutations(), min_size=1, max_size=25))
def test_arbitrary_bytes_never_fail_and_split_exactly_once(spark, contents):
    # Made-up, deliberately corrupted file contents for the test.
    rows = [(f"X/run/f{i}.cif", bytearray(c), len(c)) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "path string, content binary, size_bytes bigint")
    outcomes = split_outcomes(parse_structures(df)).collect()
    assert len(outcomes) == len(rows)
    assert {r["path"] for r in outcomes} == {r[0] for r in rows}
    for r in outcomes:
        assert (r["outcome"] == "ok") == (r["reason"] is None)
