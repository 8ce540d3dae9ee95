"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s projections exactly once per row.

    Catalyst pushes a later filter down through projections by inlining the
    expressions it refers to.  After a long chain of staged projections that
    inlining can repeat a whole parser inside the filter, and grows the plan
    exponentially when aliases are referenced several times.  Filters are not
    pushed below a generator on its output, so passing rows through
    ``inline(array(struct(...)))`` keeps each expensive column computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
