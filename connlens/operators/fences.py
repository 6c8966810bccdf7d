"""Plan boundaries that keep Catalyst from copying expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame) -> DataFrame:
    """The same rows, passed through a one-row generator.

    Catalyst pushes filters below projections and aggregations by copying the
    projected expressions into the predicate. For decoded columns that would copy the
    field regex and time parsing into every filter on them (many times over, as the
    decode stages nest); for a shared aggregate it would give each consumer its own
    copy of the aggregation. Filters cannot pass a generator, so after this they test
    the computed columns and consumers share one subtree. The generator runs in the
    same codegen stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
