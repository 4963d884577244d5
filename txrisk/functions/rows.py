"""Row selection on conditions over expensive derived columns.

A ``filter`` on a column computed by a projection is pushed below that
projection, and Catalyst substitutes the column's full definition into the
condition.  When the definition parses text (JSON bodies, regular
expressions), the parse then runs once in the condition, once more in the
projection, and once for every branch of a ``CASE WHEN`` that refers to it.
``keep_where`` selects rows with a generator instead: a row is kept by
exploding a one-element array, dropped by exploding null.  Generators are not
filters, so the condition is evaluated once, on the already computed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, evaluated after ``df``'s projections."""
    marker = "_keep_row"
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker)).drop(marker)
