"""Order statistics that stay exact and distributed on groups of any size.

``exact_median`` never gathers a group's values into one buffer: it counts
each distinct value per group (a partial aggregate, so a hot group costs a
map-side combine, not a giant task), then walks the group's sorted distinct
values with a running count to find the middle ranks. Memory per group is
bounded by its number of distinct values, not its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, by: Sequence[str], value: str, alias: str = "median",
                 count_alias: str | None = None) -> DataFrame:
    """Median of ``value`` per group ``by``: the middle value, or the mean of the
    two middle values for an even count. NULL values are ignored; groups with
    only NULL values are absent from the output."""
    by = list(by)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy(*by).orderBy(value)
    ranked = hist.select(
        *by, value,
        F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
        (F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")).alias("__before"),
        F.sum("__n").over(Window.partitionBy(*by)).alias("__total"),
    )
    low_rank = F.floor((F.col("__total") + 1) / 2)
    high_rank = F.floor(F.col("__total") / 2) + 1

    def covers(rank):
        return (F.col("__before") < rank) & (F.col("__upto") >= rank)

    agg = [
        ((F.max(F.when(covers(low_rank), F.col(value)))
          + F.max(F.when(covers(high_rank), F.col(value)))) / F.lit(2.0)).alias(alias)
    ]
    if count_alias:
        agg.append(F.max("__total").alias(count_alias))
    return ranked.groupBy(*by).agg(*agg)
