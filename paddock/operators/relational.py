"""Generic relational building blocks: dimension lookups and latest-snapshot
selection. Nothing here knows about racing.

Join strategy is left to the planner on purpose. A dimension that Spark can
measure as small (file statistics under ``spark.sql.autoBroadcastJoinThreshold``,
or the real shuffle size under adaptive execution) is broadcast; a dimension
that grows with the data (races, drivers) falls back to a shuffle join, and
adaptive skew handling splits hot fact keys. No broadcast hint is forced on a
table whose size is not bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__lookup_key"


@dataclass(frozen=True)
class Lookup:
    """Which dimension to look up, on which key, and which labels it adds.

    ``labels`` maps each output column name to a dimension column name or a
    function returning a Column expression over the dimension.
    """

    dimension: str
    key: str
    labels: dict[str, str | Callable[[], Column]] = field(default_factory=dict)
    dim_key: str | None = None


def lookup(fact: DataFrame, dim: DataFrame, key: str, labels: dict[str, str | Column | Callable[[], Column]],
           dim_key: str | None = None) -> DataFrame:
    """Left equi-join of ``fact`` to the label columns of ``dim`` on ``key``.

    Fact rows whose key is NULL or unmatched keep NULL labels; a dimension key
    that appears twice repeats the fact row, as a left join does. The output
    keeps the fact's columns in their order, followed by the labels.
    """
    dim_key = dim_key or key
    exprs = [F.col(dim_key).alias(_KEY)]
    for name, expr in labels.items():
        if isinstance(expr, str):
            expr = F.col(expr)
        elif callable(expr) and not isinstance(expr, Column):
            expr = expr()
        exprs.append(expr.alias(name))
    narrow = dim.select(*exprs)
    joined = fact.join(narrow, fact[key] == narrow[_KEY], "left")
    return joined.select(*[fact[c] for c in fact.columns], *[narrow[n] for n in labels])


def latest_snapshot(df: DataFrame, order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the greatest value in ``df``.

    The greatest value is an uncorrelated scalar subquery, so Spark evaluates
    it once and pushes the resulting literal into the outer filter; nothing is
    collected to the driver. Empty input or only NULL values give no rows.
    """
    greatest = df.agg(F.max(order_col)).scalar()
    return df.where(F.col(order_col) == greatest)


def latest_snapshot_per_group(df: DataFrame, order_col: str, by: Sequence[str]) -> DataFrame:
    """Every row whose ``order_col`` equals the greatest value within its group.

    Written as a partial aggregate plus a left semi join: the aggregate output
    has one row per group, so it stays small and skew in a group costs only a
    map-side combine. Rows with a NULL group key or NULL ``order_col`` never
    match. The input's column order is kept.
    """
    by = list(by)
    tops = df.groupBy(*by).agg(F.max(order_col).alias(order_col))
    cond = [df[c] == tops[c] for c in [*by, order_col]]
    return df.join(tops, cond, "left_semi").select(*df.columns)


def latest_before(events: DataFrame, states: DataFrame, by: Sequence[str], at: str, tie: str,
                  values: Sequence[str]) -> DataFrame:
    """Each row of ``events`` with the ``values`` of the last state of its group strictly before it.

    Both sides have the columns ``by`` and the time ``at`` (any type that can be ordered). Of states at one
    time, the one with the greatest ``tie`` counts. Events without an earlier state keep a NULL ``state``;
    otherwise it is a struct of the values. Both sides are sorted together once, so the work does not grow
    with the number of states before an event.
    """
    by = list(by)
    kind = states.select(F.struct(*values).alias("state")).schema["state"].dataType
    rows = events.select(*by, at, F.struct(*events.columns).alias("event"), F.lit(None).cast(kind).alias("state"), F.lit(None).alias("tie"))
    known = states.select(*by, at, F.lit(None).alias("event"), F.struct(*values).alias("state"), F.col(tie).alias("tie"))
    # an event comes before the states of its own time
    order = Window.partitionBy(*by).orderBy(at, F.col("event").isNull(), "tie")
    last = F.last("state", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.unionByName(known).withColumn("state", last).where(F.col("event").isNotNull()).select("event.*", "state")
