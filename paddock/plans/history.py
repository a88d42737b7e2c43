"""Every version of each row of a table that is reloaded in full again and again."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.catalog import write_table


def record_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, taken: datetime.date) -> DataFrame:
    """Bring the stored history ``table`` up to date with the full ``snapshot`` of ``taken``.

    The history holds the snapshot's columns, ``valid_from`` (the first snapshot with
    these values) and ``valid_to`` (the first one without them; NULL while current).
    Snapshots are taken in date order, and an older one than the last is an error, also if the last
    one changed nothing; its date is stored in a table of its own beside the history. Taking the
    last one again changes nothing. Returns the stored history.
    """
    columns = snapshot.columns
    date = F.lit(taken).cast("date")
    new = snapshot.select("*", date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    dates = f"{table}_last_snapshot"
    taken_now = spark.createDataFrame([(taken,)], "taken DATE")
    if not spark.catalog.tableExists(table):
        write_table(new, table)
        write_table(taken_now, dates)
        return spark.table(table)

    history = spark.table(table)
    if spark.catalog.tableExists(dates):
        last = spark.table(dates).first()["taken"]
    else:
        last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if last and taken < last:
        raise ValueError(f"{table} already holds the snapshot of {last}, later than {taken}")
    current = history.where(F.col("valid_to").isNull()).alias("old")
    same = [F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")) for c in columns]
    both = current.join(new.alias("new"), same, "full_outer")
    gone = F.col("new.valid_from").isNull()
    updated = both.select(
        *[F.coalesce(f"old.`{c}`", f"new.`{c}`").alias(c) for c in columns],
        F.coalesce("old.valid_from", "new.valid_from").alias("valid_from"),
        F.when(gone, date).alias("valid_to"),
    )
    write_table(history.where(F.col("valid_to").isNotNull()).unionByName(updated), table)
    write_table(taken_now, dates)
    return spark.table(table)
