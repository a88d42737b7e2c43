"""What the source tables leave undeclared: which columns refer to which table, and what identifies a row."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalar import missing_to_null
from paddock.session import ensure_checkpoint_dir

_COMPARABLE = ("tinyint", "smallint", "int", "bigint", "string")


def _value_counts(name: str, df: DataFrame) -> DataFrame:
    """How often each value occurs in each whole-number or text column; missing values are NULL."""
    columns = [c for c, kind in df.dtypes if kind in _COMPARABLE]
    values = [F.struct(F.lit(c).alias("column_name"), missing_to_null(F.col(f"`{c}`").cast("string")).alias("value")) for c in columns]
    counts = df.select(F.inline(F.array(*values))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.lit(name).alias("table_name"), "column_name", "value", "rows")


def foreign_key_discovery(tables: dict[str, DataFrame], least_share: float = 0.95) -> DataFrame:
    """Columns whose values are nearly all found in a key of another table.

    A key has neither missing nor repeated values. Each table is read once to count its values
    per column. All counts are then grouped by value, so one shuffle brings together every column
    that holds a value, and no two tables are ever joined. A group has at most one row per column.

    ``matched`` is the share of a column's filled rows that hold a value of the key; columns without
    any filled row are left out.
    """
    sources = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(sources)
    column = ["table_name", "column_name"]
    counts = reduce(DataFrame.unionByName, [_value_counts(name, df) for name, df in tables.items()]).checkpoint()
    filled = F.col("value").isNotNull()
    columns = counts.groupBy(*column).agg(
        F.sum(F.when(filled, F.col("rows"))).alias("filled"),
        (F.bool_and(filled) & (F.max("rows") == 1)).alias("is_key"),
    )
    holders = counts.where(filled).join(columns, column).groupBy("value").agg(
        F.collect_list(F.struct(*column, "rows", "filled")).alias("columns"),
        F.collect_list(F.when(F.col("is_key"), F.struct(*column))).alias("keys"),
    )
    pairs = holders.select(F.inline("columns"), "keys").withColumn("key", F.explode("keys")).where("key.table_name != table_name")
    return (
        pairs.groupBy(*column, F.col("key.table_name").alias("ref_table"), F.col("key.column_name").alias("ref_column"))
        .agg((F.sum("rows") / F.max("filled")).alias("matched"))
        .where(F.col("matched") >= least_share)
        .select("*", (F.col("column_name") == F.col("ref_column")).alias("same_name"))
    )


def _is_key(df: DataFrame, columns: tuple[str, ...]) -> bool:
    """Whether no two different rows of ``df`` agree in ``columns``; copies of a row count once."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    # rows that agree in the columns are copies if the checksums of all their other values are equal
    rest = F.xxhash64(*[part for value in others for part in (value, value.isNull())]) if others else F.lit(0)
    own = df.select(*[F.col(f"`{c}`").alias(f"k{n}") for n, c in enumerate(columns)], rest.alias("rest"))
    groups = own.groupBy(*own.columns[:-1]).agg(F.min("rest").alias("least"), F.max("rest").alias("greatest"))
    return groups.where("least != greatest").isEmpty()


def _without_repeats(df: DataFrame, sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Those sets of columns in which no two different rows of ``df`` agree, found in one pass."""
    values = {c: F.col(f"`{c}`") for c in df.columns}

    def marks(columns, *start):
        return F.xxhash64(*start, *[part for c in columns for part in (values[c], values[c].isNull())])

    # two checksums with different starts: rows that agree in both are equal
    sums = [F.struct(F.lit(n).alias("set"), marks(own).alias("a"), marks(own, F.lit("b")).alias("b")) for n, own in enumerate(sets)]
    rows = df.select(F.array(*sums).alias("sums"), marks(df.columns).alias("row")).select(F.inline("sums"), "row")
    repeats = rows.groupBy("set", "a", "b").agg(F.min("row").alias("least"), F.max("row").alias("greatest")).where("least != greatest")
    repeated = {row["set"] for row in repeats.select("set").distinct().collect()}
    return [own for n, own in enumerate(sets) if n not in repeated]


def smallest_keys(df: DataFrame, probe_rows: int = 2_000, sets_at_once: int = 200, sample_rows: int = 500_000) -> list[tuple[str, ...]]:
    """Single columns that identify a row of ``df``, then the smallest sets of the others that do.

    Copies of a row count once. Sets of other columns are tried by size, and only the first size that has a
    key is returned. Each set is first tried on ``probe_rows`` rows, then on about ``sample_rows``: a set that
    repeats there is no key, so hardly any but the keys are left to be tried on the whole table. That is done
    one set at a time and shuffles only the set's own values and a checksum.
    """
    ensure_checkpoint_dir(df.sparkSession)
    probe = df.limit(probe_rows).checkpoint()
    total = df.count()
    samples = [probe]
    if total > sample_rows:
        samples.append(df.sample(sample_rows / total, seed=1).checkpoint())

    def batches(sets: list[tuple[str, ...]]) -> list[list[tuple[str, ...]]]:
        return [sets[n : n + sets_at_once] for n in range(0, len(sets), sets_at_once)]

    def likely(sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        for part in samples:
            sets = [own for batch in batches(sets) for own in _without_repeats(part, batch)]
        return sets

    def confirmed(sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        if total > sample_rows:
            return [own for own in sets if _is_key(df, own)]
        return [own for batch in batches(sets) for own in _without_repeats(df, batch)]

    single = confirmed(likely([(c,) for c in df.columns]))
    others = [c for c in df.columns if (c,) not in single]
    # unless all of them together are a key, no part of them is; all columns of the table always are
    if len(others) < 2 or single and not likely([tuple(others)]):
        return single
    for size in range(2, len(others) + 1):
        if found := confirmed(likely(list(combinations(others, size)))):
            return single + found
        # a pair that is a key spares the whole table this pass over all columns
        if size == 2 and single and (len(others) == 2 or not confirmed([tuple(others)])):
            break
    return single


def candidate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The smallest sets of columns that identify a row of each table; see :func:`smallest_keys`."""
    with ThreadPoolExecutor(max_workers=4) as pool:  # most steps are short jobs
        keys = pool.map(smallest_keys, tables.values())
        found = [(name, ",".join(key), len(key)) for name, own in zip(tables, keys, strict=True) for key in own]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name STRING, key_columns STRING, size INT")
