"""Stored tables: namespaces, full overwrites and column drops.

Every version of a table is written to a folder of its own inside the namespace's
location, and the table is then switched to that folder. Runs that share a
warehouse, in one session or in several, therefore never write into each other's
files. The files of replaced versions stay, for queries still reading them, until the
storage's own retention removes them. Only a column drop takes away the version it
replaces, if this process wrote it.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, PySparkException, UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote each part of a dotted table or namespace name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(namespace: str, table: str) -> str:
    return f"{namespace}.{table}"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}")


def new_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a namespace that no other run uses; its name starts with ``prefix``."""
    namespace = f"{prefix}_{uuid.uuid4().hex[:12]}"
    ensure_namespace(spark, namespace)
    return namespace


# Switching a table takes a few catalog calls; threads of one process take turns.
_SWITCH = threading.Lock()
# Folders that this process wrote table versions to.
_WRITTEN: set[str] = set()


def _location(spark: SparkSession, name: str) -> str:
    details = {row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()}
    return details.get("Location", "")


def _restore(spark: SparkSession, name: str) -> None:
    """Give a table its name back if a run stopped between taking it away and passing it on."""
    namespace, table = name.rsplit(".", 1)
    left = spark.sql(f"SHOW TABLES IN {quote(namespace)} LIKE '{table.lower()}__old_*'").collect()
    if left and not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote(qualified(namespace, left[0]['tableName']))} RENAME TO {quote(name)}")


def _remove_version(spark: SparkSession, folder: str) -> None:
    """Delete the files of a replaced version that this process wrote; others are left alone."""
    try:
        context = spark.sparkContext
    except (NotImplementedError, AttributeError):  # a remote session cannot reach the storage
        return
    if folder in _WRITTEN:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        _WRITTEN.discard(folder)


def write_table(df: DataFrame, name: str, fmt: str | None = None,
                bucket_by: tuple[str, ...] = (), buckets: int | None = None, keep_replaced: bool = True) -> None:
    """Create or fully replace the table ``name`` with the rows of ``df``.

    The rows are written to a new folder first; then the table is switched to it.
    A failed write leaves the table as it was, ``df`` may read the table it
    replaces, and queries that are reading the old version finish on it.

    With ``buckets`` and ``bucket_by``, rows are hash-bucketed and sorted on
    those columns, so later joins and aggregations keyed on them read the
    table already partitioned and skip the shuffle. Without ``keep_replaced`` the replaced version's files are
    deleted if this process wrote them.
    """
    spark = df.sparkSession
    namespace, table = name.rsplit(".", 1)
    token = uuid.uuid4().hex
    root = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    staging, previous = f"{name}__new_{token}", f"{name}__old_{token}"
    writer = df.write.option("path", f"{root}/{table.lower()}-{token}")
    if fmt:
        writer = writer.format(fmt)
    if buckets and bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(staging)
    _WRITTEN.add(_location(spark, staging))
    with _SWITCH:
        _restore(spark, name)
        replaces = spark.catalog.tableExists(name)
        if replaces:
            replaced = _location(spark, name)
            spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(previous)}")
        spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(name)}")
        if replaces:
            spark.sql(f"DROP TABLE {quote(previous)}")
            if not keep_replaced:
                _remove_version(spark, replaced)


def ensure_table(spark: SparkSession, name: str, schema, path: str, fmt: str | None = None,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Make sure table ``name`` exists, stored at ``path``, keeping any rows already there.

    A process whose catalog has forgotten the table finds its rows, with their
    partitions, by the path, so a stream that restarts from its checkpoint
    continues on what it wrote before.
    """
    if spark.catalog.tableExists(name):
        return
    fmt = fmt or spark.conf.get("spark.sql.sources.default")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    layout = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING {fmt}{layout} LOCATION '{escaped}'")
    if partition_by:
        # an append of no rows makes sure there is a folder to look for partitions in
        spark.createDataFrame([], schema).write.format(fmt).partitionBy(*partition_by).mode("append").save(path)
        spark.sql(f"ALTER TABLE {quote(name)} RECOVER PARTITIONS")


def replace_partitions(df: DataFrame, name: str, column: str, values: list | None = None) -> dict:
    """Make the partitions ``values`` of the table ``name`` hold exactly the rows of ``df`` with these values.

    The rows are written to a new folder first; then each partition is switched to its part, or
    dropped if ``df`` has no rows for it. Files of other partitions are not touched. Without ``values``, all
    rows are written, to the partitions that they belong to. Returns the number of rows written for each value.
    """
    spark = df.sparkSession
    if values is not None:
        known = [value for value in values if value is not None]
        df = df.where(F.col(column).isin(known) | (F.col(column).isNull() if None in values else F.lit(False)))
    namespace, table = name.rsplit(".", 1)
    folder = f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table.lower()}-{uuid.uuid4().hex}"
    stored = spark.table(name)
    df.select(*stored.columns).hint("rebalance", column).write.partitionBy(column).parquet(folder)
    written = spark.read.schema(stored.schema).parquet(folder).groupBy(column).count()
    filled = {row[0]: row[1] for row in written.collect()}

    def partition(value) -> str:
        return f"PARTITION ({quote(column)} = {'NULL' if value is None else repr(value)})"

    def place(value) -> str:
        part = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        return "LOCATION '{}'".format(f"{folder}/{column}={part}".replace("'", "\\'"))

    fresh = not spark.sql(f"SHOW PARTITIONS {quote(name)}").take(1)
    if filled:
        added = " ".join(f"{partition(value)} {place(value)}" for value in filled)
        spark.sql(f"ALTER TABLE {quote(name)} ADD IF NOT EXISTS {added}")
    if not fresh:
        for value in filled:
            spark.sql(f"ALTER TABLE {quote(name)} {partition(value)} SET {place(value)}")
        for value in set(values or ()) - filled.keys():
            spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS {partition(value)}")
    return filled


def write_tables(frames: dict[str, DataFrame], fmt: str | None = None, parallelism: int = 4,
                 bucketing: dict[str, tuple[str, ...]] | None = None, buckets: int | None = None) -> None:
    """Fully replace several tables, submitting up to ``parallelism`` writes at once.

    The writes are independent Spark jobs; running them concurrently keeps the
    cluster busy while small tables finish, instead of paying each job's
    start-up in turn. ``bucketing`` maps table names to bucket columns, used
    when ``buckets`` is set. Any failed write is raised after the others finish.
    """
    bucketing = bucketing or {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [
            pool.submit(write_table, df, name, fmt, bucketing.get(name, ()), buckets)
            for name, df in frames.items()
        ]
    for future in futures:
        future.result()


def unsupported(error: PySparkException) -> bool:
    """Whether a statement failed because the table's format lacks the operation."""
    return (error.getCondition() or "").startswith("UNSUPPORTED_FEATURE")


def drop_table_columns(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Remove ``columns`` from the stored table ``name``, keeping every row and
    the order of the other columns.

    Table formats that support it drop the columns in the metadata only; for
    plain file tables the table is written anew, and the files that still hold the
    columns are deleted if this process wrote them.
    """
    present = [c for c in columns if c in spark.table(name).columns]
    if not present:
        return spark.table(name)
    try:
        spark.sql(f"ALTER TABLE {quote(name)} DROP COLUMNS ({', '.join(quote(c) for c in present)})")
        return spark.table(name)
    except (AnalysisException, UnsupportedOperationException) as error:
        if not unsupported(error):
            raise
    write_table(spark.table(name).drop(*present), name, keep_replaced=False)
    return spark.table(name)
