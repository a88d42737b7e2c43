"""Table maintenance: merges, full refresh and ad hoc SQL over stored gold."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException, UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession

from paddock.plans.gold import GOLD_TABLES, buildable, store_gold
from paddock.plans.silver import SILVER_TABLES, store_silver
from paddock.sources.catalog import qualified, quote, unsupported, write_table


def merge_by_key(spark: SparkSession, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into the stored ``table`` by ``key``.

    Rows whose key is in the batch are replaced by the batch row, new keys are
    inserted, and nothing is deleted; applying the same batch again gives the
    same table. Table formats with row-level operations run it as ``MERGE
    INTO``, which rewrites only the files holding matched keys. Plain file
    tables are written anew in full; both sides are then shuffled once on the key
    for the anti join.
    """
    current_columns = spark.table(table).columns
    view = f"paddock_merge_batch_{uuid.uuid4().hex[:12]}"
    batch.select(*current_columns).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"MERGE INTO {quote(table)} AS t USING {view} AS s ON t.`{key}` = s.`{key}` "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )
        return spark.table(table)
    except (AnalysisException, UnsupportedOperationException) as error:
        if not unsupported(error):
            raise
    finally:
        spark.catalog.dropTempView(view)

    current = spark.table(table)
    kept = current.join(batch.select(key).distinct(), key, "left_anti").select(*current.columns)
    write_table(kept.unionByName(batch.select(*current.columns)), table)
    return spark.table(table)


def full_refresh(spark: SparkSession, bronze_tables: dict[str, DataFrame], silver_namespace: str,
                 gold_namespace: str) -> tuple[DataFrame, DataFrame]:
    """Reload silver from the given bronze tables, then rebuild gold from silver.

    Every table is fully overwritten, so rows added, changed or removed in the
    sources all take effect. Gold holds the tables whose inputs are given. A table
    that an earlier refresh stored and this one has no source for would keep old
    rows, so it is an error. Returns the silver and gold load reports.
    """
    tables = buildable(bronze_tables)
    for namespace, known, given in (
        (silver_namespace, SILVER_TABLES, bronze_tables), (gold_namespace, GOLD_TABLES, tables)
    ):
        stale = [t for t in known if t not in given and spark.catalog.tableExists(qualified(namespace, t))]
        if stale:
            raise ValueError(f"no source for {', '.join(stale)}, stored in {namespace} by an earlier load; drop them first")
    silver_report = store_silver(spark, bronze_tables, silver_namespace)
    gold_report = store_gold(spark, silver_namespace, gold_namespace, tables)
    return silver_report, gold_report


def sql_over_gold(spark: SparkSession, text: str, args: dict | None = None,
                  namespace: str = "gold") -> DataFrame:
    """Run SQL ``text`` with named parameters (``:name``) against ``namespace``.

    Unqualified table names resolve in ``namespace``; the session's current
    namespace is restored before returning. Names are resolved when the query
    is analysed, which happens here, so the result stays bound to the gold tables.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        df = spark.sql(text, args=args or {})
        df.schema  # force analysis while the namespace is current
        return df
    finally:
        spark.catalog.setCurrentDatabase(previous)
