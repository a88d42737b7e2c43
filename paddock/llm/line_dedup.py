"""Removing lines that many documents share.

Line keys are kept as levelled sorted runs, as in a log-structured merge tree. The
documents arrive in batches, newest first. Each batch's keys are merge-anti-joined
with the runs: a key that a run already counts in enough documents needs no more
counting, since a newer document keeps its lines. The other keys are added as a run
of their own. When a level holds ``fanout`` runs, they are merged into one run of the
next level. After the last batch the merged runs say which keys are repeated and which
document keeps them.
"""

from __future__ import annotations

import functools
import uuid

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import flat_map
from paddock.session import checkpoint_root

MAX_CODE_POINT_BYTES = 4


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; None for short lines."""
    key = line.strip().lower()
    if len(key) < min_chars:
        return None
    if len(key) < min_chars * MAX_CODE_POINT_BYTES and len(key.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and ``key``, once for each long line key of a document."""

    def keys(doc_id: int, text: str | None) -> list[tuple]:
        return [(doc_id, key) for key in {line_key(line, min_chars) for line in _lines(text)} if key]

    schema = pa.schema({"doc_id": pa.int64(), "key": pa.binary()})
    return flat_map(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), lambda: keys, schema)


class LineRuns:
    """Sorted runs of line keys, each with its number of documents and the newest of them."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4) -> None:
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema("key BINARY, documents BIGINT, newest BIGINT")
            .parquet(*paths)
            .groupBy("key")
            .agg(F.sum("documents").alias("documents"), F.max("newest").alias("newest"))
        )

    def add(self, keys: DataFrame, enough: int) -> None:
        """Add a batch of (``doc_id``, ``key``) rows, older than all batches before it."""
        own = keys.groupBy("key").agg(F.countDistinct("doc_id").alias("documents"), F.max("doc_id").alias("newest"))
        if runs := [path for level in self.levels for path in level]:
            counted = self.spark.read.parquet(*runs).where(F.col("documents") >= enough).select("key")
            own = own.join(counted, "key", "left_anti")
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._write(self._merged(self.levels[level]), level + 1)
            self.levels[level] = []
            level += 1

    def repeated(self, enough: int) -> DataFrame:
        """``key`` and ``newest`` of every key found in at least ``enough`` documents.

        All runs become one first: a join with a stored run lets Spark split a very common key.
        """
        self._write(self._merged([path for level in self.levels for path in level]), len(self.levels))
        self.levels = [[] for _ in self.levels[:-1]] + [self.levels[-1]]
        return self.spark.read.parquet(*self.levels[-1]).where(F.col("documents") >= enough).select("key", "newest")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` with a column ``line_dedup``: the text left, ``n_lines`` before, and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z in lower
    case. Keys of at least ``min_chars`` characters that at least ``min_docs`` documents
    hold lose all their lines except in the largest ``doc_id`` that holds them. ``docs``
    needs ``doc_id`` and ``text``; all its other columns pass through. A null or empty
    text is one empty line and gives an empty text. Rows that repeat a ``doc_id`` count
    as one document; rows without one are not counted and keep their lines.

    Line keys and runs are stored in the session's checkpoint folder.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/line-runs-{uuid.uuid4().hex}"
    shares = [n / batches for n in range(1, batches)]
    cuts = docs.select(F.percentile_approx("doc_id", shares or [0.5])).first()[0] if batches > 1 else []
    batch = functools.reduce(lambda n, cut: n + (F.col("doc_id") <= cut).cast("int"), cuts or [], F.lit(0))
    line_keys(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/keys")
    keys = spark.read.schema("doc_id BIGINT, key BINARY, batch INT").parquet(f"{folder}/keys")

    runs = LineRuns(spark, f"{folder}/runs")
    for number in range(len(cuts or []) + 1):
        runs.add(keys.where(F.col("batch") == number).select("doc_id", "key"), min_docs)

    lost = (
        keys.join(runs.repeated(min_docs), "key")
        .where(F.col("doc_id") < F.col("newest"))
        .groupBy(F.col("doc_id").alias("_line_dedup_doc"))
        .agg(F.collect_set("key").alias("_line_dedup_keys"))
    )

    @F.pandas_udf("text STRING, n_lines BIGINT, n_dropped BIGINT")
    def without(texts: pd.Series, lost_keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, lost_keys, strict=True):
            if dropped is None:
                rows.append((text or "", (text or "").count("\n") + 1, 0))
                continue
            lines, dropped = _lines(text), set(map(bytes, dropped))
            kept = [line for line in lines if line_key(line, min_chars) not in dropped]
            rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(lost, docs["doc_id"] == lost["_line_dedup_doc"], "left")
    return joined.select(*[docs[name] for name in docs.columns], without(docs["text"], lost["_line_dedup_keys"]).alias("line_dedup"))
