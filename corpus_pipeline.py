"""From raw documents to packed training sequences.

Every stage takes the session, the documents left so far and the folder of the
source tables. All but the last return the columns of ``documents``; each stage's result is
stored as Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, line_dedup, packing, simhash, toxicity
from paddock.llm.queries import table
from paddock.session import checkpoint_root

#: Shorter benchmark items occur in texts by chance and prove no leak.
LEAST_ITEM_WORDS = 5


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject, learned from the stored labels."""
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return docs.where(score("text") < 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that at least five of them share; ``n_chars`` follows."""
    done = line_dedup.drop_repeated_lines(docs)
    new = {"text": F.when(F.col("text").isNotNull(), F.col("line_dedup.text"))}
    new["n_chars"] = F.when(F.col("line_dedup.n_dropped") > 0, F.length("line_dedup.text").cast("long")).otherwise(F.col("n_chars"))
    return done.select(*[new.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, if any has one.

    Ids may be missing or repeated, so every row gets a number of its own. The numbered rows are
    stored, as numbers given on the fly may change when the rows are read again.
    """
    number = f"row_{uuid.uuid4().hex}"
    stored = f"{checkpoint_root(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = simhash.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    ids = rows.select(number, "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number))[number]
    kept = groups.select(F.col("doc_id").alias(number), "component_id").join(ids, number).groupBy("component_id").agg(first.alias(number))
    return rows.join(kept.select(number), number, "left_semi").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item of at least ``LEAST_ITEM_WORDS`` words.

    Rows are told apart by their text, as ids may be missing or repeated. The few leaked texts are stored
    first: Spark then knows their size, and shuffles the documents only if there are too many to broadcast.
    """
    key = F.xxhash64("text")
    leaks = decontamination.find_leaks(docs.select(key.alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    stored = f"{checkpoint_root(spark)}/leaks-{uuid.uuid4().hex}"
    leaks.where(F.col("item_words") >= LEAST_ITEM_WORDS).select(F.col("doc_id").alias("leaked_text")).distinct().write.parquet(stored)
    return docs.join(spark.read.parquet(stored), key == F.col("leaked_text"), "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 1024."""
    return packing.pack(docs, window=1024)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each result lies in the session's checkpoint folder."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
