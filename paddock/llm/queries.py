"""The training-data operations over stored tables.

Each function takes the session and a folder with one Parquet table per name
(``documents``, ``benchmark``, ``labels``, ``embeddings``, ``pages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    decontamination,
    html_text,
    language,
    licenses,
    line_dedup,
    neighbours,
    packing,
    quality,
    simhash,
    toxicity,
    whitening,
)

#: One vector in so many is a query of :func:`neighbour_search`.
QUERY_EVERY = 20
#: How far a neighbour search looks across a tree's borders; measured recall is in the tests.
SEARCH_REACH = 0.5
#: Columns of :func:`whitened_embeddings`.
WHITENED = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain phrases."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    base = F.filter("detections", lambda d: d["phrase"])
    kept = F.filter("detections", lambda d: ~d["suppressed"] | d["phrase"])

    def joined(detections: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    places = F.transform(base, lambda d: d["first_word"])
    certainty = F.array_max(F.transform(kept, lambda d: d["certainty"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(kept).alias("labels"),
        F.coalesce(certainty, F.lit(0.0)).alias("score"),
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that at least five documents share."""
    done = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2("line_dedup.text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    asked = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.nearest_neighbours(vectors, asked, k=20, reach=SEARCH_REACH)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with checksums of its ids."""
    return packing.pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document (1: good), learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.learn_quality(docs, table(spark, folder, "labels")))
    return scored.select("*", toxicity.held_out().alias("held_out"), (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return html_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    found = language.predict_languages(docs, language.learn_languages(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row for each.

    ``deviation`` is null where the exact number is too large for a long.
    """
    vectors = table(spark, folder, "embeddings")
    model = whitening.learn_whitening(vectors, components=8)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    rows = whitening.whiten(vectors, model)
    error = whitening.identity_error(rows, len(model.variances))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
