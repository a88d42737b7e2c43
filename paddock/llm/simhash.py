"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit: 1 where more than half of the text's
shingles have it set. Fingerprints that differ in at most ``d`` bits share at
least ``8 - d`` of their eight bytes in place. An inverted index over byte
positions therefore has one posting for every choice of ``8 - d`` positions and
their bytes: pairs whose tally of shared positional bytes reaches that minimum meet
in at least one posting, other pairs never meet. Those that meet are verified bit by
bit. A posting holds distinct fingerprints that are free in ``d`` bytes only, so its
size is bounded whatever the number of documents; copies count once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import flat_map
from paddock.operators.graph import connected_components
from paddock.session import ensure_checkpoint_dir

BITS, BYTES, HASH_SEED = 64, 8, 42
#: Text whose shingles are held in memory together.
CHARS_AT_ONCE = 1 << 20
WHITE_SPACE = re.compile(r"[\t-\r ]")


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``CHARS_AT_ONCE``, cut after white space."""
    start = 0
    while start < len(text):
        gap = WHITE_SPACE.search(text, start + CHARS_AT_ONCE)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def set_bits(words: list[bytes], shingle_words: int) -> tuple[np.ndarray, int]:
    """How many shingles of ``words`` have each hash bit set, and how many shingles there are."""
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)),
        np.uint64,
        n,
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, BYTES), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64), n


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A-Z in lower case; 0 without words.

    Bits are added up one stretch of the text after another, so memory does not grow with its shingles.
    """
    ones, shingles = np.zeros(BITS, np.int64), 0
    words: list[bytes] = []
    for stretch in stretches(text):
        words += stretch.encode("utf-8", "surrogatepass").lower().split()
        if len(words) >= shingle_words:
            more, n = set_bits(words, shingle_words)
            ones, shingles = ones + more, shingles + n
            words = words[len(words) - shingle_words + 1 :]
    if not shingles:
        if not words:
            return 0
        ones, shingles = set_bits(words, shingle_words)
    return int.from_bytes(np.packbits(ones * 2 > shingles, bitorder="little").tobytes(), "little")


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) of every row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text of fewer
    words than a shingle is one shingle; null, empty and blank texts have
    fingerprint 0.
    """

    def prepare() -> Callable[[int | None, str | None], Iterable[tuple]]:
        return lambda doc_id, text: [(doc_id, signed(fingerprint(text or "", shingle_words)))]

    schema = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})
    return flat_map(docs.select("doc_id", "text"), prepare, schema)


def close_links(members: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Verified links that connect all members within ``max_bits`` of each other, directly or by steps.

    Each member is compared with those before it, or, where they are many, with
    the few values that lie within ``max_bits`` in the bytes that may differ.
    """
    differing = 0
    for member in members:
        differing |= member ^ members[0]
    free = [1 << bit for bit in range(BITS) if differing >> bit & 1]
    flips = [sum(bits) for n in range(1, max_bits + 1) for bits in combinations(free, n)] if len(members) > BITS else []
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for member in members:
        if flips and len(root) > len(flips):
            near = [member ^ flip for flip in flips if member ^ flip in root]
        else:
            near = [other for other in root if (member ^ other).bit_count() <= max_bits]
        root[member] = member
        for other in near:
            if (a := top(other)) != (b := top(member)):
                root[b] = a
                yield other, member


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that differ in at most ``max_bits`` bits.

    Fingerprints that are close by steps stay connected; links that add nothing to
    that are left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3: a posting's size is bounded by 256 to that power")
    masks = [
        signed(sum(0xFF << 8 * position for position in positions))
        for positions in combinations(range(BYTES), BYTES - max_bits)
    ]
    # distinct fingerprints are few bytes but give many postings: spread them over all tasks
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = (
        prints.select("fingerprint")
        .distinct()
        .repartition(tasks)
        .select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])))
        .groupBy(F.col("pos").alias("positions"), F.col("col").alias("shared_bytes"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def prepare() -> Callable[[list[int]], Iterable[tuple]]:
        wrap = (1 << BITS) - 1
        return lambda members: (
            (signed(a), signed(b)) for a, b in close_links(sorted(m & wrap for m in members), max_bits)
        )

    return flat_map(postings, prepare, pa.schema({"a": pa.int64(), "b": pa.int64()})).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. All texts without
    words have one fingerprint and link like any others. A row without ``doc_id``
    links with others but names no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = similar_fingerprints(prints, max_bits)
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    reached = (
        first.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    smallest = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = reached.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
