"""Operators on documents against plain Python, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import decontamination, licenses, line_dedup, packing, queries, simhash, token_counts
from paddock.llm.tokens import encoder, rank_file

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, key STRING"
SHARED = "This made-up footer line stands in many of the documents."
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu naïve straße 数据 rho".split()


def made_up_texts() -> list[str | None]:
    """Invented texts: null, empty, blank, very long, repeated and near-equal ones."""
    rng = random.Random(7)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    texts: list[str | None] = [None, "", " \t\n ", "\n\n", " ".join(rng.choices(WORDS, k=30_000)), "x" * 50_000]
    texts += prose + prose[:10]
    texts += [f"{text}\n  {SHARED.upper() if n % 2 else SHARED}\t\n{text[:30]}" for n, text in enumerate(prose[:12])]
    texts += [
        "Released under CC BY-NC 4.0. All rights reserved.\nGNU General Public License, version 3",
        "cc by cc by\nALL RIGHTS RESERVED all rights reserved",
        "the general  public\nlicense. İstanbul É Licensed under the Apache License, Version 2.0.",
        "double  spaces and wide ones \n next  line\r\n\ttab ",
        "it's we'll 123 456,789 !!! ...  <|endoftext|>\n\n\nend",
    ]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {n * 3 + 1: text for n, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(doc_id, text, None, "s", None, "own", "own") for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(docs, scratch) -> str:
    docs.write.parquet(f"{scratch}/texts/documents.parquet")
    return f"{scratch}/texts"


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_license_scan_reports_every_plain_phrase(spark, folder, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    rows = {row.doc_id: row for row in queries.license_scan(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p]
        row = rows[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not row.base_labels
        assert 0 <= row.score <= 1


def test_license_names_win_over_the_phrases_inside_them(spark):
    rows = spark.createDataFrame([(1, "It is licensed under the GNU General Public License, version 3, thanks.")], "doc_id BIGINT, text STRING")
    found = licenses.find_licenses(rows).first().detections
    assert [d.label for d in found if not d.suppressed] == ["gpl-3.0"]
    assert {d.label for d in found if d.suppressed} == {"gpl", "gpl-3.0"}
    assert len(licenses.signature_rules()) > 200


@pytest.mark.parametrize(("declared", "labels"), [
    *((name, {label}) for name, label in {
        "MIT": "mit", "MIT-0": "mit-0", "ISC": "isc", "Zlib": "zlib", "MPL-2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "BSL-1.0": "boost-1.0",
        "OFL-1.1": "ofl-1.1", "Apache-2.0": "apache-2.0", "GPL-2.0-or-later": "gpl-2.0", "LGPL-2.1-only": "lgpl-2.1", "0BSD": "bsd",
    }.items()),
    ("(Apache-2.0 WITH LLVM-exception OR MIT) AND ISC", {"apache-2.0", "mit", "isc"}),
    ("BlueOak-1.0.0 OR GPL-2.0-or-later OR MIT", {"gpl-2.0", "mit"}),
])
def test_declared_identifiers_are_found(declared, labels):
    """Made-up source files that state their licence by an SPDX line only."""
    [(_, _, found)] = licenses.scanner()(1, f"// SPDX-License-Identifier: {declared}\nint main() {{ return 0; }}")
    assert {d["label"] for d in found if not d["suppressed"]} == labels


def test_copying_notice_needs_no_other_word():
    [(_, _, found)] = licenses.scanner()(1, "Unauthorized copying of this file is forbidden.")
    assert [d["label"] for d in found] == ["copyright"]


def test_suppression_equals_comparing_every_pair():
    rng = random.Random(1)
    rules = [licenses.Rule(str(p), p, 1.0, (), re.compile(b"")) for p in range(3)]
    for _ in range(300):
        found = [(a, a + rng.randint(1, 12), rng.choice(rules)) for a in rng.choices(range(20), k=12)]
        kept: list = []
        for start, end, rule in sorted(found, key=lambda x: (-x[2].priority, x[0] - x[1], x[0], x[2].label)):
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        assert licenses.unsuppressed(found) == kept


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines_stay_in_the_newest_document_only(docs, texts, batches):
    space = " \t\n\r\x0b\x0c"
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[ascii_lower(line.strip(space))].add(doc_id)
    done = line_dedup.drop_repeated_lines(docs, min_docs=5, min_chars=40, batches=batches)
    assert done.columns == [*docs.columns, "line_dedup"]
    rows = {row.doc_id: row for row in done.collect()}
    assert rows.keys() == texts.keys()
    dropped = 0
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(space)) for line in lines]
        kept = [
            line for line, key in zip(lines, keys, strict=True)
            if len(key) < 40 or len(holders[key]) < 5 or doc_id == max(holders[key])
        ]
        dropped += len(lines) - len(kept)
        got = rows[doc_id]
        assert (got.text, got.score, got.key) == (text, "own", "own")
        assert tuple(got.line_dedup) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert dropped == 11


def test_repeated_line_query_gives_checksums(spark, folder, texts):
    row = queries.repeated_line_removal(spark, folder).where("doc_id = 1").first()
    assert texts[1] is None and row.kept_sha256 == hashlib.sha256(b"").hexdigest() and row.n_lines == 1


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    line = "a line of more than forty characters, made up"
    rows = [(1, line)] * 6 + [(None, line)] * 6 + [(n, line) for n in range(2, 5)]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    few = line_dedup.drop_repeated_lines(frame)
    assert few.agg(F.sum("line_dedup.n_dropped")).first()[0] == 0  # four documents hold it
    more = line_dedup.drop_repeated_lines(frame.unionByName(spark.createDataFrame([(9, line)], frame.schema)))
    assert {(r.doc_id, r.line_dedup.n_dropped) for r in more.collect()} == {(None, 0), (9, 0)} | {(n, 1) for n in range(1, 5)}


def reference_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", ascii_lower(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("chars", [1, 7, 40, 10_000])
def test_fingerprints_do_not_depend_on_stretches(monkeypatch, chars):
    monkeypatch.setattr(simhash, "CHARS_AT_ONCE", chars)
    long = " ".join(f"Word{n * n % 97}\u00c9{chr(9 + n % 5)}" for n in range(400))
    for text in ("", " \n", "one", "one two", "  one\ttwo three ", "\u00a0 a\u2003b c d", long, f"{long} ", "x" * 90):
        assert simhash.fingerprint(text, 3) == reference_fingerprint(text)


def test_fingerprint_memory_stays_near_the_text():
    text = " ".join(map(str, range(1_200_000)))
    tracemalloc.start()
    simhash.fingerprint(text, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * len(text)


def components(values: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {doc: doc for doc in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_comparing_every_pair(spark, folder, texts):
    prints = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    expected = components(prints, 2)
    rows = queries.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{p:016x}", expected[d]) for d, p in prints.items()}
    assert len(rows) == len(texts)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_fingerprint_links_lose_no_group(spark, max_bits):
    """Chains and dense clouds of fingerprints, made up around a few centres."""
    rng = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits + 1)))
            values.add(value)
    centre = rng.getrandbits(64)
    values |= {centre ^ 1 << a ^ 1 << b for a in range(16) for b in range(16)}
    numbered = dict(enumerate(sorted(values)))
    expected = components(numbered, max_bits)
    frame = spark.createDataFrame([(simhash.signed(v),) for v in numbered.values()], "fingerprint BIGINT")
    links = simhash.similar_fingerprints(frame, max_bits).collect()
    number = {simhash.signed(v): n for n, v in numbered.items()}
    label = dict(zip(numbered, numbered, strict=True))
    for _ in range(len(values)):
        before = dict(label)
        for a, b in ((number[x.a], number[x.b]) for x in links):
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert label == expected
    assert len(links) < 28 * len(values)


def edit_distance_inside(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_fewest_edits_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        item, text = rng.choices(range(5), k=rng.randint(1, 70)), rng.choices(range(6), k=rng.randint(0, 90))
        bits: dict[int, int] = {}
        for place, word in enumerate(item):
            bits[word] = bits.get(word, 0) | 1 << place
        assert decontamination.fewest_edits(bits, len(item), text)[0] == edit_distance_inside(item, text)


def test_benchmark_items_are_found_with_edits_and_clean_documents_are_not(spark):
    """Made-up items are planted in made-up prose, exact or with up to one edit in five words."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    items = {n: rng.choices(vocabulary, k=rng.randint(12, 60)) for n in range(40)}
    docs, planted = [], set()
    for doc_id in range(400):
        words = rng.choices(vocabulary, k=rng.randint(0, 300))
        if doc_id % 2:
            n = rng.randrange(40)
            copy = list(items[n])
            for _ in range(rng.choice([0, len(copy) // 10, len(copy) // 5])):
                at = rng.randrange(len(copy))
                copy[at : at + rng.choice([0, 1, 1])] = rng.choice([[], ["new"]])
            at = rng.randint(0, len(words))
            words[at:at] = copy
        docs.append((doc_id, "; ".join(words).upper() if doc_id % 3 else " ".join(words)))
        planted |= {(doc_id, n) for n, item in items.items() if edit_distance_inside(item, words) <= len(item) // 5}
    docs += [(None, None), (1000, ""), (1001, "word")]
    benchmark = [(n, " ".join(item)) for n, item in items.items()] + [(100, None), (101, ""), (102, "the"), (0, " ".join(items[0]))]
    frame = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame(benchmark, "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, bench).collect()}
    assert found <= planted and len(found) >= 0.97 * len(planted) and len(planted) >= 190
    assert decontamination.find_leaks(frame, bench.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    """Made-up items and documents: exact copies of short items, and sentences written without spaces."""
    items = {1: "What is 2+2?", 2: "植物在什么过程中把光变成糖？", 3: "น้ำเดือดที่อุณหภูมิเท่าไร", 4: "光とは何", 5: "?!"}
    docs = {
        1: "They asked: “what is 2 + 2?”—and left.",
        2: "What is 2 and what is 22?",
        3: "问题：植物在什么过程中把光变成糖？答案在下面。",
        4: "植物在哪个过程中把光变成糖",  # two characters differ
        5: "ถามว่าน้ำเดือดที่อุณหภูมิเท่าไรครับ",
        6: "さて、光とは何ですか。光とは何",
        7: "天气很好，我们去公园。?!",
    }
    frame = spark.createDataFrame(list(docs.items()), "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame(list(items.items()), "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id): (r.edits, r.last_word) for r in decontamination.find_leaks(frame, bench).collect()}
    assert found.keys() == {(1, 1), (3, 2), (4, 2), (5, 3), (6, 4)}
    assert found[1, 1] == (0, 5) and found[3, 2][0] == found[5, 3][0] == 0 and found[6, 4] == (0, 5)


def test_token_ids_equal_the_tokenizer(texts, sf_small, spark):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encode = encoder(rank_file()).ids
    stored = [row.text for row in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    for text in [*texts.values(), *stored]:
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_best_fill_equals_trying_every_choice():
    rng = random.Random(2)
    for _ in range(400):
        lengths = rng.choices(range(1, 30), k=rng.randint(0, 9))
        counts = {x: lengths.count(x) for x in lengths}
        capacity = rng.randint(1, 60)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums}
        used = packing.best_fill(counts, capacity)
        assert all(n <= counts[x] for x, n in used.items())
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= capacity)


def test_packing_places_every_id_once_without_padding(docs, texts, nothing):
    encode = encoder(rank_file()).ids
    expected = {doc_id: encode(text or "") + bytes(4) for doc_id, text in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs).collect():
        assert row.length * 4 == len(row.ids) and row.doc_tokens * 4 == len(expected[row.doc_id])
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, ids in expected.items():
        own = sorted(pieces[doc_id])
        assert b"".join(part for _, part in own) == ids
        assert [start for start, _ in own] == [sum(len(p) for _, p in own[:n]) // 4 for n in range(len(own))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 1024 or end < 1024 and end.bit_count() == 1
    assert packing.pack(nothing).count() == 0


def test_packed_query_has_checksums(spark, folder, texts):
    row = queries.packed_sequences(spark, folder).where("doc_id = 1").first()
    assert texts[1] is None and (row.ids_crc32, row.doc_tokens) == (zlib.crc32(bytes(4)), 1)


def test_edited_trees_count_like_new_ones(spark, texts):
    """Random made-up edits, applied twice in a row."""
    rng = random.Random(11)
    count = encoder(rank_file()).count
    for text in [t or "" for t in texts.values()]:
        tree = token_counts.TokenTree.build(text, count)
        assert tree.tokens[1] == count(text)
        for _ in range(2):
            places = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(1, 4))))
            edits, new, at = [], [], 0
            for start, end in zip(places[::2], places[1::2], strict=False):
                put = rng.choice(["", " ", "new words here", "\n", "x", "  "])
                new += [text[at:start], put]
                edits.append((start, end, len(put)))
                at = end
            text = "".join([*new, text[at:]])
            encoded = tree.edit(text, edits, count)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
            assert encoded <= len(text)


def test_trees_are_stored_and_updated_as_tables(spark):
    words = " ".join(WORDS * 2000)
    docs = spark.createDataFrame([(1, words), (2, "as it is"), (3, None)], "doc_id BIGINT, text STRING")
    new = words[:100] + "INSERTED" + words[120:]
    edited = spark.createDataFrame(
        [(1, new, [(100, 120, 8)]), (7, "unknown", [(0, 1, 1)])], "doc_id BIGINT, text STRING, edits ARRAY<STRUCT<start: BIGINT, end: BIGINT, length: BIGINT>>"
    )
    count = encoder(rank_file()).count
    after = {r.doc_id: r for r in token_counts.apply_edits(token_counts.token_trees(docs), edited).collect()}
    assert (after[1].n_before, after[1].n_tokens) == (count(words), count(new)) and after[1].n_encoded < 3000
    assert {k: (r.n_before, r.n_tokens, r.n_encoded) for k, r in after.items() if k != 1} == {2: (3, 3, 0), 3: (0, 0, 0)}


def test_empty_tables_give_empty_results(nothing):
    assert licenses.find_licenses(nothing).count() == 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert token_counts.token_trees(nothing).count() == 0
