"""Finding licence statements with ordered signature rules.

Rules are regular expressions over a text's words in lower case, one space apart.
A rule runs only where its keyword occurs. Each licence has several rules: a
declared identifier, a grant ("released under the ..."), its web address and its
bare name. Where detections overlap, the higher priority wins: a detection that
lies inside an accepted one is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.rows import flat_map

#: Everything but digits, letters and bytes outside ASCII separates words; A-Z become lower case.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256)
)

#: Plain phrases and their labels; they are reported wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label: keywords of which one must occur, and the licence's names as an expression over words.
LICENCES = {
    "mit": ("mit lic|mit x11", r"mit(?: x11)?(?: licen[sc]e)"),
    "mit-0": ("mit no attribution", r"mit no attribution(?: licen[sc]e)?"),
    "apache-1.1": ("apache", r"apache(?: software)? licen[sc]e(?: version| v)? 1 1"),
    "apache-2.0": ("apache", r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?(?: licen[sc]e)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    "bsd": ("bsd", r"bsd(?: style)? licen[sc]e"),
    "isc": ("isc lic", r"isc licen[sc]e"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[sc]e"),
    "boost-1.0": ("boost software", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl(?: version)?(?: 2)?"),
    "gpl-2.0": ("gpl|general public", r"(?:gnu )?(?:general public licen[sc]e|gpl)(?: gpl)?(?: version| v)? ?(?:v)?2(?: 0)?"),
    "gpl-3.0": ("gpl|general public", r"(?:gnu )?(?:general public licen[sc]e|gpl)(?: gpl)?(?: version| v)? ?(?:v)?3(?: 0)?"),
    "gpl": ("gpl|general public", r"(?:gnu (?:gpl|general public licen[sc]e)|general public licen[sc]e)"),
    "lgpl-2.1": ("lgpl|lesser general", r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl)(?: version| v)? ?(?:v)?2 1"),
    "lgpl-3.0": ("lgpl|lesser general", r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl)(?: version| v)? ?(?:v)?3(?: 0)?"),
    "lgpl": ("lgpl|lesser general|library general", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)"),
    "agpl-3.0": ("agpl|affero", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)(?:(?: version| v)? ?(?:v)?3(?: 0)?)?"),
    "gfdl": ("free documentation", r"gnu free documentation licen[sc]e(?: version 1 [123])?"),
    "mpl-1.1": ("mozilla", r"mozilla public licen[sc]e(?: version| v)? 1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public licen[sc]e(?: version| v)? 2(?: 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public licen[sc]e(?: version| v)? 1(?: 0)?"),
    "epl-2.0": ("eclipse", r"eclipse public licen[sc]e(?: version| v)? 2(?: 0)?"),
    "cddl": ("common development", r"common development and distribution licen[sc]e"),
    "eupl": ("european union", r"european union public licen[sc]e(?: version| v)?(?: 1 [012])?"),
    "artistic": ("artistic", r"artistic licen[sc]e(?: version)?(?: [12](?: 0)?)?"),
    "postgresql": ("postgresql", r"postgresql licen[sc]e"),
    "python": ("python", r"python software foundation licen[sc]e"),
    "ofl-1.1": ("open font", r"(?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?"),
    "odbl": ("open database", r"open database licen[sc]e"),
    "odc-by": ("open data commons", r"open data commons attribution licen[sc]e"),
    "ogl-3.0": ("open government", r"open government licen[sc]e(?: v)?(?: ?v?3(?: 0)?)?"),
    "cc0-1.0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-4.0": ("cc by|creative commons", r"(?:cc by|creative commons attribution) 4 0"),
    "cc-by-3.0": ("cc by|creative commons", r"(?:cc by|creative commons attribution) 3 0"),
    "cc-by-sa": ("cc by sa", r"cc by sa(?: [1234] [05])?"),
    "cc-by-nc": ("cc by nc", r"cc by nc(?: [1234] [05])?"),
    "cc-by-nd": ("cc by nd", r"cc by nd(?: [1234] [05])?"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa(?: [1234] [05])?"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd(?: [1234] [05])?"),
    "cc-by-sa-named": ("creative commons", r"creative commons attribution share ?alike"),
    "cc-by-nc-named": ("creative commons", r"creative commons attribution non ?commercial"),
    "cc-by-nd-named": ("creative commons", r"creative commons attribution no ?deriv(?:s|atives)"),
    "public-domain": ("public domain", r"(?:in|into|to) the public domain"),
}

#: Label: how the licence's SPDX identifiers begin, and the identifiers as an expression over words.
IDENTIFIERS = {
    "mit": ("mit", r"mit"),
    "mit-0": ("mit 0", r"mit 0"),
    "apache-1.1": ("apache 1", r"apache 1 1"),
    "apache-2.0": ("apache 2", r"apache 2 0"),
    "bsd-2-clause": ("bsd 2", r"bsd 2 clause"),
    "bsd-3-clause": ("bsd 3", r"bsd 3 clause"),
    "bsd-4-clause": ("bsd 4", r"bsd 4 clause"),
    "bsd": ("0bsd|bsd 1", r"(?:0bsd|bsd 1 clause)"),
    "isc": ("isc", r"isc"),
    "zlib": ("zlib", r"zlib"),
    "boost-1.0": ("bsl 1", r"bsl 1 0"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "gpl-2.0": ("gpl 2", r"gpl 2 0"),
    "gpl-3.0": ("gpl 3", r"gpl 3 0"),
    "gpl": ("gpl 1", r"gpl 1 0"),
    "lgpl-2.1": ("lgpl 2 1", r"lgpl 2 1"),
    "lgpl-3.0": ("lgpl 3", r"lgpl 3 0"),
    "lgpl": ("lgpl 2 0", r"lgpl 2 0"),
    "agpl-3.0": ("agpl 3", r"agpl 3 0"),
    "gfdl": ("gfdl", r"gfdl 1 [123]"),
    "mpl-1.1": ("mpl 1", r"mpl 1 1"),
    "mpl-2.0": ("mpl 2", r"mpl 2 0"),
    "epl-1.0": ("epl 1", r"epl 1 0"),
    "epl-2.0": ("epl 2", r"epl 2 0"),
    "cddl": ("cddl", r"cddl 1 [01]"),
    "eupl": ("eupl", r"eupl 1 [012]"),
    "artistic": ("artistic", r"artistic [12] 0"),
    "postgresql": ("postgresql", r"postgresql"),
    "python": ("psf|python", r"(?:psf|python) 2 0"),
    "ofl-1.1": ("ofl", r"ofl 1 1"),
    "odbl": ("odbl", r"odbl 1 0"),
    "odc-by": ("odc by", r"odc by 1 0"),
    "ogl-3.0": ("ogl uk", r"ogl uk 3 0"),
    "cc0-1.0": ("cc0", r"cc0 1 0"),
    "cc-by-4.0": ("cc by 4", r"cc by 4 0"),
    "cc-by-3.0": ("cc by 3", r"cc by 3 0"),
    "cc-by-sa": ("cc by sa", r"cc by sa [1234] [05]"),
    "cc-by-nc": ("cc by nc", r"cc by nc [1234] [05]"),
    "cc-by-nd": ("cc by nd", r"cc by nd [1234] [05]"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa [1234] [05]"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd [1234] [05]"),
}
#: A word of an identifier, and any identifier before "or" and "and". Those of other licences end in a version or begin
#: with ``LicenseRef``. Each is read in one way only, so that long lists take no longer than their length.
PART = r"(?!(?:or|and) )[^ ]+"
EARLIER = (
    rf"(?:(?=((?:{'|'.join(name for _, name in IDENTIFIERS.values())}|licenseref(?: {PART}){{1,4}}?|{PART}(?: {PART}){{0,3}}?(?: \d+)+)"
    rf"(?: only| or later)?(?: with(?: {PART}){{1,5}}?)? (?:or|and) ))\1)"
)

#: How a licence is stated: priority, certainty, and the expression around its name.
STATEMENTS = (
    (5, 1.0, r"spdx licen[sc]e identifier {name}"),
    (4, 1.0, r"(?:is |are )?dual licensed under (?:the )?(?:terms of (?:the )?)?{name}"),
    (4, 1.0, r"(?:is |are )?(?:licensed|released|distributed|published) under (?:the |an? )?(?:terms of (?:the )?)?{name}"),
    (4, 0.9, r"(?:available|provided|shared|used|copied|covered|governed) (?:under|by) (?:the |an? )?(?:terms of (?:the )?)?{name}"),
    (3, 0.8, r"(?:subject to|see|accept|agree to) (?:the |an? )?(?:terms of (?:the )?)?{name}"),
    (2, 0.6, r"{name}"),
)

#: Priority of the plain phrases, below every other rule.
PHRASE_PRIORITY = 1

#: Rules that belong to no single licence: label, priority, certainty, keyword, expression.
NOTICES = (
    ("copyright", 2, 0.5, "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"),
    ("copyright", 2, 0.5, "unauthori", r"(?:unauthori[sz]ed (?:copying|use)) of this \w+"),
    ("cc-by", 4, 1.0, "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-sa", 4, 1.0, "creativecommons", r"creativecommons org licenses by sa \d \d"),
    ("cc-by-nc", 4, 1.0, "creativecommons", r"creativecommons org licenses by nc \d \d"),
    ("cc-by-nc-sa", 4, 1.0, "creativecommons", r"creativecommons org licenses by nc sa \d \d"),
    ("cc-by-nc-nd", 4, 1.0, "creativecommons", r"creativecommons org licenses by nc nd \d \d"),
    ("cc0-1.0", 4, 1.0, "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("apache-2.0", 4, 1.0, "apache", r"apache org licenses license 2 0"),
    ("gpl", 4, 1.0, "gnu", r"gnu org licenses gpl(?: \d \d)?"),
    ("mit", 3, 0.9, "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", 3, 0.9, "redistribution", r"redistribution and use in source and binary forms"),
)


@dataclass(frozen=True)
class Rule:
    """An expression and what it says; the last group in it is the detection, the rest its surroundings."""

    label: str
    priority: int
    certainty: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


def signature_rules() -> list[Rule]:
    """All rules, highest priority first; rules of equal priority keep the order of the tables."""
    stated = [
        (label.removesuffix("-named"), priority, certainty, keyword, statement.format(name=f"(?:{name})"))
        for priority, certainty, statement in STATEMENTS
        for label, (keyword, name) in LICENCES.items()
    ]
    declared = [
        (label, 5, 1.0, "|".join(f"{before} {start}" for before in befores for start in starts.split("|")), expression + f"({name})")
        for befores, expression in ((("identifier",), r"spdx licen[sc]e identifier "), (("or", "and"), rf"spdx licen[sc]e identifier {EARLIER}+"))
        for label, (starts, name) in IDENTIFIERS.items()
    ]
    plain = [(label, PHRASE_PRIORITY, 0.5, phrase, phrase) for phrase, label in PHRASES.items()]
    return [
        Rule(label, priority, certainty, tuple(keyword.encode().split(b"|")), re.compile(rf"(?<= ){pattern}(?= )".encode()))
        for label, priority, certainty, keyword, pattern in sorted([*stated, *declared, *NOTICES, *plain], key=lambda rule: -rule[1])
    ]


def unsuppressed(found: Iterable[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) that lie inside no accepted one.

    Higher priority goes first, then the longer match, then the earlier one.
    Accepted intervals never contain each other, so their starts and ends rise
    together and one neighbour decides.
    """
    kept: list[tuple[int, int, Rule]] = []
    spans: list[tuple[int, int]] = []
    for start, end, rule in sorted(found, key=lambda x: (-x[2].priority, x[0] - x[1], x[0], x[2].label)):
        at = bisect_right(spans, (start, float("inf")))
        if at and spans[at - 1][1] >= end:
            continue
        spans.insert(at, (start, end))
        # a wider match of lower priority may cover accepted ones; they no longer decide anything
        while at + 1 < len(spans) and spans[at + 1][1] <= end:
            del spans[at + 1]
        kept.append((start, end, rule))
    return kept


DETECTIONS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(
            pa.struct(
                {
                    "label": pa.string(),
                    "first_word": pa.int64(),
                    "n_words": pa.int64(),
                    "certainty": pa.float64(),
                    "phrase": pa.bool_(),
                    "suppressed": pa.bool_(),
                }
            )
        ),
    }
)


def scanner() -> Callable[[int | None, str | None], Iterable[tuple]]:
    """A function that finds every licence statement of one document."""
    rules = signature_rules()
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def scan(doc_id: int | None, text: str | None) -> Iterable[tuple]:
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = b" " + b" ".join(words) + b" "
        present = {keyword for keyword in keywords if keyword in line}
        if not present:
            return [(doc_id, len(words), [])]
        found = [
            (*match.span(match.lastindex or 0), rule)
            for rule in rules
            if not present.isdisjoint(rule.keywords)
            for match in rule.pattern.finditer(line)
        ]
        kept = set(unsuppressed(found))
        detections, word, at = [], 0, 1
        for start, end, rule in sorted(found, key=lambda x: x[:2]):
            word, at = word + line.count(b" ", at, start), start
            detections.append(
                {
                    "label": rule.label,
                    "first_word": word,
                    "n_words": line.count(b" ", start, end) + 1,
                    "certainty": rule.certainty,
                    "phrase": rule.priority == PHRASE_PRIORITY,
                    "suppressed": (start, end, rule) not in kept,
                }
            )
        return [(doc_id, len(words), detections)]

    return scan


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document, in text order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A row of the
    result holds the document's number of words and its ``detections``: label,
    first word (from 0), length in words, certainty, whether it is one of the plain
    ``phrase`` rules, and whether a detection of higher priority around it
    ``suppressed`` it. Null and empty texts have no words and no detections;
    repeated rows are each scanned.
    """
    return flat_map(docs.select("doc_id", "text"), scanner, DETECTIONS)
