"""Token counts that follow edits without encoding whole documents again.

Every document keeps a segment tree over runs of its pre-tokens: each leaf has the
length and the token count of one run, each inner node the sums of its two halves.
Runs end between a printed character and white space, which no token crosses, so
their counts add up. An edit is found by descending the tree; the runs it touches,
with a neighbour where it touches the border, are encoded again from the new text, and
the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import flat_map
from paddock.llm.tokens import encoder, rank_file

#: Characters of a run, at least; it goes on to the next border.
RUN_CHARS = 512
BORDER = re.compile(r"(?<=\S)(?=[ \n])")


def runs(text: str, size: int = RUN_CHARS) -> Iterator[str]:
    """The text in runs of at least ``size`` characters, cut at borders only."""
    start = 0
    while start < len(text):
        border = BORDER.search(text, start + size)
        end = border.start() if border else len(text)
        yield text[start:end]
        start = end


class TokenTree:
    """Sums of characters and tokens; node 1 is the root, node ``n`` has halves ``2n`` and ``2n + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        parts = list(runs(text)) or [""]
        leaves = 1 << (len(parts) - 1).bit_length()
        chars, tokens = [0] * 2 * leaves, [0] * 2 * leaves
        for leaf, part in enumerate(parts, leaves):
            chars[leaf], tokens[leaf] = len(part), count(part)
        tree = cls(chars, tokens)
        for node in range(leaves - 1, 0, -1):
            tree.add_up(node)
        return tree

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int, last: bool) -> tuple[int, int]:
        """A leaf whose run, ends included, holds ``place``, and where it starts: the first such run or the last."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            border = start + self.chars[node]
            right = self.chars[node + 1]
            if right and (place > border or last and place == border):
                node, start = node + 1, border
        return node, start

    def replace(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self.add_up(leaf)

    def edit(self, text: str, edits: Iterable[tuple[int, int, int]], count: Callable[[str], int]) -> int:
        """Take over edits; return how many characters were encoded again.

        ``text`` is the new text. An edit is (start, end, new length) in places of the old
        text; edits are in order and do not overlap.
        """
        regions: list[list[int]] = []  # first leaf, last leaf, start and end in the old text, growth
        for start, end, length in edits:
            first, begin = self.leaf_at(start, last=False)
            final, final_start = self.leaf_at(end, last=True)
            stop = final_start + self.chars[final]
            if regions and first <= regions[-1][1]:
                regions[-1][1], regions[-1][3] = final, stop
                regions[-1][4] += length - (end - start)
            else:
                regions.append([first, final, begin, stop, length - (end - start)])
        moved = encoded = 0
        for first, final, begin, stop, growth in regions:
            new = text[begin + moved : stop + moved + growth]
            moved, encoded = moved + growth, encoded + len(new)
            room = final - first + 1
            parts = list(runs(new, max(RUN_CHARS, -(-len(new) // room))))
            for n in range(room):
                part = parts[n] if n < len(parts) else ""
                self.replace(first + n, len(part), count(part))
        return encoded


TREES = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "chars": pa.list_(pa.int64()), "tokens": pa.list_(pa.int64())})


def token_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the tree (``chars``, ``tokens``) of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text has
    no tokens. Store the result to count later versions by their edits.
    """
    path = vocabulary or rank_file()

    def prepare() -> Callable[[int | None, str | None], Iterable[tuple]]:
        count = encoder(path).count

        def tree(doc_id: int | None, text: str | None) -> list[tuple]:
            built = TokenTree.build(text or "", count)
            return [(doc_id, built.tokens[1], built.chars, built.tokens)]

        return tree

    return flat_map(docs.select("doc_id", "text"), prepare, TREES)


def apply_edits(trees: DataFrame, edited: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The trees after edits, with ``n_before`` and the number of characters ``n_encoded`` again.

    ``trees`` comes from :func:`token_trees`. ``edited`` has ``doc_id``, the new ``text`` and
    ``edits``, an array of structs (``start``, ``end``, ``length``): the characters from
    ``start`` to ``end`` of the old text were replaced by ``length`` new ones. Edits are in
    order and do not overlap. Trees without edits stay as they are; edits of unknown
    documents are ignored. Each ``doc_id`` may occur once in ``edited``.
    """
    path = vocabulary or rank_file()
    changes = edited.select(F.col("doc_id").alias("edited_id"), F.col("text").alias("new_text"), "edits")
    joined = trees.join(changes, F.col("doc_id") == F.col("edited_id"), "left")

    def prepare() -> Callable[..., Iterable[tuple]]:
        count = encoder(path).count

        def update(doc_id: int | None, before: int, chars: list[int], tokens: list[int], text: str | None, edits: list | None) -> list[tuple]:
            tree, encoded = TokenTree(chars, tokens), 0
            if edits:
                encoded = tree.edit(text or "", [(e["start"], e["end"], e["length"]) for e in edits], count)
            return [(doc_id, tree.tokens[1], tree.chars, tree.tokens, before, encoded)]

        return update

    schema = TREES.append(pa.field("n_before", pa.int64())).append(pa.field("n_encoded", pa.int64()))
    return flat_map(joined.select("doc_id", "n_tokens", "chars", "tokens", "new_text", "edits"), prepare, schema)
