"""Token counts that follow edits without encoding a text again.

A text's pre-tokens (the pieces its byte-pair encoder treats one by one) are
summarised in a segment tree: leaves hold the characters and tokens of 64
pre-tokens, inner nodes their sums.  An edit re-encodes from the leaf it
touches, with a few characters of context before it, to the first old
boundary behind it at which the new pre-tokens fall into step again.  Only
those leaves and the sums above them change.  The leaves can be stored beside
the text, so that the next edits start from them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recurwise.llm.text import to_bytes

#: How the encoder cuts texts before it merges bytes (published with the vocabulary).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOK_AHEAD = 3  # characters behind a pre-token that may decide where it ends
LEAF = 64
REMEMBERED = 500_000
EDITS = "array<struct<start:int,end:int,text:string>>"
LEAVES = "array<struct<chars:int,tokens:int>>"
_encoders: dict[int, PreTokenCounter] = {}


class PreTokenCounter:
    """Counts the tokens of pre-tokens, remembering them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, pre_token: str) -> int:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        n = self.known[pre_token] = len(self.encoder.encode_ordinary(pre_token))
        return n

    def counts(self, pre_tokens: list[str]) -> list[int]:
        known, count = self.known.get, self.count
        return [known(p) or count(p) for p in pre_tokens]

    def leaves(self, pre_tokens: list[str]) -> np.ndarray:
        """Characters and tokens of each run of 64 pre-tokens."""
        if not pre_tokens:
            return np.zeros((0, 2), np.int64)
        both = np.c_[list(map(len, pre_tokens)), self.counts(pre_tokens)].astype(np.int64)
        return np.add.reduceat(both, np.arange(0, len(both), LEAF))


def counter(ranks: bytes) -> PreTokenCounter:
    """The counter for a ``.tiktoken`` file's content, made once per process."""
    if (key := hash(ranks)) not in _encoders:
        _encoders[key] = PreTokenCounter({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    return _encoders[key]


class CountTree:
    """Segment tree over a text's leaves; row 1 is the root, row i has the children 2i and 2i + 1."""

    def __init__(self, leaves: np.ndarray):
        self.n = len(leaves)
        self.width = 1 << max(0, self.n - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + self.n] = leaves
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self.width : self.width + self.n]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts; the last leaf for the text's end."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, first: int, behind: int, new: np.ndarray) -> CountTree:
        """With other leaves from ``first`` up to ``behind``; as many as before change only the sums above them."""
        if len(new) != behind - first:
            return CountTree(np.concatenate([self.leaves[:first], new, self.leaves[behind:]]))
        self.sums[self.width + first : self.width + behind] = new
        low, high = self.width + first, self.width + behind - 1
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        return self


def apply_edit(counts: PreTokenCounter, tree: CountTree, text: str, start: int, end: int, new: str) -> tuple[CountTree, str, int]:
    """The tree and text after ``text[start:end]`` became ``new``, and how many characters were encoded again."""
    text, shift = text[:start] + new + text[end:], len(new) - (end - start)
    if not tree.n:
        return CountTree(counts.leaves(counts.pattern.findall(text))), text, len(text)
    first, begin = tree.leaf_at(max(0, start - LOOK_AHEAD))
    behind, edge = tree.leaf_at(end)
    edge += int(tree.leaves[behind, 0])
    behind += 1
    fresh, at = [], begin
    for match in counts.pattern.finditer(text, begin):
        while edge + shift < match.start() and behind < tree.n:  # a pre-token reaches over the old boundary
            edge += int(tree.leaves[behind, 0])
            behind += 1
        if match.start() == edge + shift and edge >= end:
            break
        fresh.append(match.group())
        at = match.end()
    else:
        behind = tree.n
    return tree.replace(first, behind, counts.leaves(fresh)), text, at - begin


def _packed(trees: list[np.ndarray]) -> pa.Array:
    """The leaves of several trees as ``array<struct<chars:int,tokens:int>>``."""
    ends = np.cumsum([0, *map(len, trees)]).astype(np.int32)
    chars, tokens = np.concatenate([np.zeros((0, 2), np.int64), *trees]).astype(np.int32).T
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(chars), pa.array(tokens)], ["chars", "tokens"]))


def recount(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits",
    leaves_col: str | None = None, with_text: bool = False,
) -> DataFrame:
    """``doc_id, n_tokens, n_tokens_edited, chars_encoded, chars_encoded_again, leaves`` of every row.

    With ``with_text`` the edited ``text`` too.  Characters count as encoded for the
    first count of a text, and as encoded again for its edits.

    ``edits`` lists character spans of the text as it is (start, end, new
    text), in ascending order without overlap; null means none.  Spans beyond
    the text's end are cut off there.  A null text counts as empty.

    ``leaves`` describe the edited text.  Stored and given back with it as
    ``leaves_col``, they spare later edits the encoding of the whole text.
    Where they are null or don't fit the text's length, they are made anew.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(ranks)
        for b in batches:
            rows, trees, texts = [], [], []
            stored = b.column(3).to_pylist() if leaves_col else [None] * len(b)
            for doc, raw, edits, leaves in zip(b.column(0).to_pylist(), to_bytes(b.column(1)), b.column(2).to_pylist(), stored):
                text = (raw or b"").decode("utf-8", "replace")
                size = encoded = len(text)
                if leaves is not None and sum(leaf["chars"] for leaf in leaves) == size:
                    tree, encoded = CountTree(np.array([(leaf["chars"], leaf["tokens"]) for leaf in leaves], np.int64).reshape(-1, 2)), 0
                else:
                    tree = CountTree(counts.leaves(counts.pattern.findall(text)))
                before, again = tree.tokens, 0
                for e in reversed(edits or []):  # from the end, so that earlier spans keep their place
                    start, end = min(e["start"], size), min(e["end"], size)
                    tree, text, n = apply_edit(counts, tree, text, start, end, e["text"] or "")
                    again += n
                rows.append((doc, before, tree.tokens, encoded, again))
                trees.append(tree.leaves.copy())
                if with_text:
                    texts.append(text)
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5)]
            yield pa.RecordBatch.from_arrays([*columns, _packed(trees), *([pa.array(texts, pa.string())] if with_text else [])], names=names)

    schema = f"doc_id long, n_tokens long, n_tokens_edited long, chars_encoded long, chars_encoded_again long, leaves {LEAVES}" + ", text string" * with_text
    names = ["doc_id", "n_tokens", "n_tokens_edited", "chars_encoded", "chars_encoded_again", "leaves"] + ["text"] * with_text
    chosen = [f"cast(`{id_col}` as long) as doc_id", f"cast(`{text_col}` as string) as text", f"`{edits_col}` as edits"]
    return docs.selectExpr(*chosen, *([f"`{leaves_col}` as leaves"] if leaves_col else [])).mapInArrow(run, schema)


def masking_edits(docs: DataFrame, pattern: str, mask: str, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """The rows with a column of edits that put ``mask`` in place of each match of ``pattern``.

    A column that already has the name of ``edits_col`` is replaced.
    """
    find = regex.compile(pattern)
    docs = docs.drop(edits_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(edits_col, T._parse_datatype_string(EDITS))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
        for b in batches:
            texts = ((t or b"").decode("utf-8", "replace") for t in to_bytes(b.column(b.schema.get_field_index(text_col))))
            edits = [[{"start": m.start(), "end": m.end(), "text": mask} for m in find.finditer(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(edits, kind)], names=schema.names)

    return docs.mapInArrow(run, schema)
