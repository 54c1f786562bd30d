"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The compiled model has three layers: the normaliser (spaces become the mark
``▁``, one is put before the text), one arc per piece of the vocabulary, and a
byte-fallback arc for each character that no piece covers.  Composing them
with an input gives a lattice; the shortest path in the tropical semiring
(add weights along a path, take the minimum over paths) is the encoding.

For a unigram model an arc weighs the negative score of its piece.  For a
merge-based (BPE) model a sum of scores would not reproduce the merges.  There
an arc weighs nothing after a piece that the merge rules leave standing next
to it, and infinitely much otherwise: a sequence of pieces is what merging
yields exactly if that holds for each neighbouring two, so one path remains.
"""

from __future__ import annotations

import hashlib
import math
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.llm.text import from_bytes, id_and_text, to_bytes

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # piece types in the model file
REMEMBERED = 600_000  # results kept per process; forgotten ones are computed again


def _fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        tag = varint()
        kind = tag & 7
        size = varint() if kind in (0, 2) else {1: 8, 5: 4}[kind]
        if kind == 0:
            yield tag >> 3, size
        else:
            yield tag >> 3, raw[at : at + size]
            at += size


class PieceTransducer:
    """The compiled model; build it with :meth:`compile` from a ``.model`` file's content."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: bool, dummy_prefix: bool = True):
        self.scores = {p: s for p, s, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
        byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        self.byte_ids = [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else None
        self.merges, self.dummy_prefix = merges, dummy_prefix
        self.longest = max(map(len, self.scores), default=1)
        self.unknown_weight = 10.0 - min(self.scores.values(), default=0.0)
        # The mark starts words in every piece, or else the text can't be cut before it.
        whole = any(SPACE in p.lstrip(SPACE) for p in self.scores)
        self.words = re.compile(r"[\s\S]+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.surface = [p.replace(SPACE, " ").encode() if kind in (NORMAL, USER_DEFINED) else b"" for p, _, kind in pieces]
        self.surface[self.unknown] = " ⁇ ".encode()
        for b, i in byte_ids.items():
            self.surface[i] = bytes([b])
        self.key = hashlib.sha256(repr((pieces, merges, dummy_prefix)).encode()).hexdigest()
        self._paths: dict[str, bytes] = {}
        self._apart: dict[str, dict[str, bool]] = {}
        self._pairs = 0

    @classmethod
    def compile(cls, model: bytes) -> PieceTransducer:
        """From a model file.  Character maps other than identity, and removal of extra spaces, are refused."""
        pieces, merges, prefix = [], False, True
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0" * 4))[0], piece.get(3, NORMAL)))
            elif number == 2:
                merges = dict(_fields(value)).get(3, 1) == 2
            elif number == 3:
                rules = dict(_fields(value))
                prefix = bool(rules.get(3, 1))
                if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
                    raise ValueError("only models with the identity normaliser that keep and mark all spaces are supported")
        return cls(pieces, merges, prefix)

    def __reduce__(self):
        return _once, (self.key, self.__dict__ | {"_paths": {}, "_apart": {}, "_pairs": 0})

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best score first, leftmost among equals, ends in these two pieces."""
        parts = [*left, *right]
        scores = self.scores
        while len(parts) > 2:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right] and left + right not in scores

    def _learn(self, left: str, right: str, follows: dict[str, bool]) -> bool:
        if self._pairs >= REMEMBERED:
            self._apart.clear()
            self._pairs = 0
        self._pairs += 1
        follows[right] = apart = self._stay_apart(left, right)
        return apart

    def _only_path(self, word: str) -> list[str]:
        """The one path of finite weight under merge rules, searched depth first by longest piece.

        Every start of a word has one encoding too, so a place that led nowhere
        once need not be entered again.
        """
        scores, longest = self.scores, self.longest
        path: list[str] = []
        at, n, dead = 0, len(word), set()
        end = min(n, longest)
        while at < n:
            if path:
                follows = self._apart.get(path[-1])
                if follows is None:
                    follows = self._apart[path[-1]] = {}
            while end > at:
                piece = word[at:end]
                if (piece in scores or end == at + 1) and end not in dead:
                    if not path:
                        break
                    free = follows.get(piece)
                    if free is None:
                        free = self._learn(path[-1], piece, follows)
                    if free:
                        break
                end -= 1
            if end > at:
                path.append(piece)
                at = end
                end = min(n, at + longest)
            else:  # nothing may follow here: take the last piece back and try a shorter one
                dead.add(at)
                end = at - 1
                at -= len(path.pop())
        return path

    def shortest_path(self, word: str) -> list[str]:
        """The pieces, and characters without a piece, on the lightest path through a normalised word."""
        if self.merges:
            return self._only_path(word)
        weights, last, scores = [0.0], [""], self.scores
        for end in range(1, len(word) + 1):
            best, via = weights[end - 1] + self.unknown_weight, word[end - 1]
            for start in range(max(0, end - self.longest), end):
                score = scores.get(word[start:end])
                if score is not None and weights[start] - score < best:
                    best, via = weights[start] - score, word[start:end]
            weights.append(best)
            last.append(via)
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _ids_of(self, word: str) -> bytes:
        out: list[int] = []
        for piece in self.shortest_path(word):
            i = self.ids.get(piece)
            if i is not None:
                out.append(i)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in piece.encode())
            else:
                out.append(self.unknown)
        packed = np.array(out, np.int32).tobytes()
        if len(word) <= 64:
            if len(self._paths) >= REMEMBERED:
                self._paths.clear()
            self._paths[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if not text:
            return np.zeros(0, np.int32)
        marked = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        known, new = self._paths.get, self._ids_of
        return np.frombuffer(b"".join([known(w) or new(w) for w in self.words.findall(marked)]), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of piece ids; control pieces have none."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text[1:] if self.dummy_prefix and text[:1] == b" " else text


_compiled: dict[str, PieceTransducer] = {}


def _once(key: str, state: dict) -> PieceTransducer:
    """The model as first received by this process, so that tasks share what it remembers."""
    if key not in _compiled:
        _compiled[key] = PieceTransducer.__new__(PieceTransducer)
        _compiled[key].__dict__.update(state)
    return _compiled[key]


def load(path: str) -> PieceTransducer:
    """Compile the model file at a path that the Spark driver can read."""
    with open(path, "rb") as f:
        return PieceTransducer.compile(f.read())


def encode(
    docs: DataFrame, model: PieceTransducer, id_col: str = "doc_id", text_col: str = "text", verify: str | None = None
) -> DataFrame:
    """``doc_id, token_ids`` of every row; a null text has null ids, an empty one none.

    Broken UTF-8 is encoded as replacement characters.  ``verify`` names an
    extra column that says whether decoding the ids gives the very text.
    """
    names = ["doc_id", "token_ids", *([verify] if verify else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                texts = to_bytes(part.column(1))
                ids = [model.encode((t or b"").decode("utf-8", "replace")) for t in texts]
                ends = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)), mask=pa.array([t is None for t in texts]))
                columns = [part.column(0), lists]
                if verify:
                    columns.append(pa.array([None if t is None else model.decode(i.tolist()) == t for t, i in zip(texts, ids)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, token_ids array<int>" + (f", `{verify}` boolean" if verify else "")
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


def decode(tokens: DataFrame, model: PieceTransducer, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``doc_id, text`` of every row of piece ids; exactly the text encoded, unless it held the mark ``▁`` itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                texts = [None if ids is None else model.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), from_bytes(texts)], ["doc_id", "text"])

    chosen = tokens.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{ids_col}`").alias("ids"))
    return chosen.mapInArrow(run, "doc_id long, text string")
