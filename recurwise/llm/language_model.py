"""Scores of whole texts by a word-pair model whose counts cover the whole corpus.

The probability of a word after another is
``(pairs + strength * P(word)) / (count of the word before + strength)`` with a
discounted word probability, so in logarithms the part above the line needs only
what is known about a word and its predecessors, and the part below only a
word's own count.  The model is therefore split by word: each task counts the
pairs of its words in the training texts, stores them as a trie and scores
these words in all texts; sums per document complete the scores.  No task
holds the whole model, and the texts are shuffled once, as packed hashes.
Frequent words are split further, by the word before them.  Frequent pairs are
few: they are counted first and scored where the texts are read, so no word or
pair makes a task large.

A shard of the trie has two levels, words and the predecessors of each, as
monotone sequences in the manner of Elias and Fano: leading bits select a
bucket, only the rest is stored.  A predecessor is looked up relative to its
word.  Smoothed values are kept as 16-bit steps.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.sources.store import shared_dir

END, START = np.uint64(1), np.uint64(2)  # ids of a text's end and of what stands before its first word
FREQUENT = 20_000  # words and pairs with at least this share (1/n) of all tokens are frequent; there are at most n of each
CHUNK_BYTES = 10_000_000  # of text handled at a time
LONG_WORD = 128  # bytes
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LEAST, STEPS = -12.0, 2900  # 16-bit values: log10 from -12 to 10 in steps of 1/2900
DOCS = pa.struct([("doc_id", pa.int64()), ("learn", pa.bool_()), ("tokens", pa.int64()), ("sums", pa.list_(pa.float64()))])
DOCS_SQL = "array<struct<doc_id:long,learn:boolean,tokens:long,sums:array<double>>>"


def _pack(values: np.ndarray) -> bytes:
    """Differences of 64-bit values, byte plane by byte plane, compressed."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _places(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values in a short ascending array, -1 for others."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _before(sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What stands before each token of some texts."""
    before = np.r_[START, words[:-1]]
    before[np.cumsum(sizes)[:-1]] = START
    return before


def _pair_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return words * np.uint64(0x9E3779B97F4A7C15) + before


class Sequence:
    """Ascending distinct 64-bit values, searchable without unpacking."""

    def __init__(self, values: np.ndarray):
        top = int(values[-1]) if len(values) else 0
        self.bytes = next(b for b in range(9) if top >> 8 * b <= max(16, len(values)))
        heads = values >> np.uint64(8 * self.bytes) if self.bytes < 8 else np.zeros(len(values), np.uint64)
        self.starts = np.searchsorted(heads, np.arange((top >> 8 * self.bytes) + 2, dtype=np.uint64)).astype(np.uint32)
        tails = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.bytes].T)
        self._map = mmap.mmap(-1, max(1, tails.nbytes))  # outside the heap, and given back as soon as the shard is done
        self.tails = np.frombuffer(self._map, np.uint8, tails.size).reshape(tails.shape)
        self.tails[...] = tails
        self.steps = int(np.diff(self.starts).max(initial=0)).bit_length()

    def _tail(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for b, plane in enumerate(self.tails):
            out |= plane[at].astype(np.uint64) << np.uint64(8 * b)
        return out

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of the values, -1 for those not in the sequence."""
        n = self.tails.shape[1] if self.bytes else int(self.starts[-1])
        if not n:
            return np.full(len(values), -1)
        head = values >> np.uint64(8 * self.bytes) if self.bytes < 8 else np.zeros(len(values), np.uint64)
        inside = head < len(self.starts) - 1
        head = np.where(inside, head, 0).astype(np.int64)
        low, high = self.starts[head].astype(np.int64), self.starts[head + 1].astype(np.int64)
        behind = high.copy()
        tail = values & np.uint64((1 << 8 * self.bytes) - 1)
        for _ in range(self.steps):  # successor search within the bucket
            middle = (low + high) // 2
            less = (low < high) & (self._tail(np.minimum(middle, n - 1)) < tail)
            high = np.where(less | (low >= high), high, middle)
            low = np.where(less, middle + 1, low)
        hit = inside & (low < behind)
        hit[hit] = self._tail(low[hit]) == tail[hit]
        return np.where(hit, low, -1)


@dataclass(frozen=True)
class Corpus:
    """Totals over the training texts; frequent words and pairs are those of all texts, with their training counts."""

    documents: int
    tokens: int
    words: int
    discount: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    all_tokens: int
    pairs: np.ndarray  # ascending keys
    pair_words: np.ndarray
    pair_counts: np.ndarray

    def word_share(self, counts: np.ndarray) -> np.ndarray:
        """Discounted probability of words; a word never seen gets all that was discounted."""
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * self.words) / self.tokens


class PairTrie:
    """Words, their predecessors, and the smoothed weight of each pair seen in training."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, before: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], corpus: Corpus, strength: float):
        """Ascending words with counts, ascending predecessors, and ascending pairs: places of both, and how often."""
        self.corpus, self.strength = corpus, strength
        self.words, self.counts = Sequence(words), counts
        self.befores, self.width = Sequence(before), np.uint64(len(before) + 1)
        word, previous, times = pairs
        self.pairs = Sequence(word.astype(np.uint64) * self.width + previous.astype(np.uint64))
        weights = times + strength * corpus.word_share(self._whole_counts(words[word], counts[word]))
        self.values = np.rint((np.log10(weights) - LEAST) * STEPS).astype(np.uint16)

    def _whole_counts(self, words: np.ndarray, here: np.ndarray) -> np.ndarray:
        """Counts over all shards: frequent words are spread over several."""
        at = _places(self.corpus.frequent, words)
        return np.where(at >= 0, np.r_[self.corpus.frequent_counts, 0][at], here)

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """Training count of each word."""
        at = self.words.find(words)
        return self._whole_counts(words, np.where(at >= 0, np.r_[self.counts, 0][at], 0))

    def weights(self, words: np.ndarray, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of each word's smoothed weight after the word before it."""
        word, previous = self.words.find(words), self.befores.find(before)
        out = np.log10(self.strength * self.corpus.word_share(counts))
        both = np.flatnonzero((word >= 0) & (previous >= 0))
        at = self.pairs.find(word[both].astype(np.uint64) * self.width + previous[both].astype(np.uint64))
        out[both[at >= 0]] = self.values[at[at >= 0]] / STEPS + LEAST
        return out


def word_ids(words: pa.StringArray) -> np.ndarray:
    """64-bit hashes of the words, all of them eight bytes at a time; of very long words by another hash."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.r_[np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8)]
    blocks = np.lib.stride_tricks.sliding_window_view(data, 8)
    size, at, out = np.diff(offsets), np.arange(len(words)), np.zeros(len(words), np.uint64)
    for done in range(0, LONG_WORD, 8):
        at = at[size[at] > done]
        block = np.ascontiguousarray(blocks[offsets[at] + done]).view("<u8").ravel() & LOW_BYTES[np.minimum(size[at] - done, 8)]
        mixed = (out[at] ^ block ^ np.uint64(done + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        out[at] = mixed ^ mixed >> np.uint64(32)
    for i in at[size[at] > LONG_WORD]:
        out[i] = xxhash.xxh64_intdigest(data[offsets[i] : offsets[i + 1]].tobytes())
    return out


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token counts per text, and the tokens: word hashes, then the end."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = words.flatten()
    real = pc.greater(pc.binary_length(found), 0).to_numpy(zero_copy_only=False)  # white space at an end leaves empty words
    counts = np.diff(np.r_[0, np.cumsum(real)][words.offsets.to_numpy() - words.offsets[0].as_py()])
    ends = np.cumsum(counts + 1) - 1
    coded = found.dictionary_encode()
    out = np.full(counts.sum() + len(counts), END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[ends] = False
    out[is_word] = word_ids(coded.dictionary)[coded.indices.to_numpy()[real]]
    return counts + 1, out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, np.ndarray, np.ndarray]]:
    """Ids, learn flags, token counts and tokens of some documents at a time."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for b in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < b.num_rows:
            before = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, before + CHUNK_BYTES - size, "right")))
            waiting.append(b.slice(start, end - start))
            size += lengths[min(end, b.num_rows) - 1] - before
            start = end
            if size >= CHUNK_BYTES or start < b.num_rows:
                yield _chunk(waiting)
                waiting, size = [], 0
    if waiting:
        yield _chunk(waiting)


def _chunk(parts: list[pa.RecordBatch]) -> tuple[list, list, np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(parts).combine_chunks()
    return rows.column(0).to_pylist(), rows.column(2).to_pylist(), *_tokens(rows.column(1).chunk(0))


def _totals(texts: DataFrame) -> Corpus:
    """Exact totals over all training texts, and what is frequent in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learn, sizes, tokens in _chunks(batches):
            words, place, total = np.unique(tokens, return_inverse=True, return_counts=True)
            n = np.bincount(place[np.repeat(np.array(learn, bool), sizes)], minlength=len(words))
            # A pair that is frequent in all texts is so in some chunks; what the others leave out is less than half its share.
            keys = _pair_keys(tokens, _before(sizes, tokens))
            pairs, times = np.unique(keys, return_counts=True)
            often = times >= len(tokens) / (2 * FREQUENT)
            none = np.zeros(often.sum(), np.int64)
            columns = (np.r_[words, pairs[often]].view(np.int64), np.r_[n, none], np.r_[total, times[often]])
            kind = np.repeat([False, True], [len(words), len(none)])
            yield pa.RecordBatch.from_arrays([pa.array(kind), *map(pa.array, columns)], ["pair", "id", "n", "total"])

    found = texts.mapInArrow(run, "pair boolean, id long, n long, total long")
    counts = found.groupBy("pair", "id").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
    words = counts.where("not pair")
    once, twice, seen = (F.count_if(c) for c in (F.col("n") == 1, F.col("n") == 2, F.col("n") > 0))
    documents = F.max(F.when(F.col("id") == int(END), F.col("n")))
    tokens, all_tokens, distinct, n1, n2, docs = words.agg(F.sum("n"), F.sum("total"), seen, once, twice, documents).first()
    often = counts.where(F.col("total") >= max(1, (all_tokens or 0) / FREQUENT)).collect()  # at most FREQUENT words and as many pairs
    frequent = np.array(sorted((r.id % 2**64, r.n) for r in often if not r.pair), np.uint64).reshape(-1, 2)
    pairs = np.array(sorted(r.id % 2**64 for r in often if r.pair), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learn, sizes, tokens in _chunks(batches):
            at = _places(pairs, _pair_keys(tokens, _before(sizes, tokens)))
            here, first = np.unique(at, return_index=True)
            n = np.bincount(at[(at >= 0) & np.repeat(np.array(learn, bool), sizes)], minlength=len(pairs))
            here, first = here[here >= 0], first[here >= 0]
            yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(tokens[first].view(np.int64)), pa.array(n[here])], ["at", "word", "n"])

    pair_words, pair_counts = np.zeros(len(pairs), np.uint64), np.zeros(len(pairs), np.int64)
    if len(pairs):
        for at, word, n in texts.mapInArrow(count, "at long, word long, n long").groupBy("at").agg(F.first("word"), F.sum("n")).collect():
            pair_words[at], pair_counts[at] = word % 2**64, n
    discount = min(0.95, max(0.1, n1 / (n1 + 2 * n2))) if n1 else 0.5
    return Corpus(
        docs or 0, tokens or 0, distinct, discount, frequent[:, 0].copy(), frequent[:, 1].astype(np.int64),
        all_tokens or 0, pairs, pair_words, pair_counts,
    )


def _deal(texts: DataFrame, corpus: Corpus, shards: int, strength: float) -> DataFrame:
    """The tokens by shard, packed, and with each chunk's documents their sums over frequent pairs."""
    counts = np.r_[corpus.frequent_counts, 0][_places(corpus.frequent, corpus.pair_words)]  # a frequent pair's word is frequent
    weights = np.log10(corpus.pair_counts + strength * corpus.word_share(counts))
    weights -= np.log10(np.where(corpus.pair_words == END, corpus.documents, counts) + strength)
    values = np.stack([counts > 0, np.log10(counts + 1), weights])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, (ids, learn, sizes, words) in enumerate(_chunks(batches)):
            before, doc = _before(sizes, words), np.repeat(np.arange(len(sizes)), sizes)
            pair = _places(corpus.pairs, _pair_keys(words, before))
            done = pair >= 0
            sums = np.stack([np.bincount(doc[done], v[pair[done]], len(sizes)) for v in values], axis=1)
            words, before, doc = words[~done], before[~done], doc[~done]
            spread = _places(corpus.frequent, words) >= 0
            shard = ((words ^ np.where(spread, before, 0).astype(np.uint64)) % np.uint64(shards)).astype(np.int32)
            # By shard, then word, and for frequent words by the one before: neighbours that differ little pack well.
            room = np.uint64(64 - shards.bit_length())
            near = np.where(spread, (words >> np.uint64(44) << np.uint64(44)) | (before >> np.uint64(20)), words)
            order = np.argsort((shard.astype(np.uint64) << room) | (near >> (np.uint64(64) - room)))
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            about = [{"doc_id": i, "learn": f, "tokens": n, "sums": v} for i, f, n, v in zip(ids, learn, sizes.tolist(), sums.tolist())]
            flags = np.packbits(np.array(learn, bool)).tobytes()
            filled = np.flatnonzero(np.diff(ends))
            filled = filled if len(filled) else np.array([number % shards])  # the documents travel even if no token is left
            carrier = filled[((part >> 32) + number) % len(filled)]  # not the same shard for all chunks
            for s in filled:
                some = order[ends[s] : ends[s + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(s)], pa.int32()), pa.array([part + number]), pa.array([len(sizes)], pa.int32()),
                        pa.array([about if s == carrier else None], pa.list_(DOCS)),  # once per chunk
                        *(pa.array([v], pa.binary()) for v in (flags, _pack(doc[some]), _pack(words[some]), _pack(before[some]))),
                    ],
                    ["shard", "chunk", "n_docs", "docs", "learn", "doc", "word", "before"],
                )

    return texts.mapInArrow(deal, f"shard int, chunk long, n_docs int, docs {DOCS_SQL}, learn binary, doc binary, word binary, before binary")


def score(
    docs: DataFrame, learn_from: Column, strength: float = 300.0, tokens_per_shard: int = 2_500_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score`` of every row, from whole texts.

    Words are runs without ASCII white space with A-Z lower-cased; a text ends
    with one more token.  ``learn_from`` is a condition on the rows (null:
    false).  ``base_score`` is the log10 probability by add-one word counts,
    ``score`` by the pair model.  Null and empty texts are just an end.
    Repeated rows are scored, and counted, one by one.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("learn"),
    )
    corpus = _totals(texts)
    shards = max(1, round(corpus.all_tokens / tokens_per_shard))

    def score_shard(rows: pa.Table) -> pa.Table:
        """Per chunk of documents, the packed sums over this shard's words."""
        sizes = rows["n_docs"].to_numpy()
        starts = np.r_[0, np.cumsum(sizes)]
        doc = np.concatenate([(_unpack(p) + np.uint64(at)).astype(np.int32) for p, at in zip(rows["doc"], starts)])
        taught = np.concatenate([np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n) for b, n in zip(rows["learn"], sizes)]).astype(bool)[doc]

        def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values, place = np.unique(values, return_inverse=True)
            return values, place.astype(np.int32)

        words, word = distinct(np.concatenate([_unpack(p) for p in rows["word"]]))
        before, previous = distinct(np.concatenate([_unpack(p) for p in rows["before"]]))
        pairs, pair = distinct(word.astype(np.int64) * len(before) + previous)
        del previous
        pair_word, pair_before = np.divmod(pairs, len(before))
        times, counts = np.bincount(pair[taught], minlength=len(pairs)), np.bincount(word[taught], minlength=len(words))
        seen, seen_word = times > 0, counts > 0
        place = np.cumsum(seen_word) - 1
        trie = PairTrie(words[seen_word], counts[seen_word], before, (place[pair_word[seen]], pair_before[seen], times[seen]), corpus, strength)
        counts = trie.word_counts(words)
        weights = trie.weights(words[pair_word], before[pair_before], counts[pair_word])
        # Below the line: a word stands before the next token, and before a text's first word stands its start.
        weights -= np.log10(np.where(words == END, corpus.documents, counts) + strength)[pair_word]
        sums = np.stack([np.bincount(doc, v[place], starts[-1]) for v, place in ((counts > 0, word), (np.log10(counts + 1), word), (weights, pair))])
        packed = [zstandard.compress(sums[:, a:b].tobytes(), 1) for a, b in zip(starts, starts[1:])]
        return pa.table({"chunk": rows["chunk"], "sums": pa.array(packed, pa.binary()), "docs": rows["docs"]})

    def add_up(rows: pa.Table) -> pa.Table:
        """The documents of one chunk with their sums over all shards and frequent pairs."""
        sums = sum(np.frombuffer(zstandard.decompress(p.as_py()), np.float64).reshape(3, -1) for p in rows["sums"])
        docs = next(d for d in rows["docs"] if d.is_valid).values
        sums = sums + docs.field("sums").flatten().to_numpy().reshape(-1, 3).T
        return pa.table({
            "doc_id": docs.field("doc_id"), "learned": docs.field("learn"), "n_tokens": docs.field("tokens"),
            "n_known": np.rint(sums[0]).astype(np.int64), "base": sums[1], "pair": sums[2],
        })

    packed = _deal(texts, corpus, shards, strength)
    parts = packed.groupBy("shard").applyInArrow(score_shard, f"chunk long, sums binary, docs {DOCS_SQL}")
    whole = parts.groupBy("chunk").applyInArrow(add_up, "doc_id long, learned boolean, n_tokens long, n_known long, base double, pair double")
    base = F.col("base") - F.col("n_tokens") * float(np.log10(corpus.tokens + corpus.words + 1))
    return whole.select("doc_id", "learned", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), F.col("pair").alias("score"))
