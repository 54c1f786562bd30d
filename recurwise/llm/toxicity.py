"""Toxicity scores from sentence evidence, trained on document labels only.

Multiple-instance learning: a document is a bag of sentences and is toxic when
at least one of them is.  Each sentence gets a probability from a logistic
model over its words; noisy-or combines them, ``1 - prod(1 - p)``, and the
gradient of the document's loss flows back to the sentences, so the model
learns which sentences offend without ever seeing a sentence label.

A word is described by itself and by its first letters, which carries over to
inflected and compound forms that the labelled rows do not contain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.llm.text import id_and_text, to_bytes

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
BUCKETS = 1 << 20
WORDS_KEPT = 500_000  # remembered word weights per task; forgotten ones are computed again


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word; short words repeat their last prefix."""
    parts = [word + "$", *("^" + word[:n] for n in PREFIXES)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Spans of the sentences of a text, without their ending marks."""
    spans, start = [], 0
    for end in SENTENCE_END.finditer(text or ""):
        spans.append((start, end.start()))
        start = end.end()
    spans.append((start, len(text or "")))
    return [(a, b) for a, b in spans if b > a]


@dataclass
class ToxicityModel:
    """Feature weights and the score of a sentence without any evidence."""

    weights: np.ndarray
    bias: float
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "_known": {}}

    def _word(self, word: str) -> float:
        if len(self._known) >= WORDS_KEPT:
            self._known.clear()
        value = self._known[word] = float(self.weights[word_features(word)].sum())
        return value

    def sentence_scores(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence: the places to look at in a toxic text."""
        return [(a, b, float(1 / (1 + np.exp(-self._logit(text[a:b].lower()))))) for a, b in sentences(text)]

    def _logit(self, sentence: str) -> float:
        known = self._known.get
        total = self.bias
        for w in dict.fromkeys(WORD.findall(sentence)):  # once each, as in training
            v = known(w)
            total += self._word(w) if v is None else v
        return min(total, 30.0)

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences; a text without words scores as one empty sentence."""
        logits = [self._logit(s) for s in SENTENCE_END.split((text or "").lower()) if s]
        return float(-np.expm1(-np.logaddexp(0, np.array(logits or [self.bias])).sum()))


def fit_texts(
    texts: list[str | None], labels: list[int], epochs: int = 10, rate: float = 0.5, rare: int = 8, seed: int = 7
) -> ToxicityModel:
    """Fit the sentence model to document labels with mini-batches of documents (AdaGrad).

    Features found in fewer than ``rare`` sentences carry no weight: they would
    explain the few documents that hold them and nothing else.
    """
    ids: dict[str, int] = {"": 0}
    words, sentence_at, doc_at = [], [0], [0]
    for text in texts:
        for s in SENTENCE_END.split((text or "").lower()) or [""]:
            words.extend(ids.setdefault(w, len(ids)) for w in sorted(set(WORD.findall(s))) or [""])
            sentence_at.append(len(words))
        doc_at.append(len(sentence_at) - 1)
    words, sentence_at, doc_at = np.array(words, np.int32), np.array(sentence_at), np.array(doc_at)
    table = np.array([word_features(w) for w in ids])
    seen = np.bincount(table.ravel(), np.repeat(np.bincount(words, minlength=len(ids)), table.shape[1]), BUCKETS)
    used = np.flatnonzero(seen >= rare)
    place = np.zeros(BUCKETS, np.int32)  # 0: no weight
    place[used] = np.arange(1, len(used) + 1)
    table = place[table]
    y = np.array(labels, dtype=np.float64)
    w, g2 = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-2)
    bias, b2 = -5.0, 1.0
    shuffle = np.random.default_rng(seed)
    for _ in range(epochs if len(y) else 0):
        for docs in np.array_split(shuffle.permutation(len(y)), max(1, len(y) // 64)):
            n_sent = doc_at[docs + 1] - doc_at[docs]
            first_sent = np.r_[0, n_sent.cumsum()[:-1]]
            sents = np.repeat(doc_at[docs] - first_sent, n_sent) + np.arange(n_sent.sum())
            n_words = sentence_at[sents + 1] - sentence_at[sents]
            first_word = np.r_[0, n_words.cumsum()[:-1]]
            feats = table[words[np.repeat(sentence_at[sents] - first_word, n_words) + np.arange(n_words.sum())]]
            logit = np.clip(bias + np.add.reduceat(w[feats].sum(1), first_word), -30, 30)
            clean = np.add.reduceat(np.logaddexp(0, logit), first_sent)  # -log P(no sentence offends)
            p_doc = np.clip(-np.expm1(-clean), 1e-6, 1.0)
            # d loss / d logit of a sentence = p_sentence * (1 - y / p_document)
            grad = np.repeat(1 - y[docs] / p_doc, n_sent) / (1 + np.exp(-logit))
            g = np.bincount(feats.ravel(), np.repeat(np.repeat(grad, n_words), feats.shape[1]), len(w))
            g[0] = 0
            g2 += g * g
            w -= rate * g / np.sqrt(g2)
            b2 += grad.sum() ** 2
            bias -= rate * grad.sum() / np.sqrt(b2)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w[1:]
    return ToxicityModel(weights, float(bias))


def fit(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_documents: int = 16_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents, picked by a hash of their id.

    ``usable`` is a condition on the labels table that sets rows aside.  Rows
    with a null id or label teach nothing; without any labelled row the model
    finds every text clean.  One task fits the model, so the bound on the
    sample also bounds that task; the texts never reach the driver.
    """
    known = labels.where(F.lit(True) if usable is None else usable)
    known = known.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), (F.col(f"`{label_col}`") > 0).cast("int").alias("label"))
    known = known.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents)
    sample = id_and_text(docs, id_col, text_col).join(F.broadcast(known), "doc_id")  # at most max_documents short rows

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows).drop_duplicates("doc_id").sort_values("doc_id")
            model = fit_texts(rows["text"].tolist(), rows["label"].tolist())
            yield pd.DataFrame({"bias": [model.bias], "weights": [zlib.compress(model.weights.tobytes(), 1)]})

    fitted = sample.repartition(1).mapInPandas(learn, "bias double, weights binary").first()
    if fitted is None:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -10.0)
    return ToxicityModel(np.frombuffer(zlib.decompress(fitted["weights"]), np.float32), fitted["bias"])


def _scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    return np.array([model.score(t.decode("utf-8", "replace") if t else None) for t in to_bytes(texts)], np.float64)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each document is toxic, 0 to 1, from its whole text.

    Null and empty texts get the low score of a sentence without evidence;
    repeated rows and null ids keep a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(_scores(model, b.column(1)))], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(_scores(model, b.column(b.schema.get_field_index(text_col))) < threshold))

    return docs.mapInArrow(run, docs.schema)


def offending_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, start, end, score`` of each sentence that reaches the threshold on its own (character offsets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [
                (i, s, e, p)
                for i, t in zip(b.column(0).to_pylist(), to_bytes(b.column(1)))
                for s, e, p in model.sentence_scores(t.decode("utf-8", "replace") if t else None)
                if p >= threshold
            ]
            ids, starts, ends, scores = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(scores, pa.float64())],
                ["doc_id", "start", "end", "score"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, start int, end int, score double")
