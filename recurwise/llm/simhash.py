"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_bits`` of each other are found by the generalised
pigeonhole principle.  The 64 bits are grouped into parts, correlated bits
together; each part i gets a threshold t_i with ``sum(t_i) = max_bits - parts + 1``.
Two fingerprints within ``max_bits`` must then agree up to t_i bits on some
part i, so it is enough to probe each part with all values within t_i of the
fingerprint's own and to verify the full distance.  The thresholds may differ;
dynamic programming picks the number of parts and the thresholds with the
least estimated work.

Equal fingerprints are collapsed before anything is joined, so a text copied
any number of times costs one probe.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.llm.components import connected_components
from recurwise.llm.text import id_and_text, to_bytes
from recurwise.sources.store import shared_dir

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Bits set in more than half of the XXH64 hashes of the text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(rows), 1 << 16):
        counts += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = np.array([fingerprint(t, shingle) for t in to_bytes(b.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(codes)], ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def _bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of codes, and how many have both bit i and bit j set (bit 0 is the lowest)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((64, 64))
        for b in batches:
            raw = b.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            n += len(bits)
            both += bits.T @ bits
        cells = np.r_[n, both.ravel()].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = codes.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(1 + 64 * 64)
    for row in sums.collect():  # 4,097 sums
        cells[row.cell] = row.n
    return int(cells[0]), cells[1:].reshape(64, 64)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of even size, each grown from a bit by the ones most correlated with it."""
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        part = [max(left, key=lambda b: (related[b, left].sum(), -b))]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: (related[b, part].sum(), -b)))
            left.remove(part[-1])
        groups.append(sorted(part))
    return groups


def allocate_thresholds(n: int, both: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The least estimated work, and the thresholds (-1: part not probed) that sum to ``max_bits - parts + 1`` with it.

    Work of a part at threshold t: its probes, and the candidates they meet,
    estimated from how often two codes disagree on each of its bits.
    """
    n = max(n, 1)
    p = both.diagonal() / n
    best = {0: (0.0, [])}
    for part in groups:
        apart = np.array([1.0])  # chance that two codes differ in 0, 1, ... of the part's bits
        for d in 2 * p[part] * (1 - p[part]):
            apart = np.convolve(apart, [1 - d, d])
        work = {-1: 0.0}
        for t in range(max_bits + 1):
            work[t] = n * sum(comb(len(part), r) for r in range(t + 1)) + n * n / 2 * apart[: t + 1].sum()
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, w in work.items():
                if spent + t not in step or cost + w < step[spent + t][0]:
                    step[spent + t] = (cost + w, [*chosen, t])
        best = step
    return best[max_bits - len(groups) + 1]


def choose_parts(n: int, both: np.ndarray, max_bits: int) -> tuple[list[list[int]], list[int]]:
    """The grouping of the bits, and its thresholds, that need the least work: few parts for many codes, more for few."""
    counts = range(min(2, max_bits + 1), max_bits + 2)
    plans = [(allocate_thresholds(n, both, groups, max_bits), groups) for groups in (group_bits(n, both, k) for k in counts)]
    (_, thresholds), groups = min(plans, key=lambda p: p[0][0])
    return groups, thresholds


def near_pairs(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: nodes whose distinct fingerprints differ in at most ``max_bits`` bits, from ``codes(node, fingerprint)``.

    A pair may come once for each part that finds it.
    """
    n, both = _bit_statistics(codes)
    groups, thresholds = choose_parts(n, both, max_bits)

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    index, probe = [], []
    for k, (part, t) in enumerate(zip(groups, thresholds)):
        mask = signed(sum(1 << b for b in part))
        flips = [signed(sum(1 << b for b in bits)) for r in range(t + 1) for bits in combinations(part, r)]
        index += [(k, mask, 0)] * (t >= 0)
        probe += [(k, mask, f) for f in flips]

    def keyed(keys: list[tuple[int, int, int]], node: str, code: str) -> DataFrame:
        made = F.inline(F.array(*[F.struct(F.lit(k).alias("part"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip")) for k, m, f in keys]))
        rows = codes.select(made, F.col("node").alias(node), F.col("fingerprint").alias(code))
        return rows.select("part", F.col(code).bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("value"), node, code)

    # One direction is enough: the ball around a value holds the other value whichever of the two probes.
    near = (F.col("fa") < F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
    return keyed(probe, "b", "fb").join(keyed(index, "a", "fa"), ["part", "value"]).where(near).select("a", "b")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest document id that links of close fingerprints lead to.

    Every row gets an answer.  Texts without words share fingerprint 0 and link
    like others.  Repeated rows link to each other.  Rows without an id never
    name a component; a group made only of them has a null component.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    codes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    linked = connected_components(near_pairs(codes.where("node is not null"), max_bits))
    groups = codes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
