"""Removal of passages that an earlier document has, by fixed-block anchors.

A passage is a window of 50 consecutive words. Every document is cut into
blocks of 25 words, and any window contains one of its document's blocks
whole. The blocks are the reference index, and every run of 25 words of every
document probes it. Hits are extended to the windows around them, and equal
windows are matched exactly, which finds the maximal repeats. The document
with the smallest id keeps the passage; others lose all words that such
windows cover.

Blocks and probes travel as packed arrays of hashes, a few bytes each, and a
run that many documents of a task share travels once. What a task can tell about
its own documents goes to them directly, so that the bucket of a common passage
gets one entry for each task and not for each copy. Windows are compared by 96
bits of two hashes.

Null texts have no words. Ids must be unique but for repeated rows with equal
text, which get equal results; a row with a null id neither loses words nor
makes others lose any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

WINDOW, BLOCK = 50, 25

#: Words hashed together in a task, and characters of text whose runs meet in one bucket.
WORDS_AT_ONCE, BUCKET_CHARS = 500_000, 8_000_000

_KEY_BITS = 39
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_PACKED = "bucket long, keys binary, docs binary, places binary"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class Texts:
    """Documents laid end to end as word hashes, with hashes of every run of words."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = [(t or "").encode().split() for t in texts]  # on bytes, at ASCII white space
        self.ids = np.array(ids, np.int64)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.values = np.fromiter((xxhash.xxh3_64_intdigest(w) for own in words for w in own), np.uint64, int(self.sizes.sum()))
        self.doc = np.repeat(np.arange(len(ids)), self.sizes)

    def starts(self, width: int) -> np.ndarray:
        """Positions from which so many words lie within one document."""
        at = np.arange(len(self.values))
        return at[at + width <= self.ends[self.doc]] if len(at) else at

    def place(self, at: np.ndarray) -> np.ndarray:
        """Positions within their documents."""
        return at - (self.ends - self.sizes)[self.doc[at]]

    def runs(self, width: int, at: np.ndarray, kind: int = 0) -> np.ndarray:
        """A 64-bit hash of the run of words from each position: a polynomial over the words' hashes."""
        base, n = int(_MULTIPLIERS[kind]), len(self.values)
        values = self.values ^ (self.values >> np.uint64(31 * kind)) if kind else self.values
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(base, n)[:n])])
        h = (sums[at + width] - sums[at]) * _powers(pow(base, -1, 1 << 64), n)[at]
        h = (h ^ (h >> np.uint64(32))) * _MULTIPLIERS[1 - kind]
        return h ^ (h >> np.uint64(29))


def _planes(x: np.ndarray) -> bytes:
    """Differences of whole numbers, byte by byte, so that shuffle compression removes the empty ones."""
    return np.diff(x, prepend=x.dtype.type(0)).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(size, -1).T.copy().view(kind).ravel(), dtype=kind)


def _dealt(bucket: np.ndarray, buckets: int, keys: np.ndarray, docs: np.ndarray, places: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Packed rows, one for each bucket. `keys` is a table of bytes, a row for each entry."""
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]):
        own = order[a:b]
        rows.append((int(bucket[a]), keys[own].tobytes(), _planes(docs[own]), None if places is None else _planes(places[own])))
    if rows:
        types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["bucket", "keys", "docs", "places"])


def _bytes_of(x: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize)[:, :size]


def _in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold about WORDS_AT_ONCE words together, or a single longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // (6 * WORDS_AT_ONCE))) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _cuts(x: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of equal values begin and end."""
    begin = np.flatnonzero(np.concatenate([np.ones(min(len(x), 1), bool), x[1:] != x[:-1]])).tolist()
    return list(zip(begin, [*begin[1:], len(x)]))


def _by_group(docs: np.ndarray, values: np.ndarray, groups: int) -> pa.Table:
    """Documents and their values packed by groups of documents, so that a bucket gives few rows."""
    group = docs % groups
    order = np.lexsort((docs, group))
    docs, values, group = docs[order], values[order], group[order]
    cuts = _cuts(group)
    return pa.table({"group": pa.array([int(group[a]) for a, _ in cuts], pa.int64()),
                     "docs": pa.array([_planes(docs[a:b]) for a, b in cuts], pa.binary()),
                     "values": pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())})


def _by_document(kind: type) -> Callable[[pa.Table], pa.Table]:
    """A group's documents, each with all its values."""

    def unpack(table: pa.Table) -> pa.Table:
        docs = np.concatenate([_from_planes(d, np.int64) for d in table["docs"].to_pylist()])
        values = np.frombuffer(b"".join(table["values"].to_pylist()), kind)
        order = np.argsort(docs, kind="stable")
        docs, values = docs[order], values[order]
        cuts = _cuts(docs)
        return pa.table({"doc_id": pa.array([int(docs[a]) for a, _ in cuts], pa.int64()),
                         "found": pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())})

    return unpack


def _entries(table: pa.Table, key_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's entries: keys as rows of bytes, documents and places (if any)."""
    rows = table.to_pylist()
    docs = [_from_planes(r["docs"], np.int64) for r in rows]
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint8).reshape(-1, key_size)
    places = [_from_planes(r["places"], np.int32) for r in rows if r["places"] is not None]
    return keys, np.concatenate(docs), np.concatenate(places) if places else np.empty(0, np.int32)


def _wide(keys: np.ndarray) -> np.ndarray:
    """Rows of up to eight bytes as numbers."""
    out = np.zeros((len(keys), 8), np.uint8)
    out[:, :keys.shape[1]] = keys
    return out.view(np.uint64).ravel()


def _codes(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a block-long run begins in a text of at least a window, and its code: bucket, then key."""
    at = texts.starts(BLOCK)
    at = at[texts.sizes[texts.doc[at]] >= WINDOW]
    h = texts.runs(BLOCK, at)
    return at, (h >> np.uint64(_KEY_BITS)) % np.uint64(buckets) << np.uint64(_KEY_BITS) | h & np.uint64((1 << _KEY_BITS) - 1)


def _probe(buckets: int, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks and runs of each text, by bucket. A key is followed by a bit that marks reference blocks.

    Whole codes of runs that are known to be hits follow in buckets of their
    own, one for each group of documents.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_portions(batches):
            texts = Texts(rows["doc_id"].to_pylist(), rows["text"].to_pylist())
            at, code = _codes(texts, buckets)
            if not len(at):
                continue
            is_block = texts.place(at) % BLOCK == 0
            order = np.argsort(code, kind="stable")
            new = np.diff(code[order], prepend=~code[order[0]]) != 0
            begin = np.flatnonzero(new)
            count = np.diff(begin, append=len(order))
            hit_here = (np.add.reduceat(is_block[order], begin, dtype=np.int64) > 0) & (count > 1)
            local = np.zeros(len(at), bool)
            local[order] = np.repeat(hit_here, count)
            stands = order[begin[hit_here]]  # one entry stands for all that share a key here
            is_block[stands] = True
            travels = ~local
            travels[stands] = True
            key = (code & np.uint64((1 << _KEY_BITS) - 1)) << np.uint64(1) | is_block.astype(np.uint64)
            bucket, docs = (code >> np.uint64(_KEY_BITS)).astype(np.int64), texts.ids[texts.doc[at]]
            yield from _dealt(bucket[travels], buckets, _bytes_of(key[travels], 5), docs[travels], None)
            yield from _dealt(buckets + docs[local] % groups, buckets + groups, _bytes_of(code[local], 8), docs[local], None)

    return probe


def _hits(buckets: int, groups: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """For each document of a bucket, the codes of runs that equal a block of another document."""

    def hits(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        if bucket >= buckets:
            code, docs, _ = _entries(table, 8)
            return _by_group(docs, _wide(code), groups)
        keys, docs, _ = _entries(table, 5)
        keys = _wide(keys)
        code = np.uint64(bucket) << np.uint64(_KEY_BITS) | keys >> np.uint64(1)
        order = np.argsort(code, kind="stable")
        begin = np.flatnonzero(np.diff(code[order], prepend=~code[order[0]]))
        shared = (np.bitwise_or.reduceat(keys[order] & np.uint64(1), begin) > 0) & (
            np.minimum.reduceat(docs[order], begin) != np.maximum.reduceat(docs[order], begin))
        hit = np.zeros(len(docs), bool)
        hit[order] = np.repeat(shared, np.diff(begin, append=len(order)))
        return _by_group(docs[hit], code[hit], groups)

    return hits


def _later(docs: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each entry's pair of hashes also occurs with a smaller document."""
    later = np.zeros(len(docs), bool)
    if len(docs):
        order = np.lexsort((docs, second, first))
        a, b = first[order], second[order]
        begin = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        smallest = np.repeat(docs[order][begin], np.diff(begin, append=len(order)))
        later[order] = docs[order] > smallest
    return later


def _extend(buckets: int, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows around the hits of each text, by bucket; those known to be repeats by group of documents, without keys."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_portions(batches):
            rows = rows.filter(rows["found"].is_valid())
            if not rows.num_rows:
                continue
            texts = Texts(rows["doc_id"].to_pylist(), rows["text"].to_pylist())
            at, code = _codes(texts, buckets)
            found = np.frombuffer(b"".join(rows["found"].to_pylist()), np.uint64)
            hits = at[np.isin(code, found)]
            around = np.zeros(len(texts.values) + 1, np.int64)
            np.add.at(around, np.maximum(hits - (WINDOW - BLOCK), hits - texts.place(hits)), 1)
            np.add.at(around, hits + 1, -1)
            windows = texts.starts(WINDOW)
            windows = windows[np.cumsum(around)[windows] > 0]
            if not len(windows):
                continue
            first, second = texts.runs(WINDOW, windows), texts.runs(WINDOW, windows, 1) & np.uint64(0xFFFFFFFF)
            docs, places = texts.ids[texts.doc[windows]], texts.place(windows).astype(np.int32)
            later = _later(docs, first, second)
            keys = np.concatenate([_bytes_of(first, 8), _bytes_of(second, 4)], axis=1)
            bucket = ((first >> np.uint64(_KEY_BITS)) % np.uint64(buckets)).astype(np.int64)
            yield from _dealt(bucket[~later], buckets, keys[~later], docs[~later], places[~later])
            yield from _dealt(buckets + docs[later] % groups, buckets + groups, keys[later, :0], docs[later], places[later])

    return extend


def _repeats(buckets: int, groups: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """For each document of a bucket, where windows begin that a smaller document has too."""

    def repeats(key: tuple, table: pa.Table) -> pa.Table:
        keys, docs, places = _entries(table, 12)
        if key[0].as_py() >= buckets:
            return _by_group(docs, places, groups)
        repeated = _later(docs, _wide(keys[:, :8]), _wide(keys[:, 8:]))
        return _by_group(docs[repeated], places[repeated], groups)

    return repeats


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated windows cover."""
    for rows in _in_portions(batches):
        sizes, removed, kept = [], [], []
        for text, found in zip(rows["text"].to_pylist(), rows["found"].to_pylist()):
            words = (text or "").encode().split()
            sizes.append(len(words))
            if found:
                cover = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(np.frombuffer(found, np.int32))
                cover[starts] += 1
                cover[starts + WINDOW] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and `kept`, the other words joined by spaces."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(2 * spark.sparkContext.defaultParallelism, -(-chars // BUCKET_CHARS))
    named = docs.where(F.col("doc_id").isNotNull())
    # Texts move once: both joins below read the same exchange.
    placed = named.repartition("doc_id")

    groups = max(2 * spark.sparkContext.defaultParallelism, buckets // 16)
    packed = "group long, docs binary, values binary"
    per_document = lambda found, kind: found.groupBy("group").applyInArrow(_by_document(kind), "doc_id long, found binary").hint("shuffle_hash")
    hits = named.mapInArrow(_probe(buckets, groups), _PACKED).groupBy("bucket").applyInArrow(_hits(buckets, groups), packed)
    windows = placed.join(per_document(hits, np.uint64), "doc_id", "left").mapInArrow(_extend(buckets, groups), _PACKED)
    repeats = windows.groupBy("bucket").applyInArrow(_repeats(buckets, groups), packed)
    out = "doc_id long, n_words long, n_removed long, kept string"
    unnamed = docs.where(F.col("doc_id").isNull()).withColumn("found", F.lit(None).cast("binary"))
    return placed.join(per_document(repeats, np.int32), "doc_id", "left").mapInArrow(_remove, out).unionByName(unnamed.mapInArrow(_remove, out))
