"""Importance resampling: drawing the documents that most resemble a target collection.

A text's features are its runs of one to three words, hashed into buckets. A
bucket's gain is the logarithm of how much commoner it is in the target than in
the documents, and a document's weight is the sum of its features' gains.
Weights with Gumbel noise added, highest first, are a draw without replacement
by importance.

Texts repeat many of their lines. Line ends separate words, so a text is cut at
them: the features within each distinct line that a task has in hand are counted
once and multiplied by how often the line occurs, and the few runs of words that
cross from line to line are added for each text. Only counts by bucket leave
the tasks.

Null texts have no words. Rows that repeat an id are documents of their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchlens.llm.ranks import numbered
from pitchlens.session import materialised

BUCKETS = 10_000

#: Longest run of words that is a feature.
LONGEST = 3

#: Characters of distinct lines that a task holds at a time.
CHARS_AT_ONCE = 8_000_000

# Letters A-Z become lower case; all other ASCII characters but digits and a-z separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _zeros_tables() -> np.ndarray:
    """For each n, what 2**n zero bytes after a text do to each byte of its CRC-32."""
    octets = np.arange(256, dtype=np.uint32)
    step = octets.copy()
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ 0xEDB88320, step >> 1).astype(np.uint32)
    crc = octets << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [step[crc & 255] ^ crc >> 8]
    for _ in range(31):
        tables.append(_after_zeros(tables[-1], tables[-1]))
    return np.array(tables)


def _after_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zeros_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def _joined(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings joined by a space, from those of both and the bytes of the second."""
    crc = _after_zeros(first, _ZEROS[0]) ^ _SPACE
    for n in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(sizes >> n & 1)
        crc[longer] = _after_zeros(crc[longer], _ZEROS[n])
    return crc ^ second


class Words:
    """The words of several lines laid end to end, as their CRC-32 and size in bytes."""

    def __init__(self, lines: list[list[bytes]]):
        flat = [w for line in lines for w in line]
        self.counts = np.fromiter(map(len, lines), np.int64, len(lines))
        self.crc = np.fromiter(map(zlib.crc32, flat), np.uint32, len(flat))
        self.sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        self.line = np.repeat(np.arange(len(lines)), self.counts)

    def runs(self, crc: np.ndarray, sizes: np.ndarray, wanted: Callable[[int], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where runs of two words and more begin, and their buckets; wanted(n) tells which runs of n words count."""
        run = crc
        for n in range(2, LONGEST + 1):
            if len(crc) < n:
                return
            run = _joined(run[:len(crc) - n + 1], crc[n - 1:], sizes[n - 1:])
            own = np.flatnonzero(wanted(n))
            yield own, run[own] % BUCKETS

    def within(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lines and buckets of all features within lines."""
        yield self.line, self.crc % BUCKETS
        for at, bucket in self.runs(self.crc, self.sizes, lambda n: self.line[n - 1:] == self.line[:len(self.line) - n + 1]):
            yield self.line[at], bucket

    def across(self, lines: np.ndarray, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Texts and buckets of the features that cross line ends, for texts given as sequences of lines.

        Only the outer words of a line can be part of one, so longer lines are
        reduced to these.
        """
        edge = LONGEST - 1
        count = self.counts[lines]
        kept = np.minimum(count, 2 * edge)
        place = np.repeat(np.arange(len(lines)), kept)
        nth = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)
        skipped = np.where(nth >= edge, (count - kept)[place], 0)
        at = (np.cumsum(self.counts) - self.counts)[lines][place] + nth + skipped
        text = texts[place]
        crosses = lambda n: (place[n - 1:] != place[:len(place) - n + 1]) & (text[n - 1:] == text[:len(text) - n + 1])
        for begin, bucket in self.runs(self.crc[at], self.sizes[at], crosses):
            yield text[begin], bucket


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in portions, each with the words of its distinct lines, their occurrences, and the texts as lines."""

    def portion() -> tuple[list, list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        lines, texts = np.array(own_lines, np.int64), np.repeat(np.arange(len(rows)), sizes)
        return rows, [line.split() for line in known], np.bincount(lines, minlength=len(known)), lines, texts

    rows, known, own_lines, sizes, held = [], {}, [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            # Marks at which words end anyway may differ between equal lines.
            lines = (row.pop("text") or "").encode().split(b"\n")
            before = len(known)
            own_lines += [known.setdefault(line.translate(_LETTERS), len(known)) for line in lines]
            held += sum(map(len, lines)) if len(known) > before else 0
            sizes.append(len(lines))
            rows.append(row)
            if held > CHARS_AT_ONCE or len(own_lines) > CHARS_AT_ONCE // 16:
                yield portion()
                rows, known, own_lines, sizes, held = [], {}, [], [], 0
    if rows:
        yield portion()


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for _, lines, occurrences, sequence, texts in _portions(batches):
        words = Words(lines)
        for line, bucket in words.within():
            total += np.bincount(bucket, occurrences[line], BUCKETS).astype(np.int64)
        for _, bucket in words.across(sequence, texts):
            total += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket: one number a bucket, whatever the table's size."""
    counted = texts.select("text").mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: a thousand times the logarithm of its smoothed share in the target over that in the source."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lines, _, sequence, texts in _portions(batches):
            words = Words(lines)
            # Sums of whole numbers below 2**53 are exact in bincount's doubles.
            in_line = np.zeros((2, len(lines)))
            for line, bucket in words.within():
                in_line += [np.bincount(line, minlength=len(lines)), np.bincount(line, gain[bucket], len(lines))]
            total = np.array([np.bincount(texts, values[sequence], len(rows)) for values in in_line])
            for text, bucket in words.across(sequence, texts):
                total += [np.bincount(text, minlength=len(rows)), np.bincount(text, gain[bucket], len(rows))]
            size = np.bincount(texts, words.counts[sequence], len(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["doc_id"] for r in rows], pa.int64()), *(pa.array(c.astype(np.int64)) for c in (size, *total))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and, if it is drawn, its rank.

    Drawn are so many percent of the documents with at least `least_words`
    words, those of highest score; ties go to the smaller id. `target` has a
    column `text`. The noise depends on the id and the seed alone.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigh(gain), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).withColumn("long_enough", F.col("n_words") >= least_words)
    scored = materialised(scored, "weighed-documents")  # dealing rows into ranges reads them twice
    ranked = numbered(scored, F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_features"), name="place")
    drawn = percent * scored.where("long_enough").count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
