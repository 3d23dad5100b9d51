"""Incremental removal of lines that many documents share, which deletions undo.

An index holds an exact reference count for every distinct line, the number of
documents that have it, and a cuckoo filter for every shard of lines. The
filters hold the common lines only: one enters when its count reaches the limit
and leaves when deletions take the count below it. So documents can be added and
deleted in any order, and a line comes back once few documents are left with it.

To clean documents, the lines of each group of documents are tested against the
filters, a few groups and one shard at a time, and the few that pass are confirmed
by their counts.
Lines travel as digests, one for each group that has them, so that a line in
every document costs a few bytes a group.

Null texts are one empty line, and empty lines are never common. Rows that
repeat an id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlens.session import materialised

#: Documents that must have a line for it to be common.
LEAST_DOCUMENTS = 10

#: Common lines in a shard, on average, and characters of text in a group of documents.
SHARD_LINES, GROUP_CHARS = 1 << 16, 4_000_000

#: Groups of documents whose lines one task tests at a time, if there is one shard. With more shards it tests fewer lines of more groups.
TESTED_GROUPS = 8

_SPACE = b" \t\n\v\f\r"


def key_of(line: bytes) -> bytes:
    """What lines that count as equal share: a digest without outer white space and case. Empty for blank lines."""
    bare = line.strip(_SPACE)
    return xxhash.xxh3_128_digest(bare.lower()) if bare else b""  # on bytes both know ASCII only


class CuckooFilter:
    """A set of 16-byte digests kept as 16-bit marks, with deletion and without false negatives.

    A mark lies in one of two buckets of four. A mark that finds no place after
    many moves is kept in an overflow list. Only digests that are in the set
    may be deleted, and none may be added twice.
    """

    SLOTS, MOVES = 4, 500

    def __init__(self, lines: int = SHARD_LINES, packed: bytes | None = None):
        self.buckets = 1 << max(4, (2 * lines // self.SLOTS - 1).bit_length())
        table = np.zeros(self.buckets * self.SLOTS, np.uint16) if packed is None else np.frombuffer(packed[:2 * self.buckets * self.SLOTS], np.uint16).copy()
        self.table = table.reshape(self.buckets, self.SLOTS)
        #: How a mark's two buckets differ.
        self.flips = np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20) & np.uint64(self.buckets - 1)
        self.overflow = [] if packed is None else np.frombuffer(packed[table.nbytes:], np.uint64).tolist()

    def packed(self) -> bytes:
        return self.table.tobytes() + np.array(self.overflow, np.uint64).tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marks and both buckets of digests, given as rows of two numbers."""
        mark = keys[:, 1] % np.uint64(65535) + np.uint64(1)
        first = keys[:, 0] >> np.uint64(32) & np.uint64(self.buckets - 1)
        return mark, first, first ^ self.flips[mark]

    @staticmethod
    def _entry(mark: int, first: int, second: int) -> int:
        return min(first, second) << 16 | mark - 1

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        found = (self.table[first] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)
        if self.overflow:
            found |= np.isin(np.minimum(first, second) << np.uint64(16) | mark - np.uint64(1), np.array(self.overflow, np.uint64))
        return found

    def add(self, keys: np.ndarray) -> None:
        rng = np.random.default_rng(1)
        for mark, *buckets in zip(*(c.tolist() for c in self._places(keys))):
            for move in range(self.MOVES):
                free = [(b, s) for b in buckets for s in range(self.SLOTS) if not self.table[b, s]]
                if free:
                    self.table[free[0]] = mark
                    break
                # Take the place of another mark, which moves to its other bucket.
                place = buckets[move % len(buckets)], int(rng.integers(self.SLOTS))
                mark, self.table[place] = int(self.table[place]), mark
                buckets = [place[0] ^ int(self.flips[mark])]
            else:
                self.overflow.append(self._entry(mark, buckets[0], buckets[0] ^ int(self.flips[mark])))

    def remove(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*(c.tolist() for c in self._places(keys))):
            held = [(b, s) for b in (first, second) for s in range(self.SLOTS) if self.table[b, s] == mark]
            if held:
                self.table[held[0]] = 0
            else:
                self.overflow.remove(self._entry(mark, first, second))


@dataclass(frozen=True)
class LineIndex:
    """Reference counts (line, docs, was) and filters (shard, filter) of a collection's lines.

    `was` is the count before the last change.
    """

    counts: DataFrame
    filters: DataFrame
    shards: int
    least_docs: int


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _shard(shards: int):
    return F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")


def _lines_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct lines of each group's documents in a batch, with how many of them have each."""
    for batch in batches:
        found: dict[tuple[int, bytes], int] = {}
        for group, text in zip(batch["_group"].to_pylist(), batch["text"].to_pylist()):
            for key in set(map(key_of, (text or "").encode().split(b"\n"))) - {b""}:
                found[group, key] = found.get((group, key), 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([g for g, _ in found], pa.int64()), pa.array([k for _, k in found], pa.binary()), pa.array(found.values(), pa.int64())],
            names=["_group", "line", "docs"])


def _grouped(docs: DataFrame) -> tuple[DataFrame, int]:
    """The documents with the number of the group each belongs to, and how many groups there are."""
    groups = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS
    return docs.withColumn("_group", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups))), groups


def _group_lines(grouped: DataFrame) -> DataFrame:
    return grouped.select("_group", "text").mapInArrow(_lines_by_group, "_group long, line binary, docs long")


def empty_index(spark: SparkSession, least_docs: int = LEAST_DOCUMENTS) -> LineIndex:
    """An index of no documents."""
    return LineIndex(spark.createDataFrame([], "line binary, docs long, was long"), spark.createDataFrame([], "shard long, filter binary"), 1, least_docs)


def _updated(lines: int):
    def update(old: pa.Table, changes: pa.Table) -> pa.Table:
        table = CuckooFilter(lines, old["filter"][0].as_py() if old.num_rows else None)
        if changes.num_rows:
            enters, keys = changes["enters"].to_numpy(), _digests(changes["line"])
            table.remove(keys[~enters])
            table.add(keys[enters])
        shard = (old if old.num_rows else changes)["shard"][0]
        return pa.table({"shard": pa.array([shard.as_py()], pa.int64()), "filter": pa.array([table.packed()], pa.binary())})

    return update


def _changed(index: LineIndex, docs: DataFrame, sign: int) -> LineIndex:
    changes = _group_lines(docs.select(F.lit(0).cast("long").alias("_group"), "text")).select("line", (sign * F.col("docs")).alias("docs"), F.lit(0).cast("long").alias("was"))
    before = index.counts.select("line", "docs", F.col("docs").alias("was")).where("docs > 0")
    counts = materialised(before.unionByName(changes).groupBy("line").agg(F.sum("docs").alias("docs"), F.sum("was").alias("was")), "line-counts")
    common, negative = counts.agg(F.count_if(F.col("docs") >= index.least_docs), F.count_if(F.col("docs") < 0)).first()
    if negative:
        raise ValueError(f"{negative} lines were deleted from more documents than the index has with them")
    is_common, was_common = F.col("docs") >= index.least_docs, F.col("was") >= index.least_docs
    if common > index.shards * SHARD_LINES:  # too many for the shards there are: deal them anew
        shards, old, crossing = 2 * -(-common // SHARD_LINES), index.filters.limit(0), counts.where(is_common)
    else:
        shards, old, crossing = index.shards, index.filters, counts.where(is_common != was_common)
    crossing = crossing.select(_shard(shards), "line", is_common.alias("enters"))
    filters = old.groupBy("shard").cogroup(crossing.groupBy("shard")).applyInArrow(_updated(SHARD_LINES), "shard long, filter binary")
    return LineIndex(counts, materialised(filters, "line-filters"), shards, index.least_docs)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the texts of more documents."""
    return _changed(index, docs, 1)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index without the texts of documents that were added before."""
    return _changed(index, docs, -1)


def _passing(filters: pa.Table, asked: pa.Table) -> pa.Table:
    """Those of some groups' lines that a shard's filter may hold."""
    asked = asked.select(["_group", "line"])
    if not filters.num_rows or not asked.num_rows:
        return asked.slice(0, 0)
    table = CuckooFilter(SHARD_LINES, filters["filter"][0].as_py())
    return asked.filter(pa.array(table.contains(_digests(asked["line"]))))


def _clean(docs: pa.Table, common: pa.Table) -> pa.Table:
    """A group's texts without its common lines."""
    drop = set(common["line"].to_pylist())
    sizes, dropped, kept = [], [], []
    for text in docs["text"].to_pylist():
        lines = (text or "").encode().split(b"\n")
        stay = [line for line in lines if key_of(line) not in drop] if drop else lines
        sizes.append(len(lines))
        dropped.append(len(lines) - len(stay))
        kept.append(b"\n".join(stay).decode())
    return pa.table({"doc_id": docs["doc_id"], "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()), "kept": pa.array(kept, pa.string())})


def without_common_lines(index: LineIndex, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and `kept`, its text without the index's common lines."""
    docs, groups = _grouped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    # Each part of the groups gets its own copy of the filters, so no task holds more lines when there are more documents.
    parts = -(-groups // (TESTED_GROUPS * index.shards))
    asked = _group_lines(docs).select("_group", "line").distinct().select(
        _shard(index.shards), F.pmod("_group", F.lit(parts)).cast("int").alias("part"), "_group", "line")
    filters = index.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    passing = filters.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(_passing, "_group long, line binary")
    confirmed = passing.join(index.counts.where(F.col("docs") >= index.least_docs).select("line"), "line")
    return docs.groupBy("_group").cogroup(confirmed.groupBy("_group")).applyInArrow(_clean, "doc_id long, n_lines long, n_dropped long, kept string")
