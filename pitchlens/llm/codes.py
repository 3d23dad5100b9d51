"""Compression of vectors to short codes by a codebook for each part of them.

Vectors become whole numbers, are cut into equal parts, and each part is
replaced by the number of the nearest entry in its position's codebook. The
codebooks are learned from all vectors by a few passes, in each of which an
entry moves to the mean of the parts that it is nearest to.

Parts that lie in the same coarse grid cell share most of the search. The
smallest and the largest distance between an entry and the cell's box tell
which entries can be nearest to anything in it. That list is computed once for
a cell and remembered, and only its entries are compared exactly.

All arithmetic is on whole numbers. Vectors that are null, empty, hold null or
not finite components, or components beyond LARGEST take no part, nor do those
of another length than the vector with the smallest id. Lengths that the number
of parts does not divide are filled up with zeros. Repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchlens.llm.blocks import is_complete
from pitchlens.session import materialised

#: Components are kept as floor(SCALE * x); LARGEST keeps sums of their squares within 64 bits.
SCALE, LARGEST = 4096, 1 << 14

PARTS, ENTRIES, PASSES = 8, 16, 6

#: Cells that a task remembers before it starts over.
MOST_CELLS = 1 << 18


class CellMemo:
    """Nearest entries of one codebook, with the entries that matter in each grid cell remembered."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        spread = float(codebook.std(axis=0).mean()) if len(codebook) else 0.0
        self.shift = max(0, int(np.log2(max(spread / 2, 1.0))))  # a cell is 2**shift wide
        self.cells: dict[bytes, int] = {}
        self.useful = np.zeros((0, len(codebook)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other entry beats everywhere in its box."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        below, above = low - self.codebook, self.codebook - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and its squared distance."""
        cells = np.ascontiguousarray(parts >> self.shift)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        _, first, own = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.cells) > MOST_CELLS:
            self.cells, self.useful = {}, self.useful[:0]
        names = [keys[k].tobytes() for k in first]
        new = [k for k, name in zip(first.tolist(), names) if name not in self.cells]
        for k in new:
            self.cells[keys[k].tobytes()] = len(self.cells)
        self.useful = np.concatenate([self.useful, self._candidates(cells[new])])
        row, entry = np.nonzero(self.useful[np.array([self.cells[name] for name in names], np.int64)[own]])
        distance = ((parts[row] - self.codebook[entry]) ** 2).sum(1)
        order = np.lexsort((entry, distance, row))
        best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        return entry[best], distance[best]


def _parts(column: pa.Array) -> np.ndarray:
    """Whole-number vectors as an array of (vector, part, component)."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), PARTS, -1)


def _sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and entry, how many parts are nearest to it and their sum, component by component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(c) for c in codebooks]
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for p, (memo, parts) in enumerate(zip(memos, _parts(batch["parts"]).swapaxes(0, 1))):
                if len(parts):
                    entry, _ = memo.nearest(parts)
                    np.add.at(total[p], entry, parts)
                    count[p] += np.bincount(entry, minlength=codebooks.shape[1])
        at = np.indices(total.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(a) for a in at), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), total.shape[2]))],
            names=["part", "entry", "place", "total", "n"])

    return sums


def _codes(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(c) for c in codebooks]
        for batch in batches:
            if batch.num_rows:
                found = [memo.nearest(parts) for memo, parts in zip(memos, _parts(batch["parts"]).swapaxes(0, 1))]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in code], pa.binary()), pa.array(sum(d for _, d in found))],
                    names=["vec_id", "label", "code", "error"])

    return codes


def whole_number_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors as vec_id, label and `parts`, their components as whole numbers, filled up to a multiple of PARTS."""
    usable = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & is_complete(F.col("embedding")) & F.forall("embedding", lambda x: F.abs(x) <= LARGEST))
    size = usable.agg(F.min(F.struct("vec_id", F.size("embedding").alias("size")))).first()[0]
    if size is None:
        return usable.select("vec_id", "label", F.array().cast("array<bigint>").alias("parts"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), -size.size % PARTS))
    return usable.where(F.size("embedding") == size.size).select("vec_id", "label", filled.alias("parts"))


def learned_codebooks(whole: DataFrame, passes: int = PASSES) -> np.ndarray:
    """Codebooks as an array of (part, entry, component), learned from the output of whole_number_vectors.

    They begin as the parts of the vectors with the smallest ids. An entry
    that no part is nearest to stays.
    """
    first = whole.orderBy("vec_id", "parts").limit(ENTRIES).select("parts").collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.array([r.parts for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1).copy()
    for _ in range(passes):
        summed = whole.select("parts").mapInArrow(_sums(codebooks), "part long, entry long, place long, total long, n long")
        for r in summed.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            codebooks[r.part, r.entry, r.place] = r.total // r.n
    return codebooks


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's code and squared error, as (vec_id, label, code, error), and the codebooks.

    The code has one byte for each part. `vectors` has vec_id, embedding and label.
    """
    whole = materialised(whole_number_vectors(vectors), "whole-vectors")
    codebooks = learned_codebooks(whole)
    label = whole.schema["label"].dataType.simpleString()
    return whole.mapInArrow(_codes(codebooks), f"vec_id long, label {label}, code binary, error long"), codebooks
