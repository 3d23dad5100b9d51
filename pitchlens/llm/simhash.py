"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A text's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Two fingerprints link when they differ in few bits. If
they do, then in one of the fingerprint's segments they differ in few bits
still, so each fingerprint probes the table of a segment with every value in a
small Hamming ball around its own, and the full distance of what it finds is
verified. Copies of one fingerprint are collapsed before, so that a group of
equal texts costs as much as one text.

Null and empty texts have fingerprint zero and link like any other. Rows with
a null id get their group's smallest id, or null if the group has none.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from pitchlens.llm.components import connected_components
from pitchlens.llm.pii import text_key
from pitchlens.session import materialised

BITS = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The fingerprint, as an unsigned number, of a text's shingles of ASCII-lower-cased words."""
    words = (text or "").encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        form = b" ".join([b"%b"] * shingle_words)
        hashes = [xxhash.xxh64_intdigest(form % s, 42) for s in zip(*(words[k:] for k in range(shingle_words)))]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    set_in = np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a long that holds its 64 bits."""

    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_of(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return F.arrow_udf(of, "long")(text)


def hamming_ball(bits: int, radius: int) -> list[int]:
    """The masks that flip up to radius of so many bits."""
    return [sum(1 << k for k in flipped) for n in range(radius + 1) for flipped in combinations(range(bits), n)]


def links(prints: DataFrame, max_distance: int, segments: int = 2) -> DataFrame:
    """Pairs of different fingerprints (columns a < b) that differ in at most max_distance bits.

    `prints` has each fingerprint once, in column `fingerprint`. A pair may
    come once for each segment that finds it.
    """
    width = BITS // segments
    balls = hamming_ball(width, max_distance // segments)
    keys = [F.struct(F.lit(s).alias("segment"),
                     F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
            for s in range(segments)]
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*keys)))
    probes = (
        prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*keys)))
        .select("a", "segment", F.explode(F.transform(
            F.array(*map(F.lit, balls)).cast("array<bigint>"), lambda mask: F.col("value").bitwiseXOR(mask))).alias("value"))
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Rows of doc_id and text with `fingerprint`, `key` (a digest of the text), `root` and `component_id`.

    The root is the smallest fingerprint that can be reached over links, and
    tells groups apart whatever their ids are.
    """
    own = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), text_key(F.col("text")).alias("key"))
    own = materialised(own, "fingerprints")
    first = materialised(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-groups")
    roots = connected_components(links(first, max_distance).select(F.col("a").alias("u"), F.col("b").alias("v")).distinct())
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return own.join(rooted.select("fingerprint", "root").join(named, "root"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hex digits) and `component_id`.

    The component is named by the smallest id that can be reached over links,
    the document's own included.
    """
    found = _grouped(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words, max_distance)
    return found.select(F.col("doc_id").alias(doc_id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all columns: that of the smallest id, or one without an id if none has any."""
    found = _grouped(docs.select("doc_id", "text"), shingle_words, max_distance)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("_id"), F.col("kept.key").alias("_key"))
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)
