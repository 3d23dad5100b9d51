"""Credentials in texts: known forms, and strings of high entropy.

Known forms are assignments to names such as `password`, cloud access keys and
long hexadecimal strings. Beside them, every long run of key characters is a
candidate. A window slides over it, the counts of its characters are updated
by the one that enters and the one that leaves, and the run is reported when
its most varied window reaches the entropy that random strings of its
character class have. Allow-listed runs (identifiers, placeholders, alphabets)
and runs within a known form are not reported again.

All of it is Spark expressions. Null texts are scanned as empty ones.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, functions as F

from pitchlens.llm.spans import joined, matches, of_kind, once, outside, with_next

KINDS = ["assign", "access", "hex", "entropy"]

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_STRING = r"[0-9a-f]+"

#: Runs of at least 20 key characters with a letter and a digit; words of prose have no digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"

WINDOW = 20

#: Character classes, narrowest first, with the bits a character that a window of a random string nearly always reaches.
CLASSES = [("^[0-9a-fA-F]+$", 2.9), ("^[a-z0-9]+$", 3.5), ("^[A-Z0-9]+$", 3.5), ("^[A-Za-z0-9+/_=-]+$", 3.6)]

#: Runs that look random and are no secrets: UUIDs, placeholders, and runs of the alphabet or the digits.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)example|sample|placeholder|dummy|changeme|x{6}", r"(?i)abcdefgh|01234567|12345678"]


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of an ASCII string.

    The entropy of a window of w characters is log2(w) - sum(n * log2(n)) / w
    over its counts n. From one window to the next only the counts of the
    character that leaves and the one that enters change, by one each. Long
    strings are cut into pieces that overlap by a window.
    """
    piece = 256
    cut = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{piece}}}"), F.lit(0))
    pieces = with_next(cut, lambda a, b: F.concat(a, F.coalesce(F.substring(b, 1, window - 1), F.lit(""))))
    # What one more of a character adds to the sum, by how many there are of it.
    terms = [n * log2(n) if n else 0.0 for n in range(window + 1)]
    more = F.array(*(F.lit(b - a) for a, b in zip(terms, terms[1:])))
    added = lambda text, c: more[F.length(text) - F.length(F.replace(text, c, F.lit("")))]
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def least(text: Column) -> Column:
        # The characters that stay in the window, with the one that leaves before them and the one that enters after.
        moves = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(
            i.alias("i"), F.substring(text, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1))).alias("stay"),
            F.when(i > window, F.substring(text, i - window, F.lit(1))).alias("leaves"), F.substring(text, i, F.lit(1)).alias("enters")))

        def step(s: Column, m: Column) -> Column:
            total = s["sum"] - F.when(m["i"] > window, added(m["stay"], m["leaves"])).otherwise(0.0) + added(m["stay"], m["enters"])
            return F.struct(total.alias("sum"), F.when(m["i"] >= window, total).alias("full"))

        return F.aggregate(moves, start, lambda s, m: once(step(s, m), lambda t: F.struct(
            t["sum"].alias("sum"), F.least(s["least"], t["full"]).alias("least"))), lambda s: s["least"])

    return F.log2(F.lit(window)) - F.array_min(F.transform(pieces, least)) / window


def is_random(value: Column) -> Column:
    """Whether a candidate reaches its class's entropy and is not allow-listed."""
    needed = F.lit(None)
    for pattern, bits in reversed(CLASSES):
        needed = F.when(value.rlike(pattern), bits).otherwise(needed)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return ~allowed & (window_entropy(value) >= needed)


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `known` (spans of the known forms) and `secrets` (those and high-entropy runs).

    Both are arrays of (start, kind, end) in text order; `kind` counts in KINDS.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        "*",
        F.filter(matches(body, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 6).alias("_assign"),
        F.filter(matches(body, ACCESS_KEY), lambda s: F.length(s["value"]) >= 20).alias("_access"),
        # Shorter runs fail anyway; a run is only tried from its beginning.
        matches(body, HEX_STRING.replace("[", "(?<![0-9a-f])[", 1).replace("+", "{24,}+")).alias("_hex"),
        matches(body, CANDIDATE).alias("_candidates"),
    )
    known = F.concat(of_kind(F.col("_assign"), 0), of_kind(F.col("_access"), 1), of_kind(F.col("_hex"), 2))
    found = found.withColumn("known", F.array_sort(known))
    random = F.filter(outside(F.col("_candidates"), F.concat("_assign", "_access", "_hex"), partly=True), lambda s: is_random(s["value"]))
    return found.withColumn("secrets", F.array_sort(F.concat("known", of_kind(random, 3)))).drop("_assign", "_access", "_hex", "_candidates")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many secrets of each known form it holds, and where all of them are."""
    found = secret_spans(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.col("known"), KINDS), 256).alias("base_sha256"), joined(F.col("secrets"), KINDS).alias("spans"))
