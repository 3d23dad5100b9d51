"""Personal data in texts: well-formed identifiers, and others found by the company they keep.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised
by their form. They then serve as seeds: the two words before an identifier and
the one after are its context, and a context is trusted once nearly all of its
identifiers are seeds or also stand in contexts trusted before it. Unseen
identifiers in a trusted context are reported as `learned`.

All of it is Spark expressions and joins. Null texts are scanned as empty ones.
Rows that repeat a document get the same result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitchlens.llm.spans import joined, matches, outside, replaced
from pitchlens.session import materialised

KINDS = ["email", "ip", "card", "phone", "learned"]

# Written so that a long run is tried once, from its beginning or from the last match's end.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+"  # shorter runs fail anyway
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Identifiers of no known form: words of six or more letters, digits and hyphens, with a digit among them.
IDENTIFIER = r"(?<![^\x20\x09-\x0D(\"':])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]{6,}+(?![^\x20\x09-\x0D.,;:)\"'])"

_WORD, _MARKS = r"[\p{L}\p{N}]++", r"[^\p{L}\p{N}]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def context_of(before: Column, after: Column) -> Column:
    """The last two words of the text before an identifier and the first after it, in lower case; null if none is before."""
    # Read backwards, the words come first, however long the text is.
    words = F.regexp_extract(F.reverse(before), rf"^{_MARKS}*+({_WORD}(?:{_MARKS}++{_WORD})?)", 1)
    words = F.reverse(F.regexp_replace(words, rf"{_MARKS}+", " "))
    return F.when(words != "", F.lower(F.concat(words, F.lit(" _ "), F.regexp_extract(after, rf"^{_MARKS}*+({_WORD})", 1))))


def known_spans(body: Column) -> list[Column]:
    """Spans of well-formed identifiers with their contexts, one array for each of the first four KINDS."""
    is_ip = lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    is_card = lambda s: F.length(_digits(s["value"])).between(16, 19) & passes_luhn(_digits(s["value"]))
    return [
        matches(body, EMAIL, context_of),
        F.filter(matches(body, IP, context_of), is_ip),
        F.filter(matches(body, CARD, context_of), is_card),
        F.filter(matches(body, PHONE, context_of), lambda s: F.length(_digits(s["value"])).between(8, 15)),
    ]


def mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `mentions`: (kind, start, end, value, context) of every identifier, known or not.

    The context is the two words before and the one after, in lower case without
    marks, as far as they lie between this identifier and others of its form;
    null if there is no word before.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    raw = [*known_spans(body), matches(body, IDENTIFIER, context_of)]
    found = docs.select("*", *(spans.alias(f"_{kind}") for kind, spans in enumerate(raw)))
    found = found.withColumn("_4", outside(F.col("_4"), F.concat(*(f"_{kind}" for kind in range(4)))))
    mention = lambda s, kind: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                       s["value"].alias("value"), s["context"].alias("context"))
    of_kind = lambda kind: F.transform(f"_{kind}", lambda s: mention(s, kind))
    every = F.concat(*map(of_kind, range(5)))
    return found.withColumn("mentions", every).drop(*(f"_{kind}" for kind in range(5)))


def trusted_contexts(pairs: DataFrame, least_score: float = 0.8, least_seeds: int = 5) -> DataFrame:
    """Contexts (column `context`) that nearly always hold personal data.

    `pairs` has columns context, value and seed. A context's trust is the mean
    score of its identifiers, with two counter-examples added. Seeds have score
    1, others the trust of the best context that was trusted in an earlier
    round, or 0. A context is scored no more once it is trusted, so that none
    gains from the trust it gave, be it directly or by way of others. The
    rounds end when one finds no new context.
    """
    edges = pairs.where(F.col("context").isNotNull()).groupBy("context", "value").agg(F.max("seed").alias("seed"))
    edges = materialised(edges.withColumn("score", F.col("seed").cast("double")), "identifier-contexts")

    def passing(edges: DataFrame) -> DataFrame:
        scored = edges.groupBy("context").agg((F.sum("score") / (F.count("*") + 2)).alias("trust"), F.sum(F.col("seed").cast("long")).alias("seeds"))
        return materialised(scored.where((F.col("trust") >= least_score) & (F.col("seeds") >= least_seeds)).select("context", "trust"), "trusted-contexts")

    new = passing(edges)
    trusted = new
    while not new.isEmpty():
        values = edges.where(~F.col("seed")).join(new, "context").groupBy("value").agg(F.max("trust").alias("trust"))
        edges = materialised(
            edges.join(new, "context", "left_anti").join(values, "value", "left")
            .select("context", "value", "seed", F.greatest("score", "trust").alias("score")),
            "identifier-contexts")
        new = passing(edges)
        trusted = trusted.unionByName(new)
    return trusted.select("context")


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text, F.length(text))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, `key` (a digest of its text), `known` and `found`.

    `known` has the spans of well-formed identifiers and `found` those and the
    learned ones, as (kind, start, end) in that order; `kind` counts in KINDS.
    """
    seen = materialised(mentions(docs.select("doc_id", "text")).select("doc_id", text_key(F.col("text")).alias("key"), "mentions"), "identifiers")
    each = seen.select("doc_id", "key", F.inline("mentions"))
    trusted = trusted_contexts(each.select("context", "value", (F.col("kind") < 4).alias("seed")))
    learned = (
        each.where("kind = 4").join(trusted, "context", "left_semi").distinct()
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    )
    known = F.array_sort(F.transform(F.filter("mentions", lambda s: s["kind"] < 4), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("key").eqNullSafe(F.col("_key"))
    return seen.join(learned, same, "left").select(
        "doc_id", "key", known.alias("known"), F.concat(known, F.coalesce("learned", F.array())).alias("found"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many identifiers of each known form it holds, and where all of them are."""
    found = personal_data(docs)
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])),
        F.sha2(joined(F.col("known"), KINDS), 256).alias("base_sha256"), joined(F.col("found"), KINDS).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with `<kind>` in place of all personal data found; other columns stay.

    Where spans overlap, the first one's kind stands for all of them.
    """
    found = personal_data(docs).where(F.size("found") > 0).dropDuplicates(["doc_id", "key"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("found").alias("_spans"))
    text, names = F.col("text"), F.array(*(F.lit(f"<{k}>") for k in KINDS))
    in_order = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    new = F.when(F.col("_spans").isNull(), text).otherwise(replaced(text, in_order, lambda s: F.element_at(names, s["kind"] + 1))).alias("text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & text_key(text).eqNullSafe(F.col("_key"))
    return docs.join(found, same, "left").select(*(new if c == "text" else F.col(c) for c in docs.columns))
