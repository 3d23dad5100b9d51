"""Spans of regular-expression matches as Spark expressions, with offsets in code points.

A span is a struct that begins with (start, end, value); `end` is exclusive.

A text can hold hundreds of thousands of matches, so nothing here may look at
all of a text or of its spans for each of them. Arrays are built in blocks:
adding to a short array and then adding that to the list of blocks copies little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

_SPAN = "struct<start:int,end:int,value:string,context:string>"

#: Elements of an array that are handled together.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that is computed once, however often `use` refers to it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def with_next(items: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """What `pair` makes of each element and the one after it, which is null for the last."""
    return once(items, lambda own: F.zip_with(own, F.slice(own, 2, F.size(own)), pair))


def blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK elements; an empty one gives one empty block."""
    last = lambda own: F.floor(F.greatest(F.size(own) - 1, F.lit(0)) / BLOCK).cast("int")
    return once(items, lambda own: F.transform(F.sequence(F.lit(0), last(own)), lambda b: F.slice(own, b * BLOCK + 1, BLOCK)))


def folded(items: Column, carry: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column], kind: str) -> Column:
    """All that `emit` gives for the items, in their order.

    Both functions take the carried value and an item: `advance` gives the
    value for the next item and `emit` an array of elements of type `kind`.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(state: Column, item: Column) -> Column:
        return F.struct(advance(state["carry"], item).alias("carry"), F.concat(state["out"], emit(state["carry"], item)).alias("out"))

    def block(state: Column, own: Column) -> Column:
        return F.aggregate(own, F.struct(state["carry"].alias("carry"), none.alias("out")), one,
                           lambda s: F.struct(s["carry"].alias("carry"), F.concat(state["out"], F.array(s["out"])).alias("out")))

    start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.flatten(F.aggregate(blocks(items), start, block, lambda s: s["out"]))


def matches(text: Column, pattern: str, context: Callable[[Column, Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches of a pattern, as an array of spans.

    The pieces between the matches give the offsets: each match begins where
    the pieces and matches before it end. `context` makes the span's field of
    that name from the pieces before and after the match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    around = with_next(gaps, lambda a, b: F.struct(
        F.length(a).alias("gap"), (context(a, b) if context else F.lit(None).cast("string")).alias("context")))
    # There is one piece more than matches.
    steps = F.filter(F.zip_with(found, around, lambda value, m: F.struct(
        m["gap"].alias("gap"), F.length(value).alias("size"), value.alias("value"), m["context"].alias("context"))), lambda m: m["value"].isNotNull())
    spans = folded(
        steps, F.lit(0), lambda at, m: at + m["gap"] + m["size"],
        lambda at, m: F.array(F.struct((at + m["gap"]).alias("start"), (at + m["gap"] + m["size"]).alias("end"), m["value"], m["context"])), _SPAN)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def outside(spans: Column, others: Column, partly: bool = False) -> Column:
    """The spans that share no character with any of the others or, if `partly`, that none of the others covers whole.

    `spans` must not overlap each other.
    """
    marked = lambda own, mine: F.transform(own, lambda s: F.struct(s["start"].alias("start"), F.lit(mine).alias("mine"), s["end"].alias("end"), s.alias("span")))
    every = F.array_sort(F.concat(marked(others, False), marked(spans, True)))
    # What begins after the next of `spans` cannot reach back to this one, so the next element tells enough.
    pairs = with_next(every, lambda s, after: F.struct(s.alias("s"), after.alias("after")))

    def emit(reach: Column, pair: Column) -> Column:
        s, after = pair["s"], pair["after"]
        free = reach < s["end"] if partly else (reach <= s["start"]) & (after.isNull() | after["mine"] | (after["start"] >= s["end"]))
        return F.when(s["mine"] & free, F.array(s["span"])).otherwise(F.array().cast(f"array<{_SPAN}>"))

    kept = folded(pairs, F.lit(0), lambda reach, pair: F.when(pair["s"]["mine"], reach).otherwise(F.greatest(reach, pair["s"]["end"])), emit, _SPAN)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), kept).otherwise(spans)


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """A text with `by(span)` in place of each span; of overlapping spans the first counts.

    `spans` are in order and have start and end. The text is cut at every
    block of spans first, so that few characters are passed over for each span.
    """
    size, kind = F.length(text), "struct<start:int,end:int,by:string>"
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), by(s).alias("by")))
    apart = folded(named, F.lit(0), lambda at, s: F.greatest(at, s["end"]),
                   lambda at, s: F.when(s["start"] >= at, F.array(s)).otherwise(F.array().cast(f"array<{kind}>")), kind)
    cut = with_next(apart, lambda s, after: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["by"].alias("by"), F.coalesce(after["start"], size).alias("next")))

    def pieces(block: Column) -> Column:
        begin = block[0]["start"]
        return once(F.substring(text, begin + 1, F.element_at(block, -1)["next"] - begin), lambda region: F.transform(
            block, lambda s: F.concat(s["by"], F.substring(region, s["end"] - begin + 1, s["next"] - s["end"]))))

    new = once(cut, lambda c: F.concat(F.substring(text, F.lit(1), c[0]["start"]), F.array_join(F.flatten(F.transform(blocks(c), pieces)), "")))
    return F.when(F.size(spans) > 0, new).otherwise(text)


def of_kind(spans: Column, kind: int) -> Column:
    """Spans with the number of their kind, without their values."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def joined(spans: Column, kinds: list[str]) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
