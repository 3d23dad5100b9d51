"""Spans in texts with thousands of matches, against plain patterns. All identifiers and keys are made up for the test."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from pitchlens.llm import credentials, pii, spans


def plain_entropy(value: str, window: int = 20) -> float:
    bits = lambda w: -sum(n / window * math.log2(n / window) for n in Counter(w).values())
    return max(bits(value[k:k + window]) for k in range(len(value) - window + 1))


def test_entropy_equals_plain_windows(spark):
    rng = random.Random(1)
    values = ["".join(rng.choices(letters, k=n)) for n in (20, 21, 255, 256, 257, 275, 276, 600) for letters in ("ab", "0123456789abcdef", "Aa+/=_-09xyz")]
    values += ["a" * 300 + "b1c2d3e4f5g6h7i8j9k0" + "a" * 300, "a" * 250 + "b1c2d3e4f5g6h7i8j9k0"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", credentials.window_entropy(F.col("v")).alias("bits")).collect()
    assert len(rows) == len(values)
    for row in rows:
        assert math.isclose(row.bits, plain_entropy(row.v), abs_tol=1e-9), row.v


def test_spans_outside_others_equal_plain_comparison(spark):
    rng = random.Random(2)
    for text in ("".join(rng.choice(["ab", "ba", "aab", " ", "é"]) for _ in range(n)) for n in (0, 3, 900, 3000)):
        own, other = [m.span() for m in re.finditer("a+", text)], [m.span() for m in re.finditer("(ba|aéa)+", text)]
        column = F.col("text")
        a, b = spans.matches(column, "a+"), spans.matches(column, "(?:ba|aéa)+")
        row = spark.createDataFrame([(text,)], "text string").select(
            a.alias("own"), spans.outside(a, b).alias("apart"), spans.outside(a, b, partly=True).alias("not_covered")).first()
        of = lambda found: [(s.start, s.end) for s in found]
        assert of(row.own) == own
        assert of(row.apart) == [s for s in own if not any(o[0] < s[1] and s[0] < o[1] for o in other)]
        assert of(row.not_covered) == [s for s in own if not any(o[0] <= s[0] and s[1] <= o[1] for o in other)]


def test_long_texts_are_masked_whole(spark, documents):
    texts = ["é mail ab@c.de, call +1 555 0100 200 " * 4000, "1.2.3.4 " * 3000, "12, " * 30_000, "x" * 100_000]
    masked = {r.doc_id: r.text for r in pii.masked(documents(texts)).collect()}
    assert masked == {0: "é mail <email>, call <phone> " * 4000, 1: "<ip> " * 3000, 2: texts[2], 3: texts[3]}


def test_time_grows_with_the_length_of_a_text_not_its_square(spark, documents):
    rng = random.Random(3)
    key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ123456789", k=100_000))
    forms = ["badge AB-12345 ok ", "mail ab@c.de ", key]

    def seconds(times: int) -> float:
        docs = documents(["".join(form * (times if form is key else 8000 * times) for form in forms)]).coalesce(1)
        begin = time.monotonic()
        pii.mentions(docs).select(F.size("mentions")).collect()
        credentials.secret_spans(docs).select(F.size("secrets")).collect()
        return time.monotonic() - begin

    seconds(1)  # compiles the code
    assert seconds(4) < 8 * seconds(1) + 2
