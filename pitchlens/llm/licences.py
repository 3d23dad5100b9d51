"""Known licences in texts, found by a digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling,
title, copyright holder and whether the advice on its use is left on. The
canonical form drops all of these, so that one digest stands for every copy, and
texts are joined with known licences on it. Looked up are each whole text and
each of its lines, since a text often ends in a one-line licence notice.

The longer licences are in the folder licence_texts, in files named by their
SPDX identifiers.

All of it is Spark expressions and joins. Null texts hold no licence, and rows
that repeat a document get the same result each.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Spellings that count as the same, each with the one kept.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "per cent": "percent", "version ": "v", "v ": "v", "https": "http", "sub license": "sublicense", "non commercial": "noncommercial",
    "library general public": "lesser general public", "modify and or distribute": "modify and distribute",
}

#: First words of licences and notices, which end the copyright notice before them.
_OPENING = r"(?:permission|redistribution|everyone|licen[cs]ed|released|this|the software)\b"

#: A copyright notice that begins a line: the word or sign with a year, (c) or a place for one, up to the paragraph's end.
NOTICE = (r"(?im)^[^\p{L}\p{N}\n(©]*(?:copyright[\s:]*(?:\(c\)(?!\s*_)|©|[0-9]{4}|[<\[{(]?(?:year|yyyy)\b)|\(c\)\s*(?:copyright\b|[0-9]{4})|©)"
          rf"(?:[\s\S]{{0,500}}?(?=\n[^\p{{L}}\p{{N}}\n]*\n|\b{_OPENING}|\z)|[^\n]*)")

_MONTH = "(?:january|february|march|april|may|june|july|august|september|october|november|december)"
_DAY = "(?:[0-9]{1,2}(?:st|nd|rd|th)? )?"

#: What copies of a licence have of their own, as patterns of the plain text, each with what stands for it.
OWN_PARTS = {
    # The title, if a text follows it.
    r"^(?:(?:[\p{L}\p{N}]+ ){0,7}license (?:mit |isc |expat )?"
    rf"(?:v?[0-9]+ (?:[0-9] )?)?(?:{_DAY}{_MONTH} {_DAY}[0-9]{{4}} )?(?:http www apache org licenses )?){{1,2}}(?=.{{100}})": "",
    # A copyright notice without a year, or on one line with title and text.
    rf"^copyright .{{1,500}}?(?={_OPENING})": "",
    r"\bcopyright c year your name ": "",
    r"\ball rights reserved ?": "",
    r"\bincluding the next paragraph ": "",
    # Advice on how to use the licence, after its end.
    r" end of terms and conditions(?: (?:appendix )?how to apply .{1,4000}"
    r"(?:limitations under the license|instead of this license|why not lgpl html|that s all there is to it))?$": "",
    # Names of holders, and numbers of conditions.
    r"\b(?:neither the names? .{1,250}? may|the names? .{1,250}? may not) be used to endorse\b": "no name may be used to endorse",
    r"\bis provided by .{1,200}? as is\b": "is provided by the holder as is",
    r"\bas is and .{1,100}? disclaims?\b": "as is and the holder disclaims",
    r"\bin no event shall .{1,200}? be liable\b": "in no event shall the holder be liable",
    r"\b[0-9a-d] (?=redistributions |no name may |you must |if the work includes )": "",
}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

#: Short licence texts and notices by SPDX identifier.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _ISC_WARRANTY),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n" + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical(text: Column) -> Column:
    """A text's licence form: lower case, marks as single spaces, one spelling, and none of the parts that copies have of their own."""
    plain = F.regexp_replace(text, NOTICE, "")
    plain = F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "))
    for other, kept in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{other}" + ("" if other.endswith(" ") else r"\b"), kept)
    for pattern, kept in OWN_PARTS.items():
        plain = F.regexp_replace(plain, pattern, kept)
    return F.trim(plain)


def standard_texts() -> list[tuple[str, str]]:
    """The texts in the folder licence_texts, with their SPDX identifiers."""
    files = resources.files("pitchlens.llm").joinpath("licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt"))


def known_licences(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known licences as (licence, digest); by default those of KNOWN and the standard texts."""
    texts = spark.createDataFrame([*KNOWN, *standard_texts()] if known is None else known, "licence string, text string")
    return texts.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: doc_id, `licence` (of the whole text) and `notices`.

    `notices` lists the licences that single lines name, in order of their
    names. `licence` is null, and `notices` empty, where nothing is known.
    """
    body = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.lower(line).rlike("licen[cs]"))
    own = docs.select("doc_id", F.xxhash64(body, F.length(body)).alias("key"), F.sha2(canonical(body), 256).alias("whole"),
                      F.transform(lines, lambda line: F.sha2(canonical(line), 256)).alias("lines"))
    named = (
        own.where(F.size("lines") > 0).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.explode("lines").alias("digest"))
        .join(known, "digest").groupBy("_id", "_key").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("key").eqNullSafe(F.col("_key"))
    whole = known.groupBy(F.col("digest").alias("whole")).agg(F.min("licence").alias("licence"))
    return own.select("doc_id", "key", "whole").join(whole, "whole", "left").join(named, same, "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
