"""Column functions for pitch labels: cleaning, dictionary lookup, resolution.

All of these are native Catalyst expressions, so they run inside whole-stage
code generation; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.operators.joins import broadcast_if_small

# The 29 characters Python's str.isspace() accepts, in code-point order:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's trim() only removes U+0020, so names are stripped with btrim()
# over this set. U+200B (zero-width space) is deliberately not included.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Default pitch-code dictionary, code to display name, as the report has
# always used it. Feed names can differ (the feed says Split-Finger for FS).
DEFAULT_PITCH_CODES = [
    ("FF", "4-Seam Fastball"),
    ("FT", "2-Seam Fastball"),
    ("SI", "Sinker"),
    ("FC", "Cutter"),
    ("FS", "Splitter"),
    ("SL", "Slider"),
    ("SW", "Sweeper"),
    ("KC", "Knuckle Curve"),
    ("CU", "Curveball"),
    ("CH", "Changeup"),
    ("EP", "Eephus"),
    ("KN", "Knuckleball"),
    ("SC", "Screwball"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: Column | str) -> Column:
    """Strip white space (Python's definition) from both ends; blank becomes null."""
    stripped = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when(stripped != F.lit(""), stripped)


def lookup_name(code: Column | str, dictionary_name: Column | str) -> Column:
    """Dictionary name of a code, or the code itself when the dictionary lacks it.

    `dictionary_name` is the name column of a left join against the code
    dictionary (see `with_code_names`).
    """
    return F.coalesce(_col(dictionary_name), _col(code))


def resolve_name(pitch_name: Column | str, pitch_type: Column | str, dictionary_name: Column | str) -> Column:
    """Cleaned feed name, else the dictionary name of the code, else the code."""
    return F.coalesce(clean_label(pitch_name), lookup_name(pitch_type, dictionary_name))


def with_code_names(df: DataFrame, codes: DataFrame, code_col: str = "pitch_type",
                    out_col: str = "dictionary_name") -> DataFrame:
    """Attach the dictionary name of `code_col` as `out_col` (null when unknown).

    The dictionary has unique codes, so this never multiplies rows. Callers
    apply it to already-aggregated rows (a handful per pitcher and game),
    never to raw pitches: a join on pitch code would put a third of all rows
    on one key.
    """
    d = broadcast_if_small(codes.select(F.col("code").alias("__code"), F.col("name").alias(out_col)))
    joined = df.join(d, df[code_col] == d["__code"], "left")
    return joined.drop("__code")
