"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Run on the small copy of the tables that has nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from pitchlens import jobs
from pitchlens.plans import  first_pitch

from support import assert_same_rows, duck


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


def test_flagship_on_smallest_tables(spark, small):
    n = assert_same_rows(jobs.first_pitch_summary(spark, small), duck(small), first_pitch.FIRST_PITCH_SUMMARY_SQL)
    assert n > 0
