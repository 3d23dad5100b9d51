"""Reports published whole: readers see a run's detail and summary together or not at all.

A run writes both outputs into folders of its own, then the list of its names.
The list is one file that appears when its write commits, and readers take
each name from the newest run that lists it. A run stopped at any point before
that changes nothing for them, and names without new rows keep the outputs
they had. Folders of earlier runs stay, for readers that began on them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.plans.first_pitch import summary_from_detail
from pitchlens.session import materialised
from pitchlens.sources.sinks import read_per_name, write_detail, write_summary


def publish(spark: SparkSession, detail: DataFrame, root: str) -> None:
    """Replace the published outputs of the names in `detail`, all at once."""
    # Releases sort by the time they began.
    release = f"release={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    detail = materialised(detail, "detail")
    write_detail(detail, f"{root}/detail/{release}")
    write_summary(summary_from_detail(detail, ("name",)), f"{root}/summary/{release}")
    detail.select("name").distinct().coalesce(1).write.parquet(f"{root}/names/{release}")


def newest_releases(spark: SparkSession, root: str) -> DataFrame:
    """Each published name and the release that its outputs are read from."""
    listed = spark.read.schema("name string, release string").parquet(f"{root}/names")
    return listed.groupBy("name").agg(F.max("release").alias("release"))


def published_detail(spark: SparkSession, root: str) -> DataFrame:
    return read_per_name(spark, f"{root}/detail", S.DETAIL_FILE, newest_releases(spark, root))


def published_summary(spark: SparkSession, root: str) -> DataFrame:
    return read_per_name(spark, f"{root}/summary", S.SUMMARY_FILE, newest_releases(spark, root))
