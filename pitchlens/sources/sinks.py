"""Per-name CSV outputs and shared-folder materialisation.

Each roster name gets one folder (``<root>/name=<name>/``) holding one CSV
file with a header line. Rows of a name are written by one task in the
report's order, so the file order is the output order. Writes replace only
the names present in the written rows (dynamic partition overwrite): a
rerun refreshes exactly the names that have new rows and leaves every other
name's output as it was. A write goes to a staging folder first and is
moved into place when the job commits, so a stopped job leaves no partial
name behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens import schema as S
from pitchlens.session import fresh_folder

# Standard CSV: comma separated, fields with quotes or commas quoted, a
# quote inside a field doubled, null as an empty field, UTF-8 text. White
# space belongs to the field, and a quoted field may hold line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def detail_order() -> list[Column]:
    """Detail file order: game date, game id, then the latest PA first."""
    return [F.col("game_date"), F.col("game_pk"), F.col("at_bat_number").desc()]


def summary_order() -> list[Column]:
    """Summary file order: bucket, then pitch name, by code point."""
    return [F.col("bucket"), F.col("pitch_name")]


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later jobs (both outputs of a run, retries after a
    lost executor) start from the written table instead of recomputing it.
    """
    return spark.read.schema(df.schema).parquet(materialize_path(spark, df, purpose))


def materialize_path(spark: SparkSession, df: DataFrame, purpose: str) -> str:
    """Write `df` as Parquet to a new folder under the shared checkpoint folder; return the folder."""
    path = fresh_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return path


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job wrote with `materialize_path`, once nothing reads it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_per_name(df: DataFrame, root: str, columns: list[str], order: list[Column]) -> None:
    """Write one ordered CSV file per `name` under `root`, replacing only those names."""
    out = (
        df.repartition("name")
        .sortWithinPartitions(F.col("name"), *order)
        .select("name", *columns)
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("name")
        .csv(root)
    )


def read_per_name(spark: SparkSession, root: str, file_schema: T.StructType, releases: DataFrame | None = None) -> DataFrame:
    """Read per-name CSV outputs back with each line's 1-based position in its name's file.

    Each name folder holds one file that a single task reads in order, so a
    row's position is its rank by (file, read order) within the name. Where
    the root holds one folder per release, `releases` (name, release) tells
    which to read each name from.
    """
    fields = [T.StructField("name", T.StringType())]
    reader, folders = spark.read.options(**CSV_OPTIONS), [root]
    if releases is not None:
        fields.append(T.StructField("release", T.StringType()))
        # At most one release for each name.
        folders = [f"{root}/release={r.release}" for r in releases.select("release").distinct().collect()]
        reader = reader.option("basePath", root)
    df = reader.schema(T.StructType(list(file_schema.fields) + fields)).csv(folders)
    df = df.withColumn("__file", F.col("_metadata.file_path")).withColumn("__seq", F.monotonically_increasing_id())
    if releases is not None:
        df = df.join(releases, ["name", "release"], "left_semi")
    w = Window.partitionBy("name").orderBy("__file", "__seq")
    return df.withColumn("position", F.row_number().over(w)).select(
        "name", "position", *file_schema.fieldNames()
    )


def write_detail(detail: DataFrame, root: str) -> None:
    write_per_name(detail, root, S.DETAIL_FILE_COLUMNS, detail_order())


def write_summary(summary: DataFrame, root: str) -> None:
    write_per_name(summary, root, S.SUMMARY_FILE_COLUMNS, summary_order())


def read_detail(spark: SparkSession, root: str) -> DataFrame:
    return read_per_name(spark, root, S.DETAIL_FILE)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows; the blank line of a name without named pitches is dropped."""
    return read_per_name(spark, root, S.SUMMARY_FILE).where(F.col("bucket").isNotNull())
