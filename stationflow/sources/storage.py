"""Sinks: versioned tables, partitioned appends, dated CSV files and seeds.

A table that is replaced while others read it (raw dimensions, history,
prepared data, predictions, the product) is stored as numbered versions
``<root>/version=NNNNNNNN/``.  A version is written completely before it
becomes visible: readers take the highest version that holds a ``_SUCCESS``
marker, so they see the old or the new contents, never half of either, and a
plan may read the current version while the next one is written.  Old
versions are left in place for readers still using them; removing them is a
retention task outside these jobs.

Fact tables grow by appends partitioned by ``input_date``: an append adds files
and never rewrites existing partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.dates import file_date
from stationflow.operators.quality import require_same_schema


class EmptySource(Exception):
    """Raised when a replacement would leave a table empty and that was not allowed."""


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, the path as its object, and the JVM."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = file_system(spark, path)
    return bool(fs.exists(p))


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table holds any partition; an append of no rows leaves a folder without one."""
    fs, p, _ = file_system(spark, path)
    return bool(fs.exists(p)) and any("=" in st.getPath().getName() for st in fs.listStatus(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions under ``root`` that hold a ``_SUCCESS`` marker."""
    fs, p, jvm = file_system(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:08d}"


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, allow_empty: bool = False) -> int:
    """Write ``df`` as the next version of the table at ``root`` and return its number.

    The version becomes current only when Spark commits it (``_SUCCESS``); an
    empty ``df`` is refused unless ``allow_empty``.
    """
    spark = df.sparkSession
    if not allow_empty and df.limit(1).count() == 0:
        raise EmptySource(f"refusing to replace {root} with an empty source")
    versions = committed_versions(spark, root)
    fs, p, jvm = file_system(spark, root)
    taken = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
             if st.getPath().getName().startswith("version=")] if fs.exists(p) else []
    nxt = max(versions + taken + [0]) + 1
    df.write.mode("errorifexists").parquet(version_path(root, nxt))
    return nxt


def reload_table(df: DataFrame, root: str, allow_empty: bool = False) -> DataFrame:
    """Full refresh: the table at ``root`` becomes exactly ``df`` (new contents written first)."""
    write_version(df, root, allow_empty=allow_empty)
    return read_current(df.sparkSession, root, df.schema)


def materialize(df: DataFrame, kind: str, name: str | None = None, root: str | None = None) -> DataFrame:
    """Expose ``df`` as 'ephemeral' (returned as is), 'view' (temp view ``name``) or 'table' (new version at ``root``)."""
    if kind == "ephemeral":
        return df
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        return reload_table(df, root, allow_empty=True)
    raise ValueError(f"unknown materialization {kind!r}")


def clustered(df: DataFrame, partition: str) -> DataFrame:
    """``df`` with the rows of a date together, so that few files are written; adaptive execution splits large dates."""
    return df.hint("rebalance", partition)


def append_partitioned(df: DataFrame, path: str, expected: T.StructType | None = None,
                       partition: str = "input_date") -> None:
    """Append ``df`` to a date-partitioned Parquet table, refusing columns other than those in the table's files.

    ``expected`` is compared as well if given.  Existing partitions are never rewritten: the append adds files only.
    """
    if has_rows(df.sparkSession, path):
        require_same_schema(df.sparkSession.read.parquet(path).schema, df)
    if expected is not None:
        require_same_schema(expected, df)
    clustered(df, partition).write.mode("append").partitionBy(partition).parquet(path)


def store_dates(df: DataFrame, path: str, partition: str = "input_date") -> None:
    """Write the dates in ``df`` whole: again, if a run that was stopped has begun them; refuse changed columns.

    Unlike an append, this can be repeated.
    """
    if has_rows(df.sparkSession, path):
        require_same_schema(df.sparkSession.read.parquet(path).schema, df)
    replace_partitions(df, path, partition)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A date-partitioned table with its declared schema (the partition column is read as declared)."""
    if not exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, partition: str = "input_date") -> None:
    """Replace only the date partitions present in ``df`` (dynamic partition overwrite)."""
    (clustered(df, partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


# CSV conventions of the landing area: header line, UTF-8, RFC 4180 quoting.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def dated_csv_path(root: str, entity: str, day: dt.date | None) -> str:
    return f"{root.rstrip('/')}/{entity}/{entity}-{day.strftime('%Y%m%d') if day else 'undated'}.csv"


def export_dated_csv(df: DataFrame, root: str, entity: str, day: dt.date) -> str:
    """Write ``df`` as the file ``<root>/<entity>/<entity>-YYYYMMDD.csv`` and return its path."""
    path = dated_csv_path(root, entity, day)
    write_single_csv(df, path)
    return path


def write_single_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write ``df`` as one CSV file, with a header line, in whatever file system ``path`` names.

    One task writes the file: a scrape or a lookup table has a few thousand rows at most.
    """
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], "\ufeff" + df.columns[0])
    parts = f"{path}-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(parts)
    _publish_part(df.sparkSession, parts, path)
    fs, folder, _ = file_system(df.sparkSession, parts)
    fs.delete(folder, True)


def _publish_part(spark: SparkSession, folder: str, path: str) -> None:
    """Move the only part file in ``folder`` to ``path``; a file already there gets the new contents."""
    fs, source, jvm = file_system(spark, folder)
    part, = [st.getPath() for st in fs.listStatus(source) if st.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, target, True, True, conf)
    else:
        fs.rename(part, target)


def export_daily_csv(df: DataFrame, root: str, entity: str, date: str = "input_date") -> str:
    """Write ``df`` as one file ``<root>/<entity>/<entity>-YYYYMMDD.csv`` per date; return the folder of these files.

    One task writes a date's file, which holds at most 144 readings of each station.
    """
    spark = df.sparkSession
    parts = f"{root.rstrip('/')}/{entity}-{uuid.uuid4().hex[:12]}"
    (df.withColumn("day", F.coalesce(file_date(date), F.lit("undated"))).repartition("day")
     .write.options(**CSV_OPTIONS).partitionBy("day").csv(parts))
    fs, folder, _ = file_system(spark, parts)
    for st in fs.listStatus(folder):
        if st.isDirectory():
            day = st.getPath().getName().split("=", 1)[1]
            _publish_part(spark, st.getPath().toString(), f"{root.rstrip('/')}/{entity}/{entity}-{day}.csv")
    fs.delete(folder, True)
    return f"{root.rstrip('/')}/{entity}"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, **options: str) -> DataFrame:
    """Read CSV with a header, quotes and line breaks in quotes honoured, by the declared schema.

    A malformed line fails the read.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine="true", **options).option("mode", "FAILFAST").schema(schema).csv(path)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a lookup CSV (header, quoted commas, optional byte-order mark) into a typed table."""
    return read_csv(spark, path, schema)


def dated_name(entity: str, day_col) -> F.Column:
    return F.concat(F.lit(f"{entity}/{entity}-"), file_date(day_col), F.lit(".csv"))
