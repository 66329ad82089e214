"""Landing CSV files, delivered as lines, parsed into readings.

A delivery is the lines of one ``(file_name, arrived_at)``.  Line 1 is the
header.  A leading byte-order mark and a trailing carriage return are dropped
from every line and blank lines are ignored.  Fields are split on commas with
double-quoted fields unquoted (``""`` inside quotes is one quote); a line
without exactly 14 fields is
rejected to a quarantine with its file, arrival and line number.  Fields map
by position to the reading columns; empty fields are NULL and texts are kept
as they are.  Parsing runs line by line in built-in expressions, so it scales
with the number of lines and never gathers a file in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.dates import file_date
from stationflow.sources.tables import READING_COLUMNS

# Quotes as in RFC 4180; texts keep their white space.
CSV_FIELDS = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "__corrupt", "mode": "PERMISSIVE",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
BOM = "\ufeff"  # byte-order mark


def clean_line(line: Column | str) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^" + BOM, ""), "\r$", "")


def parse_lines(lines: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split landing lines into ``(accepted, rejected)``.

    ``accepted`` has the reading columns (``input_date`` parsed as YYYY-MM-DD)
    plus ``file_name`` and ``arrived_at``; ``rejected`` keeps ``file_name``,
    ``arrived_at``, ``line_no``, ``line`` and a ``reason``.
    """
    columns = columns or READING_COLUMNS
    body = (lines.where(F.col("line_no") > 1)
            .withColumn("__line", clean_line("line"))
            .where(F.trim(F.col("__line")) != ""))
    fields = ", ".join(f"`{i}` string" for i in range(len(columns)))
    parsed = body.withColumn("__f", F.from_csv("__line", f"{fields}, __corrupt string", CSV_FIELDS))
    corrupt = F.col("__f.__corrupt").isNotNull()
    texts = [F.nullif(F.col(f"__f.`{i}`"), F.lit("")) for i in range(len(columns))]
    accepted = parsed.where(~corrupt).select(
        *[(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date") if name == "input_date" else text).alias(name)
          for name, text in zip(columns, texts, strict=True)],
        "file_name", "arrived_at")
    rejected = parsed.where(corrupt).select(
        "file_name", "arrived_at", "line_no", "line",
        F.when(F.col("__line").contains('"'), f"not {len(columns)} fields")
        .otherwise(F.format_string("%d fields", F.size(F.split("__line", ",", -1)))).alias("reason"))
    return accepted, rejected


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's first delivery only (a file delivered again later is skipped)."""
    firsts = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(firsts, ["file_name", "arrived_at"], "left_semi")


def files_for_date(lines: DataFrame, business_date) -> DataFrame:
    """Lines of the landing files whose name carries the business date as YYYYMMDD."""
    tag = file_date(F.lit(business_date).cast("date"))
    return lines.where(F.col("file_name").contains(tag))
