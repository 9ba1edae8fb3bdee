"""CSV text already in a table: one row per raw line, parsed with column
expressions so the work stays in the JVM and runs in parallel per line.

Fields are split on commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside it becomes one quote. Text fields are kept
exactly, spaces included; numeric fields are read after trimming spaces,
with ``NaN`` as null. Lines with a wrong field count or an unreadable number
are set aside with the reason instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.session import cut_lineage
from salesloom.sources.tables import SOURCE_COLUMNS, TEXT_COLUMNS

#: A comma followed by an even number of quotes up to the end of the line,
#: i.e. a comma outside any quoted field.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Rows of one written CSV file, so that each file is a small task to read.
ROWS_PER_CSV_FILE = 1_000_000

DOUBLE_FIELDS = ["sales", "discount", "profit"]
INT_FIELDS = ["quantity"]


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def _number_text(field: Column) -> Column:
    t = F.trim(field)
    return F.when((t != "") & (t != "NaN"), t)


@dataclass
class ParsedLines:
    """Typed sales lines and the lines set aside."""

    rows: DataFrame
    quarantine: DataFrame


def parse_csv_lines(
    lines: DataFrame,
    columns: list[str] = SOURCE_COLUMNS,
    skip_header: bool = True,
) -> ParsedLines:
    """Parse ``(file_name, line_no, line)`` rows into typed sales lines.

    Line 1 of each file is the header and blank lines are skipped. A line
    whose field count differs from ``len(columns)`` or whose non-empty
    numeric field is not a number (quantity must be an integer) yields no
    row; it goes to ``quarantine`` with ``reason`` ``field_count`` or
    ``bad_number``.
    """
    body = lines
    if skip_header:
        body = body.filter(F.col("line_no") != 1)
    body = body.filter(F.trim(F.col("line")) != "")
    # Lines without quotes (most of them) split on every comma; only quoted
    # lines need the look-ahead that skips commas inside quotes.
    line = F.col("line")
    fields = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.split(line, _SEPARATOR, -1))
    # One function over the array, not one expression per column: the latter
    # outgrows the largest method that the JVM compiles.
    split = body.select("file_name", "line_no", "line", F.transform(fields, _unquote).alias("_fields"))
    unquoted = split.select(
        "file_name", "line_no", "line", F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)],
    )
    numeric = DOUBLE_FIELDS + INT_FIELDS
    trimmed = unquoted.select(
        "*", *[_number_text(F.col(c)).alias(f"_t_{c}") for c in numeric],
    )
    typed = trimmed.select(
        "*",
        *[F.when(F.col(f"_t_{c}").rlike(_DECIMAL), F.col(f"_t_{c}").try_cast("double")).alias(f"_v_{c}")
          for c in DOUBLE_FIELDS],
        *[F.when(F.col(f"_t_{c}").rlike(_INTEGER), F.col(f"_t_{c}").try_cast("int")).alias(f"_v_{c}")
          for c in INT_FIELDS],
    )
    bad_number = F.lit(False)
    for c in numeric:
        bad_number = bad_number | (F.col(f"_t_{c}").isNotNull() & F.col(f"_v_{c}").isNull())
    reason = (
        F.when(F.col("_n") != len(columns), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    checked = typed.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        *[F.col(c) for c in TEXT_COLUMNS],
        *[F.col(f"_v_{c}").alias(c) for c in ["sales", "quantity", "discount", "profit"]],
    )
    rows = checked.filter(F.col("reason").isNull()).select("file_name", "line_no", *columns)
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return ParsedLines(rows=rows, quarantine=quarantine)


def read_csv_files(spark, path: str, schema=None) -> DataFrame:
    """Headed CSV files as typed rows. Values keep their spaces, an empty
    field is null while ``""`` is an empty string, and a doubled quote
    inside quotes is one quote. Without a
    schema every column is read as text."""
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        # A quoted field may hold line breaks.
        .option("multiLine", "true").option("lineSep", "\n")
        # An unquoted empty field is null; a quoted one ("") is an empty string.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def csv_text_lines(spark, path: str) -> DataFrame:
    """Raw text lines of the CSV files under ``path`` as
    ``(file_name, line_no, line)``; numbering restarts at 1 in every file.

    Large files are read in blocks by many tasks. A line's number is its place
    in its block plus the lines of the file's earlier blocks, which a table
    with one row per block holds.
    """
    lines = cut_lineage(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    through = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    before = blocks.select("file_name", "block", (through - F.col("n") - F.col("first") + 1).alias("shift"))
    return lines.join(before, ["file_name", "block"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def write_csv(df: DataFrame, path: str) -> str:
    """Write headed UTF-8 CSV that keeps every space, comma and quote, and
    writes nulls as empty fields, to a folder no other output uses."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"').option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        # Fields with line breaks make a file readable by one task only.
        .option("maxRecordsPerFile", str(ROWS_PER_CSV_FILE))
        .csv(path)
    )
    return path
