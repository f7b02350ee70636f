"""Parse listing export lines into typed listing rows.

Export files arrive as one row per line (``file``, ``line_no``, ``line``).  The
dialect is plain CSV: fields split on commas; a field that starts with a double
quote runs to its closing quote, a doubled quote inside standing for one; any
other quote is literal.  Nothing is trimmed.  An empty unquoted field is null, a
quoted empty field is the empty string in a text column and null in a number
column.

Spark's own CSV parser reads the fields.  It is lenient where an export must not be, so
one pattern over the whole line first decides whether every field reads as its type.
Both are column expressions: there is no shuffle and no Python worker, and only lines
that fail get the shape test and the per-column checks that name the first bad column.
Lines are checked independently, so the job scales with the number of lines and any
partitioning of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.schema import EXPORT_HEADER, LISTING_COLUMNS, LISTING_FIELDS

# One field: a quoted field with doubled quotes inside, an unquoted field that
# does not start with a quote, or nothing.  Possessive quantifiers keep the
# matcher from backtracking over long names.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = r'(?:' + _QUOTED + r'|[^",][^,]*+|)'
# After a leading comma is prepended, each match is one field.
_TOKEN = r',(' + _QUOTED + r'|[^,]*+)'
# Numbers as an export writes them: decimals, Infinity or NaN for doubles and
# digits for counts, bare or quoted; an empty field is a null.
_DECIMAL = r'[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|[+-]?Infinity|NaN'
_INTEGER = r'[+-]?[0-9]++'

# Quotes are doubled inside quotes.  An unquoted empty field is told from a quoted one by
# standing for a text that no export holds.
_FAILED = "_failed"
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\x01",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "columnNameOfCorruptRecord": _FAILED,
}

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def _typed_field(data_type: T.DataType) -> str:
    if isinstance(data_type, T.StringType):
        return _FIELD
    number = _INTEGER if isinstance(data_type, T.IntegerType) else _DECIMAL
    return r'(?:' + number + r'|"(?:' + number + r')"|""|)'


def record_pattern(n_fields: int) -> str:
    """A pattern that matches a whole line of exactly ``n_fields`` fields."""
    return r'\A' + _FIELD + r'(?:,' + _FIELD + r'){' + str(n_fields - 1) + r'}\z'


def typed_record_pattern(fields: list[tuple[str, T.DataType]]) -> str:
    """A pattern that matches a whole line whose every field reads as its type."""
    return r'\A' + ','.join(_typed_field(t) for _, t in fields) + r'\z'


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def _raw_fields(text: Column) -> Column:
    """The fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_TOKEN), 1)


def _is_empty(raw: Column) -> Column:
    return raw.isin("", '""')


@dataclass(frozen=True)
class ParsedLines:
    """Every export line assessed: its kind and its typed fields.

    ``kind`` is ``header``, ``blank``, ``row`` or ``reject``.
    """

    assessed: DataFrame
    fields: list[tuple[str, T.DataType]]

    def rows(self) -> DataFrame:
        """Good data lines as listing rows, keyed by file and line number."""
        names = [n for n, _ in self.fields]
        return self.assessed.where(F.col("kind") == "row").select("file", "line_no", *names)

    def rejects(self) -> DataFrame:
        """Data lines that give no row, with the reason and the first bad column.

        The per-column checks run only over rejected lines.
        """
        bad = self.assessed.where(F.col("kind") == "reject").select("file", "line_no", "line", without_cr(F.col("line")).alias("_text"))
        split = bad.select("*", F.inline(F.array(F.struct(_raw_fields(F.col("_text")).alias("_raw")))))
        checks = []
        for i, (name, data_type) in enumerate(self.fields):
            if isinstance(data_type, T.StringType):
                continue
            raw = F.get(F.col("_raw"), i)
            fails = ~raw.rlike(r'\A' + _typed_field(data_type) + r'\z')
            value = F.when(~_is_empty(raw), F.btrim(raw, F.lit('"')).try_cast(data_type))
            checks.append(F.when(fails | (~_is_empty(raw) & value.isNull()), F.lit(name)))
        shaped = F.col("_text").rlike(record_pattern(len(self.fields)))
        return split.select(
            "file",
            "line_no",
            "line",
            F.when(shaped, F.lit(BAD_VALUE)).otherwise(F.lit(FIELD_COUNT)).alias("reason"),
            F.when(shaped, F.coalesce(*checks)).alias("column"),
        )


def parse_export_lines(
    lines: DataFrame,
    fields: list[tuple[str, T.DataType]] = LISTING_FIELDS,
    header: str = EXPORT_HEADER,
) -> ParsedLines:
    """Assess every line of the exports under the declared fields.

    ``lines`` needs ``file``, ``line_no`` and ``line``.  Header lines and lines
    that are empty once a trailing carriage return is dropped are neither rows
    nor rejects.  A line that does not split into exactly ``len(fields)`` fields,
    or leaves a quote open, is a ``field_count`` reject; a line whose field does
    not parse as its type is a ``bad_value`` reject naming the first such column.
    """
    text = F.col("_text")
    stripped = lines.select("file", "line_no", "line", without_cr(F.col("line")).alias("_text"))
    columns = T.StructType([*[T.StructField(n, t) for n, t in fields], T.StructField(_FAILED, T.StringType())])
    # The costly per-line results come out of a one-row generator.  Filters on
    # what is derived from them, such as the row kind or a later null test,
    # then stay above it instead of being pushed down with the parser inlined
    # into every condition, so each line is parsed once.
    outcome = F.struct(text.rlike(typed_record_pattern(fields)).alias("_typed"), F.from_csv(text, columns.toDDL(), _DIALECT).alias("_fields"))
    checked = stripped.select("file", "line_no", "line", "_text", F.inline(F.array(outcome)))
    # A line whose fields all match can still hold a count beyond its type.  The parser
    # reports that, and quoted empty numbers too, which are plain nulls.
    counts = [i for i, (_, t) in enumerate(fields) if isinstance(t, T.IntegerType)]
    too_large = [F.col(f"_fields.{fields[i][0]}").isNull() & ~_is_empty(F.get(_raw_fields(text), i)) for i in counts]
    good = F.col("_typed") & F.when(F.col(f"_fields.{_FAILED}").isNull(), True).otherwise(~reduce(or_, too_large, F.lit(False)))
    kind = (
        F.when(text == F.lit(header), F.lit("header"))
        .when(text == F.lit(""), F.lit("blank"))
        .when(good, F.lit("row"))
        .otherwise(F.lit("reject"))
    )
    # Values are read only through rows(), which keeps lines of kind row.
    assessed = checked.select("file", "line_no", "line", kind.alias("kind"), *[F.col(f"_fields.{n}").alias(n) for n, _ in fields])
    return ParsedLines(assessed, list(fields))


def header_report(lines: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """One row per export file: header check, line ending and line counts.

    One aggregation with map-side partial results; a file's lines never need to
    meet in one task.
    """
    text = F.col("_text")
    lines = lines.select("file", "line_no", "line", without_cr(F.col("line")).alias("_text"))
    return lines.groupBy("file").agg(
        F.coalesce(F.bool_or((F.col("line_no") == 1) & (text == F.lit(header))), F.lit(False)).alias(
            "header_ok"
        ),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (text == F.lit(header))).alias("header_repeats"),
        F.count_if(text == F.lit("")).alias("blank_lines"),
    )


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Listing rows of the CSV export at ``path``, one file or a folder of them.

    Header, empty and unreadable lines give no row; a missing path and a folder
    without files fail by name.
    """
    return parse_export_lines(read_listing_lines(spark, path)).rows().select(*LISTING_COLUMNS)


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``line_no`` and ``line`` of CSV export files; numbers ascend within a file."""
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    if not text.inputFiles():
        raise FileNotFoundError(f"no export files at {path}")
    return text.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
