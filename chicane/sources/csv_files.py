"""Read many CSV files with different headers in a single query plan.

Spark's CSV reader maps columns by position across all files, which silently swaps values when
exports reorder them. This module loads each file as one row of text and resolves its columns
against its own header.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.operators.grouping import get_latest_wide_rows

# Field values treated as null.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "None"]

MAX_LINES_PER_PIECE = 20_000

_BYTE_ORDER_MARK = r"^\x{FEFF}"
# Unicode noncharacter prepended to lines that are not valid UTF-8.
_INVALID_UTF8_MARKER = "\ufffe"
# Matches a field and its trailing comma; an unclosed quote consumes the rest of the line.
# Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^,"]++)*+(?:"[^"]*)?),'


def text(name: str) -> Column:
    """Return the raw field, or null for a missing-value token. Typed fields need no such check."""
    # The lambda also stops codegen from compiling all column parsers into one oversized method.
    return F.when(
        F.forall(F.lit(MISSING_TOKENS), lambda token: token != F.col(name)), F.col(name)
    )


@dataclass(frozen=True)
class CsvColumn:
    """An output column, read from the first of ``headers`` present in each file.

    ``parse`` converts the raw text. Files with none of the headers use ``default``.
    """

    name: str
    headers: Sequence[str]
    parse: Callable[[str], Column] = text
    any_case: bool = False
    default: str | None = None

    def is_present_sql(self) -> str:
        """Return a SQL predicate for whether the file's ``header`` contains the column."""
        return f"({' OR '.join(f'array_contains({search_args})' for search_args in self._searches())})"

    def position_sql(self) -> str:
        """Return SQL for the column's 1-based position in ``header``, which is null if absent."""
        cases = (
            f"WHEN array_contains({search_args}) THEN int(array_position({search_args}))"
            for search_args in self._searches()
        )
        return f"CASE {' '.join(cases)} END"

    def _searches(self) -> list[str]:
        """Return the SQL ``array, element`` arguments used to look up each header."""
        if not self.any_case:
            return [f"header, '{header}'" for header in self.headers]
        predicates = (rf"name RLIKE r'(?i)^\Q{header}\E\z'" for header in self.headers)
        return [
            f"transform(header, name -> {predicate}), true" for predicate in predicates
        ]


def scan_folder(spark: SparkSession, folder: str, series_id: int) -> DataFrame:
    """Recursively load all CSV files in a series' folder using the ``raw_files`` schema."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.select(
        F.xxhash64(F.lit(series_id), "path", "modificationTime").alias("file_id"),
        F.lit(series_id).cast("bigint").alias("series_id"),
        F.regexp_replace("path", "^.*/(?=data/(?:raw|inference)/)", "").alias(
            "file_path"
        ),
        F.col("modificationTime").alias("modified_at"),
        decode_text("content").alias("file_text"),
    )


def decode_text(content: str) -> Column:
    """Decode a file's bytes as UTF-8, returning null if no line is valid.

    Otherwise, invalid lines are decoded losslessly as Latin-1 and marked as malformed.
    """
    utf8_line_sql = "try_validate_utf8(string(encode(line, 'ISO-8859-1')))"
    lines_sql = rf"split(decode({content}, 'ISO-8859-1'), '\n')"
    marked_sql = f"transform({lines_sql}, line -> coalesce({utf8_line_sql}, '{_INVALID_UTF8_MARKER}' || line))"
    fallback_sql = rf"if(exists({lines_sql}, line -> {utf8_line_sql} != ''), array_join({marked_sql}, '\n'), NULL)"
    return F.expr(f"coalesce(try_validate_utf8(string({content})), {fallback_sql})")


def get_latest_files(files: DataFrame, path_pattern: str) -> DataFrame:
    """Return the latest version of each file whose path matches, regardless of arrival order."""
    matching_files = files.where(F.col("file_path").rlike(path_pattern))
    return get_latest_wide_rows(
        matching_files, ["series_id", "file_path"], ["modified_at", "file_id"]
    )


def split_header_and_lines(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header`` (null if absent) and the remaining ``lines``."""
    text_without_bom = F.regexp_replace("file_text", _BYTE_ORDER_MARK, "")
    lines = F.array_remove(F.split(text_without_bom, r"\r?\n"), "")
    header_sql = _fields_sql(f"replace(get(_lines, 0), '{_INVALID_UTF8_MARKER}')")
    data_lines_sql = "slice(_lines, 2, array_size(_lines))"
    # Plain columns would be inlined into every downstream filter, splitting the text each time.
    generator_sql = (
        f"inline(array(struct({header_sql} AS header, {data_lines_sql} AS lines)))"
    )
    return (
        files.withColumn("_lines", lines)
        .selectExpr("*", generator_sql)
        .drop("file_text", "_lines")
    )


def has_any_column(columns: Sequence[CsvColumn]) -> Column:
    """Check whether the file's header contains at least one of the columns."""
    return F.expr(" OR ".join(column.is_present_sql() for column in columns))


def has_all_columns(columns: Sequence[CsvColumn]) -> Column:
    """Check whether the file's header contains all of the columns."""
    return F.expr(" AND ".join(column.is_present_sql() for column in columns))


def record_count() -> Column:
    """Count the well-formed records in each file."""
    return F.expr(
        f"bigint(array_size(filter(lines, line -> {_is_record_sql('line')})))"
    )


def drop_malformed_lines(files: DataFrame) -> DataFrame:
    """Remove malformed entries from ``lines`` so that ``line_no`` counts only valid records."""
    return files.withColumn(
        "lines", F.expr(f"filter(lines, line -> {_is_record_sql('line')})")
    )


def absent_columns(columns: Sequence[CsvColumn]) -> Column:
    """Return the names of the columns missing from the file's header."""
    names = (
        f"if({column.is_present_sql()}, NULL, '{column.name}')" for column in columns
    )
    return F.expr(f"array_compact(array({', '.join(names)}))")


def parse_records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per record with the ``keep`` columns, ``line_no`` and unquoted ``fields``."""
    lines = _explode_numbered_lines(files, keep).where(
        _is_record_sql("line", "_n_fields")
    )
    return lines.selectExpr(*keep, "line_no", f"{_fields_sql('line')} AS fields")


def broken_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per line with the wrong field count, an unclosed quote or invalid UTF-8."""
    lines = _explode_numbered_lines(files, keep).where(
        f"NOT {_is_record_sql('line', '_n_fields')}"
    )
    return lines.selectExpr(
        *keep, "line_no", f"replace(line, '{_INVALID_UTF8_MARKER}') AS line"
    )


def read_columns(
    files: DataFrame, columns: Sequence[CsvColumn], keep: Sequence[str]
) -> DataFrame:
    """Return one row per record with the ``keep`` columns, ``line_no`` and parsed ``columns``."""
    positions = {
        f"_at_{column.name}": F.expr(column.position_sql()) for column in columns
    }
    fields = (
        f"element_at(fields, _at_{column.name}) AS {column.name}" for column in columns
    )
    values = (
        F.when(F.isnull(position_col), column.default)
        .otherwise(column.parse(column.name))
        .alias(column.name)
        for position_col, column in zip(positions, columns)
    )
    records = parse_records(files.withColumns(positions), [*keep, *positions])
    return records.selectExpr(*keep, "line_no", *positions, *fields).select(
        *keep, "line_no", *values
    )


def _explode_numbered_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode the non-empty lines after the header into rows with a 1-based ``line_no``.

    Very long files are chunked and rebalanced so that parsing is spread across tasks.
    """
    chunk_size = MAX_LINES_PER_PIECE
    passthrough_cols = [*keep, "_n_fields"]
    files = files.selectExpr(*keep, "array_size(header) AS _n_fields", "lines")
    is_long = F.array_size("lines") > chunk_size
    chunks_sql = f"""transform(
        sequence(0, array_size(lines), {chunk_size}),
        skipped -> struct(slice(lines, skipped + 1, {chunk_size}) AS lines, skipped AS _skipped))"""
    chunks = (
        files.where(is_long)
        .selectExpr(*passthrough_cols, f"inline({chunks_sql})")
        .hint("rebalance")
    )
    lines = files.where(~is_long).withColumn("_skipped", F.lit(0)).unionByName(chunks)
    lines = lines.selectExpr(
        *passthrough_cols, "_skipped", "posexplode(lines) AS (_index, line)"
    )
    return lines.selectExpr(
        *passthrough_cols, "_skipped + _index + 1 AS line_no", "line"
    )


def _is_record_sql(line: str, n_fields: str = "array_size(header)") -> str:
    outside_quotes = f"""regexp_replace({line}, '"[^"]*+"', '')"""

    def has_all_fields(text: str) -> str:
        return f"octet_length({text}) - octet_length(replace({text}, ',')) + 1 = {n_fields}"

    return f"""(NOT startswith({line}, '{_INVALID_UTF8_MARKER}') AND if(
        contains({line}, '"'),
        NOT contains({outside_quotes}, '"') AND {has_all_fields(outside_quotes)},
        {has_all_fields(line)}))"""


def _fields_sql(line: str) -> str:
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'),
            field -> if(field LIKE '"%"', {unquoted}, field)),
        split({line}, ','))"""
