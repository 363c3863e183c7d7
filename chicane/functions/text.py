"""Parse numbers, booleans and paths from strings. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"
INTEGER_PATTERN = r"[+-]?0*\d{1,9}(?:\.0+)?"

# Strings parsed as true (case-insensitive).
TRUE_VALUES = ["true", "1", "t", "yes", "y"]


def matches_sql(name: str, pattern: str) -> str:
    """Build a SQL predicate for a full regex match, ignoring leading and trailing whitespace."""
    return rf"`{name}` RLIKE r'^[ \t\r\n]*(?:{pattern})[ \t\r\n]*\z'"


def number(name: str) -> Column:
    """Parse a plain decimal as a double. Unlike a cast, reject ``nan``, ``1e3`` and ``1d``."""
    return F.expr(
        f"CASE WHEN {matches_sql(name, NUMBER_PATTERN)} THEN double(`{name}`) END"
    )


def whole_number(name: str) -> Column:
    """Parse an integer of up to nine digits, including forms such as ``07`` and ``7.0``."""
    return F.expr(
        f"CASE WHEN {matches_sql(name, INTEGER_PATTERN)} THEN bigint(double(`{name}`)) END"
    )


def flag(name: str) -> Column:
    """Parse a boolean: true for ``TRUE_VALUES``, false for anything else, including null."""
    return F.expr(
        f"coalesce({matches_sql(name, '(?i)' + '|'.join(TRUE_VALUES))}, false)"
    )


def forward_slashes(name: str) -> Column:
    """Normalize a path by replacing each single or double backslash with a forward slash."""
    return F.regexp_replace(name, r"\\{1,2}", "/")


def extract_json_number(name: str, field_path: str) -> Column:
    """Extract the number at a dotted JSON path; null unless the entire string is valid JSON."""
    # The parser stops after the first value, so append a sentinel to verify it consumed all input.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(name), F.lit(',"end of text"]'))
    )
    is_fully_parsed = F.try_variant_get(wrapped, "$[1]", "string") == "end of text"
    value = F.try_variant_get(wrapped, f"$[0].{field_path}", "variant")
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_fully_parsed & is_number, value.try_cast("double"))
