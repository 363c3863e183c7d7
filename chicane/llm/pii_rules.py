"""Rules for PII types that can be detected by format alone.

The regexes use possessive quantifiers and match only at the start of a run of eligible characters.
They find the same leftmost matches as their backtracking equivalents, but in linear time and
without deep recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.llm.expressions import let, find_regex_matches, total


@dataclass(frozen=True)
class PiiRule:
    """A regex and a validation check. Matches that fail the check are discarded entirely."""

    name: str
    pattern: str
    check: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        valid_matches = F.filter(
            find_regex_matches(text, self.pattern),
            lambda match: self.check(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: make_span(self.name, match["start"], match["end"]),
        )

    def describes(self, value: Column) -> Column:
        return value.rlike(rf"\A(?:{self.pattern})\z") & self.check(value)


def make_span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), has_valid_length_and_checksum)


EMAIL = PiiRule(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda value: value.isNotNull(),
)
IP = PiiRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4)
CARD = PiiRule("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number)
PHONE = PiiRule(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda value: F.length(_extract_digits(value)).between(9, 15),
)
PII_RULES = (EMAIL, IP, CARD, PHONE)


def may_contain_pii(text: Column) -> Column:
    """Check for a digit or ``@``, as a cheap prefilter before running the PII regexes."""
    return text.rlike("[0-9@]")


def rule_spans(text: Column) -> Column:
    """Return the spans from all rules, in rule order. Spans from different rules may overlap."""
    spans = F.concat(*(rule.spans(text) for rule in PII_RULES))
    return F.when(may_contain_pii(text), spans).otherwise(F.array())
