"""Line-level, then document-level quality filtering, using only Spark expressions and no shuffle."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.corpus import whole_text, with_struct_fields
from chicane.llm.expressions import (
    WHITE_SPACE,
    let,
    find_repeats,
    word_shingles,
    total,
    split_words,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?…。！？؟।"
MENU_SEPARATORS = "|•·›→"
REPEAT_WINDOW = 3

# Phrases typical of legal footers, cookie banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    words_per_menu_item: int = 4
    max_symbol_share: float = 0.15
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail a quality rule and flag documents that lose too much text.

    Each removed line is attributed to the first rule it fails: ``navigation`` (short items between
    separators), ``punctuation`` (too many symbols, or no sentence-ending punctuation) or
    ``boilerplate`` (a short line with a boilerplate phrase). Every row is evaluated independently
    and returned with these columns added:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once), all
      computed on the original text.
    * ``base_failed``: the text is too short or too repetitive, regardless of the line rules.
    * ``kept``: ``base_failed`` is false and ``lost_share``, the fraction of characters removed, is
      within the limit.
    * ``clean_text``, and the number of lines removed by each rule, such as ``n_navigation_lines``.

    A null or empty text has zero for all counts and an empty ``clean_text``, and is not kept.
    """

    def evaluate_quality(text: Column) -> Column:
        lines = F.transform(
            F.split(text, "\n"),
            lambda line: F.struct(
                line.alias("text"), _first_failed_rule(line, rules).alias("rule")
            ),
        )
        analysis = F.struct(_text_metrics(text).alias("figures"), lines.alias("lines"))
        return let(
            analysis,
            lambda bound: _build_quality_result(
                bound["figures"], bound["lines"], rules
            ),
        )

    return with_struct_fields(docs, let(whole_text(), evaluate_quality))


def _count_chars(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{re.escape(characters)}]"))


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    is_menu = let(
        _count_chars(line, MENU_SEPARATORS),
        lambda n: (n > 0)
        & (F.size(split_words(line)) - n <= (n + 1) * rules.words_per_menu_item),
    )
    has_excess_symbols = let(
        _count_chars(line, SYMBOLS + "!{}"),
        lambda n: (n > 2) & (n > F.length(line) * rules.max_symbol_share),
    )
    lacks_sentence_end = ~line.rlike(f"[{SENTENCE_ENDS}](?![A-Za-z0-9])|:\\s*$")
    phrase_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & line.rlike(
        f"(?iu){phrase_pattern}"
    )
    return (
        F.when(~_has_word(line), None)
        .when(is_menu, "navigation")
        .when(has_excess_symbols | lacks_sentence_end, "punctuation")
        .when(is_boilerplate, "boilerplate")
    )


def _text_metrics(text: Column) -> Column:
    n_dup_lines = let(
        F.filter(F.split(text, "\n"), _has_word),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_chars(text, SYMBOLS),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    repeated_positions = F.transform(
        find_repeats(word_shingles(words, REPEAT_WINDOW)),
        lambda pair: F.array(
            *(
                pair[field] + k
                for field in ("previous", "position")
                for k in range(REPEAT_WINDOW)
            )
        ),
    )
    return F.size(F.array_distinct(F.flatten(repeated_positions)))


def _build_quality_result(
    metrics: Column, lines: Column, rules: QualityRules
) -> Column:
    def sum_line_lengths(selected_lines: Column) -> Column:
        return total(F.transform(selected_lines, lambda line: F.length(line["text"])))

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule)).cast("bigint")

    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    removed_fraction = sum_line_lengths(failed_lines) / F.greatest(
        sum_line_lengths(lines), F.lit(1)
    )
    base_failed = (metrics["n_words"] < rules.min_words) | (
        metrics["n_repeat_words"] > metrics["n_words"] * rules.max_repeat_share
    )
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return F.struct(
        *(metrics[name].alias(name) for name in metric_names),
        base_failed.alias("base_failed"),
        (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
        removed_fraction.alias("lost_share"),
        *(
            count_failed_lines(rule).alias(f"n_{rule}_lines")
            for rule in ("navigation", "punctuation", "boilerplate")
        ),
        F.array_join(passed_lines["text"], "\n").alias("clean_text"),
    )
