"""Line-level quality filtering: remove non-prose lines, then check how much text was removed.

All rules are row-wise built-in Spark expressions, so there is no shuffle and no Python runs on
the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.frames import (
    unused_column_name,
    sanitized_text,
    with_struct_fields,
    with_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Sentence-ending punctuation, special characters that are rare in prose, and menu item separators.
_SENTENCE_END_PATTERN = r"""[.!?…:;]["'’”»)\]]*(\s|$)|[。！？؟।]"""
_SPECIAL_CHAR_PATTERN = r"[#*$%&|<>!?=~^{}\\]"
_ITEM_SEPARATOR_PATTERN = "[|›•·→]| [>»/] "
# Standalone menu items, and phrases that identify a short line as site boilerplate.
_MENU_PATTERNS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (in|up)",
    "next( page)?",
    "previous( page)?",
    "read more",
    "back to top",
    "skip to (main )?content",
    "share( this)?",
    "contact us",
)
_LEGAL_NOTICE_PATTERNS = (
    "all rights reserved",
    "©",
    r"copyright (\(c\) )?\d{4}",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "accept (all )?cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. The defaults suit web text."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30
    max_mark_percent: int = 12
    max_menu_item_chars: int = 25
    max_small_print_chars: int = 200


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for ``text``, the cleaned text and a pass/fail flag to each row.

    A line is removed if it fails any of three rules, and is counted under the first one it fails:

    - ``n_navigation_lines``: a standalone menu item, or short items with at least two separators;
    - ``n_boilerplate_lines``: a short line containing a boilerplate phrase, such as a legal notice;
    - ``n_punctuation_lines``: no sentence-ending punctuation, or too many characters such as ``#``.

    ``clean_text`` holds the remaining lines, including blank ones, and ``lost_chars`` counts the
    characters in removed lines. ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words in repeated 5-grams) are
    computed on the original text. ``base_failed`` flags text that is too short or too repetitive.
    ``kept`` is true unless that flag is set or too much of the text was removed.

    Null text is treated as empty and rejected. Rows are evaluated independently, regardless of id
    or length, and are not deduplicated. Existing columns named like an output are overwritten.
    """
    return with_struct_fields(documents, _evaluate_rules(rules))


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns and cleaned text."""
    result_col = unused_column_name(documents, "verdict")
    accepted = F.filter(F.array(_evaluate_rules(rules)), lambda result: result["kept"])
    valid_df = documents.withColumn(result_col, F.explode_outer(accepted)).filter(
        F.col(result_col).isNotNull()
    )
    return with_text(valid_df, F.col(result_col)["clean_text"]).drop(result_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _evaluate_rules(rules: QualityRules) -> Column:
    def parse_text(text: Column) -> Column:
        lines = F.transform(
            F.split(text, "\n"),
            lambda line: F.struct(
                line.alias("line"), _first_failed_rule(line, rules).alias("rule")
            ),
        )
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        return F.struct(
            text.alias("text"),
            lines.alias("lines"),
            _let(words, _word_metrics).alias("words"),
        )

    return _let(
        _let(sanitized_text(), parse_text),
        lambda parsed: _build_quality_result(parsed, rules),
    )


def _build_quality_result(parsed: Column, rules: QualityRules) -> Column:
    text = parsed["text"]
    lines = parsed["lines"]
    words = parsed["words"]
    n_words = words["n_words"]
    n_repeat_words = words["n_repeat_words"]
    non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    lost_chars = F.length(F.array_join(failed_lines["line"], ""))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    exceeds_loss_limit = 100.0 * lost_chars > float(rules.max_lost_percent) * F.length(
        text
    )

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule))

    metrics = {
        "n_words": n_words,
        "word_chars": words["word_chars"],
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _let(non_blank_lines, _count_duplicates),
        "n_repeat_words": n_repeat_words,
        "n_navigation_lines": count_failed_lines("navigation"),
        "n_boilerplate_lines": count_failed_lines("boilerplate"),
        "n_punctuation_lines": count_failed_lines("punctuation"),
        "lost_chars": lost_chars,
    }
    return F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()],
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_loss_limit).alias("kept"),
        F.array_join(passed_lines["line"], "\n").alias("clean_text"),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""
    length = F.length(line).cast("long")

    def check_match_count(
        pattern: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return _let(F.regexp_count(line, F.lit(pattern)).cast("long"), predicate)

    is_menu_item = (length <= rules.max_menu_item_chars) & line.rlike(
        rf"(?i)^\W*({'|'.join(_MENU_PATTERNS)})\W*$"
    )
    is_menu = check_match_count(
        _ITEM_SEPARATOR_PATTERN,
        lambda n: (n >= 2) & (length <= (n + 1) * rules.max_menu_item_chars),
    )
    is_boilerplate = (length <= rules.max_small_print_chars) & line.rlike(
        f"(?i){'|'.join(_LEGAL_NOTICE_PATTERNS)}"
    )
    is_noisy = check_match_count(
        _SPECIAL_CHAR_PATTERN,
        lambda n: (n >= 4) & (100 * n > rules.max_mark_percent * length),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu_item | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram window that occurs more than once.

    Most texts have no repeated window, so hashes are checked first to avoid sorting the strings.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(_let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            _let(
                _let(F.sort_array(windows), _find_repeated_starts), _count_covered_words
            )
        )
    )


def _find_repeated_starts(windows: Column) -> Column:
    """Return the ascending start positions of repeated windows. ``windows`` must be sorted by text."""

    def has_duplicate(window: Column, idx: Column) -> Column:
        prev_window = F.get(windows, idx - 1)
        next_window = F.get(windows, idx + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, idx: F.least(
            start - F.get(starts, idx - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
