"""Test line rules and quality decisions on fixed cases, and metrics against a Python reference."""

import re
from collections import Counter

from minutebook.llm import queries
from minutebook.llm.quality_rules import evaluate_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    read_table_rows,
    read_document_texts,
    create_df,
    words,
)
from tests.support.compare import assert_rows, rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
RULES = ("navigation", "boilerplate", "punctuation")

# Synthetic lines mapped to the rule they fail, or None if they pass.
LINES = {
    "Home | News | Sport | Weather": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more »": "navigation",
    "Copyright 2024 Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heap of words that never ends": "punctuation",
    "BUY!! NOW!! CHEAP!! STUFF!!": "punctuation",
    "win### big$$$ money%%% today.": "punctuation",
    "": None,
    " \t": None,
    "Yes.": None,
    "They went home to read more.\r": None,
    'She said: "It costs $5 & more!"': None,
    "A whole sentence. And the start of another": None,
    "これは文です。": None,
    f"One | bar and another | in a long line do not make it a menu, {random_text(1, 20)}": None,
    f"A long paragraph may well discuss the privacy policy, {random_text(2, 40)}": None,
}


def measures(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x.\n\n\nx.\n \n \nx.\r\nx.",
        random_text(0, 200_000, vocabulary=20),
        *(random_text(seed, 60, vocabulary=3) for seed in range(20)),
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    assert_rows(
        quality_df.select(METRIC_COLUMNS), [measures(*row) for row in enumerate(texts)]
    )


def test_each_line_fails_the_expected_rule(spark):
    quality_df = evaluate_quality(documents(spark, list(LINES)))
    assert_rows(
        quality_df.select("text", *[f"n_{rule}_lines" for rule in RULES]),
        [
            (line, *[int(rule == failed_rule) for rule in RULES])
            for line, failed_rule in LINES.items()
        ],
    )


def test_kept_flag_at_threshold_boundaries(spark):
    body = " ".join(f"word{i:02}" for i in range(10))[:-1] + "."
    repeat_template = "a b c d e {} a b c d e"
    expected = {
        random_text(1, 9): False,
        random_text(1, 10): True,
        repeat_template.format(random_text(2, 40)): True,
        repeat_template.format(random_text(2, 39)): False,
        f"{body}\n{'x' * 30}": True,
        f"{body}\n{'x' * 31}": False,
    }
    assert (
        dict(rows(evaluate_quality(documents(spark, list(expected))), "text", "kept"))
        == expected
    )


def test_filter_removes_only_failing_lines_from_accepted_documents(spark):
    clean_text = f"{random_text(1, 30)}\n\n{random_text(2, 30)}\n"
    dirty_row = (1, f"Home | About | Shop\n{clean_text}", 0, "mine", "mine")
    rejected_rows = [(3, None, 0, "", ""), (4, "Too short.", 0, "", "")]
    input_df = create_df(
        spark,
        [dirty_row, dirty_row, (None, clean_text, None, None, None), *rejected_rows],
        "doc_id long, text string, n_chars long, kept string, verdict_0 string",
    )
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    cleaned_row = (1, clean_text, len(clean_text), "mine", "mine")
    assert_rows(
        filtered_df,
        [cleaned_row, cleaned_row, (None, clean_text, len(clean_text), None, None)],
    )
    assert (
        sorted(rows(evaluate_quality(input_df), "kept"))
        == [(False,)] * 2 + [(True,)] * 3
    )
    assert filter_by_quality(input_df.limit(0)).count() == 0


def test_query_matches_reference_and_labels_on_sample_tables(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    expected = [measures(*row) for row in read_document_texts(sample_dir).items()]
    assert_rows(result_df.select(METRIC_COLUMNS), expected)
    kept_by_doc_id = dict(rows(result_df, "doc_id", "kept"))
    labels = read_table_rows(sample_dir, "labels")
    assert sum(
        kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.9 * len(labels)


def test_plan_evaluates_rules_once_without_python_udfs_or_shuffle(spark, sample_dir):
    input_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for result_df in (
        evaluate_quality(input_df).filter("kept"),
        filter_by_quality(input_df),
    ):
        assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
        assert get_executed_plan(result_df).count("split(") == 1
