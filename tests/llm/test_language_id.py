"""Test language identification on synthetic languages and held-out sample documents."""

import random
import string
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from minutebook.llm import queries
from minutebook.llm.language_id import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.support import documents, read_table_rows, create_df
from tests.support.compare import assert_rows, records, rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = [f"l{i}" for i in range(9)]


def synthetic_text(language: str, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language, using twelve syllables seeded by its name."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=2)) for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    labels = LANGUAGES * 20 + LANGUAGES[:1] * 3000
    labelled = [
        (doc_id, synthetic_text(language, doc_id), language)
        for doc_id, language in enumerate(labels)
    ]
    invalid_rows = [(None, None, "none"), (-1, "123", "none"), (-2, "no label", None)]
    return fit_language_model(
        create_df(spark, labelled + invalid_rows, LABELLED_SCHEMA), sample_size=150
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 7, 8, 70])
def test_codewords_differ_in_more_than_half_of_their_bits(n_languages):
    codebook = codewords(n_languages)
    assert len(codebook) == n_languages
    assert all(2 * (a != b).sum() > len(a) for a, b in combinations(codebook, 2))
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decode_corrects_single_bit_errors():
    codebook = codewords(4)
    model = LanguageModel(
        tuple("abcd"), codebook, np.zeros(0), np.full(codebook.shape, 1 / 7)
    )
    for language_index, codeword in enumerate(codebook):
        nearest, _ = model.decode(codeword * (1 - 2 * np.eye(7)))
        assert set(nearest) == {language_index}


def test_learns_rare_languages_from_small_sample(spark, model):
    assert model.languages == tuple(LANGUAGES)
    texts = [synthetic_text(language, -1).upper() for language in LANGUAGES]
    predictions = identify_languages(documents(spark, texts), model)
    assert_rows(
        predictions.select("doc_id", "lang_pred", "ambiguous"),
        [(doc_id, language, False) for doc_id, language in enumerate(LANGUAGES)],
    )


def test_scores_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    mostly_l2_text = (
        f"{synthetic_text('l1', 1, 2000)} {synthetic_text('l2', 2, 100_000)}"
    )
    mixed_text = f"{synthetic_text('l1', 1, 500)} {synthetic_text('l2', 2, 500)}"
    dominant, mixed = records(
        identify_languages(documents(spark, [mostly_l2_text, mixed_text]), model, 0.5)
    )
    assert (dominant["lang_pred"], dominant["ambiguous"]) == ("l2", False)
    assert mixed["lang_pred"] in ("l1", "l2") and mixed["ambiguous"]


def test_handles_duplicates_nulls_and_empty_input(spark, model):
    text = synthetic_text("l3", 0)
    df = create_df(
        spark,
        [
            (None, text, "mine"),
            (None, text, "mine"),
            (1, None, None),
            (2, "", ""),
            (3, "12 !", ""),
        ],
        "doc_id long, text string, score string",
    )
    predictions = identify_languages(df, model)
    assert_rows(
        predictions.select("doc_id", "lang_pred", F.col("score") > 0),
        [(None, "l3", True)] * 2 + [(doc_id, "und", False) for doc_id in (1, 2, 3)],
    )
    assert_rows(filter_identified_documents(df, model), [(None, text, "mine")] * 2)
    assert identify_languages(df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "12", "xx")], ("und", 0.0)),
        ([(1, "words", "xx")], ("xx", 1.0)),
    ],
)
def test_fits_model_with_zero_or_one_language(spark, labelled, expected):
    model = fit_language_model(create_df(spark, labelled, LABELLED_SCHEMA))
    predictions = identify_languages(documents(spark, ["any"]), model)
    assert rows(predictions, "lang_pred", "score") == [expected]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    input_rows = read_table_rows(sample_dir, "documents")
    held_out = {
        r["doc_id"]: r["lang"]
        for r in input_rows
        if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    result = records(queries.language_id(spark, sample_dir))
    predicted = {row["doc_id"]: row["lang_pred"] for row in result if row["held_out"]}
    assert predicted.keys() == held_out.keys() and len(result) == len(input_rows)
    assert len(predicted.items() & held_out.items()) >= 0.95 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in result)

    mislabelled_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row for row in input_rows
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_rows), tmp_path / "documents.parquet"
    )
    rerun_result = queries.language_id(spark, str(tmp_path)).select(
        "doc_id", "lang_pred"
    )
    assert_rows(rerun_result, [(row["doc_id"], row["lang_pred"]) for row in result])
