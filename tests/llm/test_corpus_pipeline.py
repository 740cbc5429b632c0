"""Test the corpus pipeline on synthetic documents, with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import read_document_texts, create_df
from tests.support.compare import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "component_id",
    "parts",
    "n_tokens",
    "id",
    "shard",
)
SYLLABLES = {"aa": "ka lo mi nu re sa to vi", "bb": "zyx wug phy qed jux gwy fej hub"}


def random_sentence(language: str, seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words)) + "."


def collect_doc_ids(df) -> set[int | None]:
    return {doc_id for (doc_id,) in rows(df, "doc_id")}


@pytest.fixture
def planted(spark):
    shared_passage = random_sentence("aa", 100, 60)
    clean_rows = [
        (doc_id, random_sentence(lang, doc_id), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ]
    edge_cases = [
        (20, "12345 " * 20, "aa"),
        (21, None, None),
        (22, random_sentence("aa", 22).replace(" ", " | "), "aa"),
        (23, f"Home | Shop | Help\n{random_sentence('aa', 23)}", None),
        (24, clean_rows[0][1].upper(), "aa"),
        (25, f"{clean_rows[1][1]} wug.", "bb"),
        (26, f"{random_sentence('aa', 26)}\n{shared_passage}", "aa"),
        (27, f"{shared_passage}\n{random_sentence('aa', 27)}", "aa"),
        (28, random_sentence("bb", 28, 30_000), "bb"),
        (None, random_sentence("aa", 29), "aa"),
        clean_rows[2],
    ]
    df = create_df(
        spark, [(*row, None, None) for row in clean_rows + edge_cases], DOCUMENT_SCHEMA
    )
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS])


def test_each_stage_applies_and_preserves_clean_documents(spark, planted, tmp_path):
    docs, dropped_ids = planted, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == planted.dtypes
        dropped_ids[name] = collect_doc_ids(input_docs) - collect_doc_ids(docs)
    assert dropped_ids == {
        "language_id": {20, 21},
        "quality_rules": {22},
        "jaccard_join": {24, 25, None},
        "substring_dedup": set(),
    }

    expected_texts = dict(rows(planted, "doc_id", "text"))
    expected_texts |= {doc_id: random_sentence("aa", doc_id) for doc_id in (23, 26, 27)}
    retained_ids = [*range(20), 23, 26, 27, 28]
    assert sorted(rows(docs, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS)) == [
        (
            i,
            expected_texts[i],
            len(expected_texts[i]),
            *["mine"] * len(CONFLICTING_COLUMNS),
        )
        for i in retained_ids
    ]
    plan = corpus_pipeline.best_fit_packing(spark, docs, str(tmp_path))
    assert sorted(rows(plan.filter("token_start = 0"), "doc_id")) == [
        (doc_id,) for doc_id in retained_ids
    ]


def test_handles_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_packs_most_sample_documents(spark, sample_dir):
    packed_ids = collect_doc_ids(corpus_pipeline.run(spark, sample_dir))
    input_ids = read_document_texts(sample_dir).keys()
    assert packed_ids < input_ids and len(packed_ids) > 0.6 * len(input_ids)
