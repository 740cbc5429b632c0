"""Test every query on tables whose content is only nulls, empty strings and zero vectors."""

from hashlib import sha1, sha256

import pytest

from minutebook.llm import queries
from tests.llm.support import create_df
from tests.support.compare import assert_rows

EMPTY_SHA256 = sha256().hexdigest()

# Expected values of the columns after the ID in each output row.
EXPECTED = {
    queries.best_fit_packing: (0, 0, None, None, None),
    queries.html_extraction: (None, "", 0),
    queries.token_counts: (0, 0, False),
    queries.bpe_round_trip: (0, EMPTY_SHA256, EMPTY_SHA256),
    queries.language_id: (False, "und", 0.0, True),
    queries.quality_rules: (0, 0, 0, 0, 0, True, False, 0, 0, 0, 0),
    queries.warc_round_trip: (0, sha1().hexdigest(), "response", None),
    queries.substring_dedup: (0, 0, EMPTY_SHA256),
}


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("blank")
    tables = {
        "documents": ("doc_id long, lang string, text string", ""),
        "pages": ("page_id long, url string, html string", ""),
        "embeddings": ("vec_id long, label int, embedding array<float>", [0.0]),
    }
    for name, (schema, empty_value) in tables.items():
        df = create_df(spark, [(0, None, None), (1, None, empty_value)], schema)
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_blank_rows_return_default_values(spark, blank_dir, query):
    assert_rows(
        query(spark, blank_dir), [(row_id, *EXPECTED[query]) for row_id in (0, 1)]
    )


def test_blank_rows_have_no_similarity_matches(spark, blank_dir):
    assert_rows(queries.jaccard_join(spark, blank_dir), [(0, 0, 0, 0), (1, 0, 1, 1)])
    assert queries.nearest_neighbours(spark, blank_dir).count() == 0
