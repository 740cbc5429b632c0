"""Apply the small-input settings to every corpus test that uses Spark."""

import pytest


@pytest.fixture(autouse=True)
def small_settings(request) -> None:
    if "spark" in request.fixturenames:
        request.getfixturevalue("few_rows")
