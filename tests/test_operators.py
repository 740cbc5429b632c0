"""Tests that the operators for large groups match simple reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from minutebook.operators import histograms
from minutebook.operators import ordered as scans
from minutebook.operators.components import connected_components
from minutebook.schemas import INT, TEXT, build_schema
from tests.support.builders import frame
from tests.support.compare import assert_rows, rows


@pytest.fixture(scope="module")
def series(spark):
    """Return 600 skewed rows (about 50% hot key, 25% null key) with many null values."""
    rng = random.Random(1)
    records = [
        {
            "key": rng.choice(["hot", "hot", None, f"rare-{rng.randrange(60)}"]),
            "place": position,
            "value": (
                None if 200 < position < 450 else rng.choice([None, *range(-3, 40)])
            ),
        }
        for position in rng.sample(range(600), 600)
    ]
    return frame(spark, records, build_schema(key=TEXT, place=INT, value=INT))


def test_partitioned_scans_match_window_functions(series):
    groups = scans.partition_ordered_groups(series, ["key"], ["place"])
    result = groups.scan(
        count=scans.count_before(),
        running=scans.sum_before("value"),
        total=scans.group_total("value"),
        highest=scans.max_before("value"),
        before=scans.previous_row("value"),
        after=scans.next_row("value"),
    ).scan(nested=scans.sum_before("running"))

    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = series.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)).alias("running"),
        F.sum("value").over(group_window),
        F.max("value").over(preceding_window),
        F.lag(F.struct("value")).over(ordered_window),
        F.lead(F.struct("value")).over(ordered_window),
    ).select("*", F.coalesce(F.sum("running").over(preceding_window), F.lit(0)))
    assert_rows(result.rows, rows(expected_df))


def test_hot_key_is_split_evenly_across_partitions(series):
    partitioned_df = scans.partition_ordered_groups(series, ["key"], ["place"]).sliced
    sizes_df = (
        partitioned_df.filter("key = 'hot'").groupBy(F.spark_partition_id()).count()
    )
    assert max(count for (count,) in rows(sizes_df, "count")) < 120


def test_rank_by_amount_ranks_ties_equally_and_skips_nulls(spark):
    amounts_df = frame(
        spark, [{"amount": a} for a in (5, 9, 5, None, 1)], build_schema(amount=INT)
    )
    ranked_df = scans.rank_by_amount(amounts_df, "amount")
    assert_rows(
        ranked_df.select(
            "amount", "rows_above", "amount_above", "amount_tied", "amount_total"
        ),
        [
            (9, 0, 0, 9, 20),
            (5, 1, 9, 10, 20),
            (5, 1, 9, 10, 20),
            (1, 3, 19, 1, 20),
            (None,) * 5,
        ],
    )


def test_percentiles_from_histograms_are_exact(series):
    values_by_key = {}
    for key, value in rows(series, "key", "value"):
        values_by_key.setdefault(key, []).extend([] if value is None else [value])

    def compute_percentiles(values: list[int]) -> tuple:
        if not values:
            return (None, None, None)
        discrete_p95 = int(np.percentile(values, 95, method="inverted_cdf"))
        return (
            float(np.median(values)),
            float(np.percentile(values, 90)),
            discrete_p95,
        )

    result_df = (
        histograms.histogram(series, ["key"], "value")
        .groupBy("key")
        .agg(
            histograms.median("value"),
            histograms.percentile("value", 90),
            histograms.discrete_percentile("value", 95),
        )
    )
    assert_rows(
        result_df,
        [(key, *compute_percentiles(values)) for key, values in values_by_key.items()],
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(150, node) for node in range(120, 180)]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    edges_df = frame(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=INT, b=INT)
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 120) for node in range(121, 180)
    ]
    assert_rows(connected_components(edges_df), [*expected, (201, 200), (202, 200)])
