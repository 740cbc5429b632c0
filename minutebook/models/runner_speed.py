"""Estimate the relative speed of each runner label, controlling for the jobs that run on it.

Raw averages are biased: slim runners look fast because they get the short jobs. Log duration is
therefore modelled as a job definition fixed effect plus a label fixed effect, fitted by least
squares. Centring within each definition eliminates the definition effects, leaving one linear
equation per label:

    sum over the label's jobs of (its effect - mean label effect in the job's definition)
        = sum over the label's jobs of (log duration - mean log duration of the definition)
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import succeeded
from minutebook.operators.components import connected_components
from minutebook.operators.joins import lookup_join
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS
from minutebook.workspace import Store, checkpoint, scratch_tables, written

_LABEL = "runner_label"
_RELATIVE_RESIDUAL = 1e-9


def runner_speed_factors(
    jobs: DataFrame, baseline: str = "ubuntu-latest", max_direct_labels: int = 1000
) -> DataFrame:
    """Estimate each label's ``time_factor``: 1.3 means 30 percent longer than on ``baseline``.

    Only labels connected to the baseline through shared definitions are comparable, and only those
    are returned. With at most ``max_direct_labels`` labels in shared definitions, Spark aggregates
    the equations into a small matrix that is solved on the driver. Larger systems use a
    distributed iterative solver.
    """
    successful_jobs = jobs.filter(
        succeeded()
        & (F.col("duration_sec") > 0)
        & all_not_null(*DEFINITION_RUNNER_KEYS)
    )
    cells = checkpoint(
        successful_jobs.groupBy(*DEFINITION_RUNNER_KEYS).agg(
            F.count("*").alias("n"), F.sum(F.log("duration_sec")).alias("log_sum")
        )
    )
    centred_cells = checkpoint(_centre_cells(cells))
    labels = [
        row[0]
        for row in centred_cells.select(_LABEL).distinct().take(max_direct_labels + 1)
    ]
    if len(labels) <= max_direct_labels:
        effects = _solve_directly(
            centred_cells, [baseline, *sorted(set(labels) - {baseline})]
        )
    else:
        effects = _solve_iteratively(centred_cells, baseline)

    effect = F.when(F.col(_LABEL) == baseline, 0.0).otherwise(F.col("effect"))
    return (
        cells.groupBy(_LABEL)
        .agg(F.sum("n").alias("job_runs"))
        .join(effects, _LABEL, "left")
        .select(_LABEL, "job_runs", F.exp(effect).alias("time_factor"))
        .filter(all_not_null("time_factor"))
    )


def _centre_cells(cells: DataFrame) -> DataFrame:
    """Centre each (definition, label) cell on its definition's mean log duration.

    Definitions that ran on a single label carry no information on relative speed and are dropped.
    """
    definitions = (
        cells.groupBy(*DEFINITION_KEYS)
        .agg(
            F.sum("n").alias("runs"),
            (F.sum("log_sum") / F.sum("n")).alias("log_mean"),
            F.count("*").alias("labels"),
        )
        .filter(F.col("labels") > 1)
    )
    return lookup_join(cells, definitions, DEFINITION_KEYS).select(
        *DEFINITION_RUNNER_KEYS,
        "n",
        (F.col("n") / F.col("runs")).alias("share"),
        (F.col("log_sum") - F.col("n") * F.col("log_mean")).alias("excess"),
    )


def _solve_directly(centred_cells: DataFrame, labels: list[str]) -> DataFrame:
    """Solve the dense linear system for the effects of the labels connected to ``labels[0]``."""
    shares = F.map_from_entries(F.collect_list(F.struct(_LABEL, "share")))
    definition_shares = centred_cells.groupBy(*DEFINITION_KEYS).agg(
        shares.alias("shares")
    )
    share_array = F.transform(
        F.lit(labels),
        lambda label: F.coalesce(F.try_element_at("shares", label), F.lit(0.0)),
    )
    equations = (
        lookup_join(centred_cells, definition_shares, DEFINITION_KEYS)
        .groupBy(_LABEL)
        .agg(
            F.sum("n"),
            Summarizer.sum(array_to_vector(share_array), F.col("n")),
            F.sum("excess"),
        )
    )
    matrix = np.zeros((len(labels), len(labels)))
    rhs = np.zeros(len(labels))
    for label, runs, weighted_shares, excess in equations.collect():
        row = labels.index(label)
        matrix[row] = -weighted_shares.toArray()
        matrix[row, row] += runs
        rhs[row] = excess

    reachable = frontier = np.arange(len(labels)) == 0
    while frontier.any():
        frontier = matrix[frontier].any(axis=0) & ~reachable
        reachable = reachable | frontier
    free_indices = np.flatnonzero(reachable)[1:]
    effects = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    solution = F.map_from_arrays(
        F.lit([labels[row] for row in free_indices]).cast("array<string>"),
        F.lit(effects.tolist()).cast("array<double>"),
    )
    return centred_cells.sparkSession.range(1).select(
        F.explode(solution).alias(_LABEL, "effect")
    )


def _solve_iteratively(centred_cells: DataFrame, baseline: str) -> DataFrame:
    """Solve for the effects by preconditioned conjugate gradients, with vectors as DataFrames."""
    with scratch_tables(centred_cells.sparkSession) as materialise:
        return written(_conjugate_gradients(centred_cells, baseline, materialise))


def _conjugate_gradients(
    centred_cells: DataFrame, baseline: str, materialise: Store
) -> DataFrame:
    n = F.col("n")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("diagonal")
    state = materialise(
        lookup_join(
            centred_cells,
            _find_connected_labels(centred_cells, baseline),
            [_LABEL],
            "left_semi",
        )
        .groupBy(_LABEL)
        .agg(
            F.sum(n).alias("runs"),
            F.sum(n * (1 - F.col("share"))).alias("diagonal"),
            F.sum("excess").alias("residual"),
        )
        .withColumns({"effect": F.lit(0.0), "direction": preconditioned})
    )
    error = initial_error = (
        state.agg(F.sum(residual * preconditioned)).first()[0] or 0.0
    )
    while error > initial_error * _RELATIVE_RESIDUAL**2:
        means = (
            lookup_join(centred_cells, state.select(_LABEL, direction), [_LABEL])
            .groupBy(*DEFINITION_KEYS)
            .agg(F.sum(F.col("share") * direction).alias("mean"))
        )
        weighted_sums = (
            lookup_join(centred_cells, means, DEFINITION_KEYS)
            .groupBy(_LABEL)
            .agg(F.sum(n * F.col("mean")).alias("mixed"))
        )
        state = materialise(state.join(weighted_sums, _LABEL))

        matvec = F.col("runs") * direction - F.col("mixed")
        step_size = error / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("mixed")
        previous_error = error
        error = state.agg(F.sum(residual * preconditioned)).first()[0]
        state = state.withColumn(
            "direction", preconditioned + error / previous_error * direction
        )
    return state.select(_LABEL, "effect")


def _find_connected_labels(centred_cells: DataFrame, baseline: str) -> DataFrame:
    """Return the other labels in the baseline's connected component, possibly with duplicates."""
    min_labels = centred_cells.groupBy(*DEFINITION_KEYS).agg(
        F.min(_LABEL).alias("first")
    )
    roots = connected_components(
        lookup_join(centred_cells, min_labels, DEFINITION_KEYS).select(_LABEL, "first")
    )
    baseline_row = roots.filter(F.col("node") == baseline).first()
    component = roots.filter(
        F.col("root") == (baseline_row["root"] if baseline_row else baseline)
    )
    members = component.select(F.explode(F.array("node", "root")).alias(_LABEL))
    return members.filter(F.col(_LABEL) != baseline)
