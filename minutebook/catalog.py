"""Registry of the reports and live tables available from the CLI, keyed by name."""

from minutebook import prices
from minutebook.models import forecast, predictions, profiles, runner_speed
from minutebook.reports import (
    blockers,
    capacity,
    cost,
    cost_trends,
    critical_path,
    estimates,
    migration,
    quality,
    reliability,
    renames,
    runs,
    savings,
    slim_planning,
    standard,
)
from minutebook.streaming.jobs import LiveJobs
from minutebook.streaming.monitors import (
    LiveBranchSessions,
    LiveFailureAlerts,
    LiveUnfinishedJobs,
)
from minutebook.streaming.reports import (
    LiveBudgetAlerts,
    LiveMonthlyTrend,
    LiveSlimCandidates,
)

# Reports over the jobs table. Some also need the run pages or the repository list.
JOB_REPORTS = {
    report.__name__: report
    for report in (
        standard.overview,
        standard.repo_summary,
        standard.runner_usage,
        standard.slim_candidates,
        standard.migration_comparison,
        standard.monthly_trend,
        standard.workflow_detail,
        standard.failure_rates,
        standard.search_jobs,
        slim_planning.slim_savings_plan,
        blockers.flag_slim_blockers,
        slim_planning.slim_slowdown_scenarios,
        slim_planning.slim_limit_risk,
        slim_planning.slim_adoption,
        migration.runner_history,
        migration.migration_cutover,
        migration.migration_realized_savings,
        migration.migration_failure_shift,
        migration.migration_rank_test,
        renames.match_renamed_jobs,
        renames.workflow_lineage,
        prices.job_costs,
        cost.cost_rollup,
        cost.cost_by_trigger,
        cost.top_jobs_per_repo,
        cost.cost_concentration,
        cost.rounding_overhead,
        cost.wasted_spend,
        cost.matrix_cost,
        cost.billable_cost,
        savings.suggest_timeouts,
        savings.idle_scheduled_runs,
        cost_trends.daily_cost_trend,
        cost_trends.monthly_cost_drivers,
        runs.run_summary,
        runs.start_delay_percentiles,
        runs.superseded_runs,
        critical_path.run_critical_path,
        capacity.peak_concurrency,
        capacity.hourly_runner_load,
        capacity.api_request_budget,
        reliability.flaky_jobs,
        reliability.failure_streaks,
        reliability.duration_outliers,
        reliability.duration_shifts,
        quality.missing_run_numbers,
        estimates.approx_duration_quantiles,
        estimates.heavy_job_names,
        estimates.sample_runs,
        predictions.predict_job_duration,
        predictions.predict_job_failure,
        predictions.predict_slim_duration,
        forecast.forecast_daily_cost,
        profiles.cluster_job_profiles,
        runner_speed.runner_speed_factors,
    )
}

# Live tables that consume a stream of raw job rows.
LIVE_TABLES = {
    "jobs": LiveJobs,
    "monthly_trend": LiveMonthlyTrend,
    "slim_candidates": LiveSlimCandidates,
    "budget_alerts": LiveBudgetAlerts,
    "failure_alerts": LiveFailureAlerts,
    "branch_sessions": LiveBranchSessions,
    "unfinished_jobs": LiveUnfinishedJobs,
}
