"""Registry of all jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duetide.models import forecasts, segments
from duetide.plans.billing import revenue, subscriptions
from duetide.plans.chat import audit, batches, export, model_calls, prompts, replies
from duetide.plans.identity import clusters, names
from duetide.plans.loading import change_feed, deliveries, versions, webhooks
from duetide.plans.portfolio import classify, extract, reconciliation
from duetide.plans.priority import (
    blind_spots,
    daily,
    follow_up,
    history,
    lists,
    response,
)
from duetide.plans.quality import completeness, drift, keys, repairs
from duetide.plans.reports import activity, backlog, rebalance, workload
from duetide.streaming import alerts, extensions, registry, reply_health, snapshots

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "To-do lists": (
        daily.daily_run,
        lists.priority_list,
        lists.priority_list_flagged,
        lists.priority_ranking_full,
        lists.extension_policy_impact,
        blind_spots.overdue_filings,
        blind_spots.missing_extensions,
        response.priority_response,
        history.priority_backfill,
        history.priority_turnover,
        history.filing_timeliness,
        follow_up.priority_follow_up,
    ),
    "Portfolio": (
        extract.portfolio_extract,
        extract.portfolio_prepared,
        extract.portfolio_clean_by_type,
        extract.extension_flags,
        extract.filing_deadlines,
        classify.portfolio_wide,
        classify.plan_software_labels,
        classify.company_scope_status,
        classify.company_activity,
        classify.activity_breakdowns,
        classify.invoice_amounts_today,
        reconciliation.last_reconciliation_day,
        reconciliation.reconciliation_as_of,
    ),
    "Chat model": (
        export.group_csv_export,
        prompts.group_prompts,
        model_calls.model_priority_requests,
        batches.batch_reply_store,
        batches.model_priority_list,
        replies.reply_documents,
        replies.reply_entries,
        replies.reply_run_responses,
        audit.reply_name_resolution,
        audit.reply_rule_audit,
        audit.reply_consensus,
    ),
    "Loading": (
        deliveries.snapshot_load,
        versions.snapshot_changes,
        versions.company_history,
        change_feed.subscription_upsert,
        webhooks.registry_event_replay,
        webhooks.core_client_as_of,
    ),
    "Data quality": (
        completeness.snapshot_gaps,
        completeness.snapshot_null_profile,
        completeness.hidden_backlog,
        keys.source_key_audit,
        keys.hot_join_keys,
        repairs.year_end_repairs,
        repairs.registry_conflicts,
        drift.registry_drift,
    ),
    "Reports": (
        workload.deadline_calendar,
        workload.accountant_workload,
        workload.document_aging,
        workload.approx_distinct_companies,
        rebalance.workload_rebalance,
        backlog.backlog_concentration,
        backlog.backlog_trend,
        backlog.backlog_spikes,
        backlog.approx_backlog_quantiles,
        activity.activity_rollup,
        activity.activity_transitions,
        activity.activity_outlook,
        activity.inactive_spells,
        activity.onboarding_cohorts,
    ),
    "Billing": (
        revenue.revenue_at_risk,
        revenue.recurring_revenue_bridge,
        subscriptions.ceased_but_billed,
        subscriptions.plan_subscription_mismatch,
        subscriptions.subscription_coverage,
        subscriptions.subscription_renewal_chains,
    ),
    "Identity": (
        names.reply_name_repair,
        names.similar_company_names,
        names.confusable_names,
        clusters.company_identity_clusters,
    ),
    "Models": (
        forecasts.filing_likelihood,
        forecasts.churn_risk,
        forecasts.backlog_forecast,
        forecasts.client_outlook,
        segments.company_segments,
    ),
    "Streams": (
        snapshots.stream_priority_list,
        snapshots.stream_last_reconciliation,
        snapshots.stream_current_portfolio,
        alerts.stream_backlog_alerts,
        extensions.stream_extension_state,
        reply_health.stream_reply_health,
        registry.stream_registry_sessions,
        registry.stream_cessation_cancellations,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
