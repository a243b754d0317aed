"""Every ready-to-run job by name, for the command line."""

from __future__ import annotations

from jobledger.plans import (audit, events, history, incremental, launch, maintenance, outcomes, packages, scheduling, streams, updates,
                             views, watchdog)

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (views, ("ledger_scan", "current_state", "job_view", "job_history", "open_job_history",
                 "jobs_with_payload", "find_jobs_by_state", "org_open_jobs", "reported_jobs", "job_lookup", "classify_states",
                 "completion_ever", "completion_current", "org_load", "state_counts", "last_submitted_by_org",
                 "last_submitted_by_user", "org_state_summary", "completion_drift")),
        (scheduling, ("eligible_jobs", "fair_share", "next_job", "quota_utilization", "scheduler_replay")),
        (packages, ("parse_payloads", "package_id_drift", "package_states", "page_jobs", "package_job_pages")),
        (events, ("decode_task_events", "resolve_events", "event_rejects", "resolve_payloads", "package_updates",
                  "cancel_missing_packages", "package_latest_push", "package_state_changes", "redelivery_audit",
                  "apply_events")),
        (launch, ("launch_outcomes", "launch_recording", "build_launch_manifests", "build_upload_manifests",
                  "launch_specs", "dispatch_round", "manifest_export")),
        (updates, ("job_intake", "upload_completion", "upload_cancellations", "quota_upsert")),
        (watchdog, ("stale_jobs", "aged_tasks", "task_payloads", "reconcile_jobs", "orphan_tasks", "correction_events",
                    "stuck_uploads", "resend_uploads", "watchdog_sweep")),
        (history, ("org_concurrency", "fairness_audit")),
        (outcomes, ("failure_profile", "failure_timeline", "time_to_ready", "daily_backlog", "staging_cleanup")),
        (incremental, ("incremental_ledger",)),
        (maintenance, ("ledger_refresh", "ledger_backfill", "ledger_recovery", "launch_stamps", "manifest_audit")),
        (audit, ("log_alarms", "alarm_impact", "arrival_lag_quantiles", "state_log_dedup", "out_of_order_arrivals", "job_latency")),
        (streams, ("stream_current_state", "stream_task_events", "stream_log_alarms", "stream_overdue",
                   "status_monitor", "monitor_replay_equivalence")),
    )
    for name in names
}
