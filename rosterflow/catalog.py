"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterflow.plans.audience import estimates, growth, population
from rosterflow.plans.dashboard import collections, snapshots, totals
from rosterflow.plans.ingest import load, producer, quarantine
from rosterflow.plans.models import field_classes, nationality, regions, volume
from rosterflow.plans.monitoring import flow, logs, progress, topic
from rosterflow.plans.privacy import (
    derived,
    identities,
    lake,
    leftovers,
    names,
    register,
    requests,
    retention,
    safeguards,
)
from rosterflow.plans.quality import addresses, ages, fields, mix
from rosterflow.plans.store import accounts, checks, history, repairs, serving, upsert
from rosterflow.streaming import (
    aggregates,
    audit,
    changes,
    erasure,
    health,
    main,
    resume,
    sessions,
    store,
    windows,
)

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "ingest": (
        producer.publish_profiles,
        load.envelope_decode,
        load.profile_parse,
        load.profile_ingest,
        load.sink_reconcile,
        quarantine.profile_quarantine,
        quarantine.quarantine_repair,
    ),
    "streaming": (
        main.profile_stream_main,
        main.main_stream_erasure,
        main.fetch_to_dashboard,
        store.profile_store_stream,
        store.stream_new_users,
        store.stream_current_user_totals,
        aggregates.aggregate_store_stream,
        aggregates.aggregate_replay_recovery,
        audit.topic_audit,
        resume.stream_resume,
        health.live_stream_health,
        windows.stream_hourly_nationalities,
        windows.stream_reject_alerts,
        sessions.stream_idle_sessions,
        changes.stream_profile_changes,
        erasure.stream_erasure_filter,
    ),
    "store": (
        upsert.latest_profiles,
        upsert.profile_store_merge,
        history.profile_history,
        checks.store_verification,
        checks.store_contract_check,
        accounts.email_collisions,
        accounts.superseded_emails,
        accounts.near_duplicate_profiles,
        repairs.store_key_cleanup,
        repairs.store_age_refresh,
        repairs.lost_write_repair,
        serving.serving_table_sync,
    ),
    "dashboard": (
        totals.average_age,
        totals.user_count_by_nationality,
        totals.common_email_domains,
        totals.top_email_domains,
        collections.dashboard_refresh,
        collections.collection_compaction,
        collections.collection_consistency,
        collections.batch_aggregates_backfill,
        snapshots.daily_dashboard_snapshots,
    ),
    "quality": (
        ages.age_validation,
        ages.age_mismatch_report,
        addresses.full_address,
        addresses.postcode_recovery,
        fields.field_completeness,
        fields.schema_drift,
        mix.nationality_mix_drift,
        mix.missing_field_spikes,
    ),
    "monitoring": (
        flow.daily_flow,
        progress.batch_metrics,
        progress.batch_timings,
        progress.consumer_lag,
        progress.approx_commit_delay,
        progress.lost_batch_writes,
        topic.partition_balance,
        topic.offset_gaps,
        topic.late_messages,
        topic.resent_messages,
        topic.fetch_delivery_check,
        logs.log_parse,
        logs.log_error_summary,
    ),
    "audience": (
        population.current_user_cube,
        population.age_pyramid,
        population.location_rollup,
        population.top_domains_per_nationality,
        growth.daily_user_growth,
        estimates.approx_distinct_users,
        estimates.approx_rolling_users,
        estimates.approx_age_quantiles,
        estimates.approx_frequent_domains,
    ),
    "privacy": (
        register.processing_register_report,
        register.message_minimization,
        lake.personal_data_scan,
        lake.lake_redaction,
        lake.log_redaction,
        names.free_text_name_discovery,
        retention.retention_classify,
        retention.retention_purge,
        retention.archive_purge,
        requests.subject_access_export,
        requests.subject_erasure,
        requests.erasure_deadlines,
        requests.erasure_leftovers,
        leftovers.leftover_erasure,
        derived.derived_table_purge,
        identities.identity_groups,
        identities.erasure_reach,
        safeguards.pseudonymize_profiles,
        safeguards.reidentification_risk,
        safeguards.anonymous_release,
        safeguards.credential_exposure,
    ),
    "models": (
        nationality.nationality_imputation,
        field_classes.personal_data_classifier,
        regions.user_regions,
        volume.message_volume_forecast,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def parameters(job: Job) -> dict[str, object]:
    """Return the job-specific parameters and their defaults."""
    params = inspect.signature(job).parameters
    return {
        name: param.default
        for name, param in params.items()
        if name not in ("spark", "data_dir", "out_dir")
    }


def accepts_out_dir(job: Job) -> bool:
    """Return whether the job accepts an `out_dir` for its output tables."""
    return "out_dir" in inspect.signature(job).parameters
