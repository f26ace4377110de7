"""Job registry. Each job takes a session and a landing directory and returns a DataFrame."""

from fleetloom.history.activity import activity_history_merge
from fleetloom.history.alerts import alert_context_wide, alert_state_upsert
from fleetloom.history.archives import compact_stored_tables
from fleetloom.history.devices import device_change_history, device_pull_upsert
from fleetloom.history.purge import purge_offboarded_devices
from fleetloom.history.sites import guarded_site_replace
from fleetloom.history.snapshots import (
    backfill_device_snapshots,
    snapshot_export_formats,
    unarchived_device_records,
)
from fleetloom.learning.alerts import learn_alert_ticket_risk
from fleetloom.learning.devices import (
    learn_device_health_segments,
    learn_device_offline_risk,
)
from fleetloom.learning.patches import learn_install_minutes, learn_patch_failure_risk
from fleetloom.learning.templates import learn_diagnostics_templates
from fleetloom.marts.current_fleet import publish_current_fleet
from fleetloom.marts.devices import mart_devices
from fleetloom.marts.overview import device_overview
from fleetloom.marts.patch_events import mart_patch_events
from fleetloom.marts.sql_file import mart_from_sql_file
from fleetloom.marts.timeline import device_timeline
from fleetloom.plans.published import publish_warehouse_catalog
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.plans.restore import restore_staging_tables
from fleetloom.quality.devices import device_record_validation
from fleetloom.quality.pages import feed_freshness, landing_page_audit, page_chain_walk
from fleetloom.quality.patch_mart import reconcile_patch_mart
from fleetloom.quality.reconciliation import (
    asset_device_reconciliation,
    site_count_reconciliation,
)
from fleetloom.quality.schemas import asset_column_types, details_schema_drift
from fleetloom.reports.accounts import account_license_usage
from fleetloom.reports.activity import (
    activity_log_search,
    activity_volume_spikes,
    job_run_outcomes,
    technician_time_by_site,
)
from fleetloom.reports.alert_contents import (
    alert_class_measures,
    alert_context_fields,
    alert_monitor_source,
    alert_response_actions,
    alert_status_tokens,
    normalize_alerts,
)
from fleetloom.reports.alert_trends import (
    alert_backlog_daily,
    alert_resolution_times,
    alert_storms,
    disk_full_forecast,
)
from fleetloom.reports.assets import warranty_outlook
from fleetloom.reports.availability import site_availability
from fleetloom.reports.devices import (
    decommission_candidates,
    device_custom_field_usage,
    device_health_flags,
    device_os_parse,
    fleet_churn,
    fleet_health_trend,
    reboot_pending_streaks,
    site_health_scorecard,
)
from fleetloom.reports.estimates import (
    approx_active_devices,
    approx_install_time_quantiles,
    approx_noisy_devices,
)
from fleetloom.reports.identity import device_identity_groups
from fleetloom.reports.lifecycle import (
    advisory_affected_devices,
    client_upgrade_notices,
    eol_exposure_by_site,
    lifecycle_advisory,
    lifecycle_build_picks,
    lifecycle_match_gaps,
    lifecycle_release_parse,
    lifecycle_support_lists,
)
from fleetloom.reports.patches import (
    alerts_around_patches,
    maintenance_window_adherence,
    patch_events_point_in_time,
    patch_outcomes_by_kb,
    patch_retry_outcomes,
    patch_rollout_curve,
    patch_text_parse,
    patch_top_errors,
)
from fleetloom.reports.variables import effective_site_variables
from fleetloom.staging.accounts import stage_account
from fleetloom.staging.activity import stage_job_activity, stage_patch_activity
from fleetloom.staging.alerts import (
    alert_context_registry,
    resolved_alert_page_cut,
    stage_alerts,
)
from fleetloom.staging.assets import stage_hardware_assets
from fleetloom.staging.devices import stage_devices
from fleetloom.staging.lifecycle import stage_os_lifecycle, stage_product_names
from fleetloom.staging.sites import stage_sites
from fleetloom.staging.variables import stage_variables
from fleetloom.streaming.activity import stream_activity_dedup, stream_late_activity
from fleetloom.streaming.alerts import stream_open_alerts
from fleetloom.streaming.devices import stream_device_latest, stream_device_pages
from fleetloom.streaming.patches import (
    stream_patch_enrichment,
    stream_patch_failure_notices,
    stream_patch_failure_streaks,
    stream_patch_failures_hourly,
    stream_patch_parse,
)

_JOBS = (
    stage_account,
    stage_patch_activity,
    stage_job_activity,
    resolved_alert_page_cut,
    stage_alerts,
    alert_context_registry,
    stage_hardware_assets,
    stage_devices,
    stage_os_lifecycle,
    stage_product_names,
    stage_sites,
    stage_variables,
    mart_devices,
    device_overview,
    mart_patch_events,
    mart_from_sql_file,
    device_timeline,
    publish_current_fleet,
    refresh_warehouse,
    publish_warehouse_catalog,
    restore_staging_tables,
    activity_history_merge,
    alert_state_upsert,
    alert_context_wide,
    device_pull_upsert,
    device_change_history,
    guarded_site_replace,
    unarchived_device_records,
    backfill_device_snapshots,
    snapshot_export_formats,
    compact_stored_tables,
    purge_offboarded_devices,
    device_record_validation,
    landing_page_audit,
    feed_freshness,
    page_chain_walk,
    site_count_reconciliation,
    asset_device_reconciliation,
    reconcile_patch_mart,
    details_schema_drift,
    asset_column_types,
    account_license_usage,
    activity_log_search,
    job_run_outcomes,
    technician_time_by_site,
    activity_volume_spikes,
    alert_monitor_source,
    normalize_alerts,
    alert_context_fields,
    alert_class_measures,
    alert_status_tokens,
    alert_response_actions,
    alert_resolution_times,
    alert_backlog_daily,
    alert_storms,
    disk_full_forecast,
    warranty_outlook,
    site_availability,
    device_os_parse,
    device_health_flags,
    site_health_scorecard,
    fleet_health_trend,
    device_custom_field_usage,
    fleet_churn,
    reboot_pending_streaks,
    decommission_candidates,
    approx_active_devices,
    approx_install_time_quantiles,
    approx_noisy_devices,
    device_identity_groups,
    lifecycle_release_parse,
    lifecycle_support_lists,
    lifecycle_build_picks,
    lifecycle_advisory,
    advisory_affected_devices,
    client_upgrade_notices,
    eol_exposure_by_site,
    lifecycle_match_gaps,
    patch_text_parse,
    patch_outcomes_by_kb,
    patch_top_errors,
    patch_retry_outcomes,
    patch_rollout_curve,
    patch_events_point_in_time,
    alerts_around_patches,
    maintenance_window_adherence,
    effective_site_variables,
    stream_activity_dedup,
    stream_late_activity,
    stream_open_alerts,
    stream_device_pages,
    stream_device_latest,
    stream_patch_parse,
    stream_patch_failure_notices,
    stream_patch_failures_hourly,
    stream_patch_enrichment,
    stream_patch_failure_streaks,
    learn_alert_ticket_risk,
    learn_device_offline_risk,
    learn_device_health_segments,
    learn_patch_failure_risk,
    learn_install_minutes,
    learn_diagnostics_templates,
)

JOBS = {job.__name__: job for job in _JOBS}
