"""Job functions under test, by name."""

from propline.plans import workorders as W

JOBS = {
    "pm_extract": W.pm_extract,
    "time_worked_per_order": W.time_worked_per_order,
    "tr_labour_rollup": W.tr_labour_rollup,
    "billed_by_lease": W.billed_by_lease,
    "billable_totals": W.billable_totals,
    "estimate_totals": W.estimate_totals,
    "first_dispatch_and_delay": W.first_dispatch_and_delay,
    "latest_closure_notes": W.latest_closure_notes,
    "estimate_milestones": W.estimate_milestones,
    "pm_task_rollup": W.pm_task_rollup,
    "tr_inspection_rows": W.tr_inspection_rows,
    "tr_orders_in_window": W.tr_orders_in_window,
    "tr_extract_row_counts": W.tr_extract_row_counts,
}

from propline.plans import monitoring as M

JOBS.update({
    "latest_job_run": M.latest_job_run,
    "job_category": M.job_category,
    "job_category_counts": M.job_category_counts,
    "job_status": M.job_status,
    "jobs_in_category": M.jobs_in_category,
    "search_jobs": M.search_jobs,
    "job_history_report": M.job_history_report,
    "job_runs_with_steps": M.job_runs_with_steps,
    "classify_job_errors": M.classify_job_errors,
    "classify_job_commands": M.classify_job_commands,
    "alert_recipients": M.alert_recipients,
    "job_time_formats": M.job_time_formats,
    "job_duration_percentiles": M.job_duration_percentiles,
    "job_runs_daily_summary": M.job_runs_daily_summary,
    "long_running_jobs": M.long_running_jobs,
    "job_failure_streaks": M.job_failure_streaks,
})

from propline.plans import reports as RP

JOBS.update({
    "company_work_order_summary": RP.company_work_order_summary,
    "employee_labour_by_month": RP.employee_labour_by_month,
    "technician_top_k": RP.technician_top_k,
    "lease_expiry_schedule": RP.lease_expiry_schedule,
    "area_occupancy": RP.area_occupancy,
    "pm_compliance_by_month": RP.pm_compliance_by_month,
    "tr_response_times": RP.tr_response_times,
    "vendor_labour_by_company": RP.vendor_labour_by_company,
    "work_order_event_gaps": RP.work_order_event_gaps,
    "estimate_to_bill_variance": RP.estimate_to_bill_variance,
    "wo_cycle_time_percentiles": RP.wo_cycle_time_percentiles,
    "sentinel_date_audit": RP.sentinel_date_audit,
    "work_order_date_rendering": RP.work_order_date_rendering,
    "work_order_text_rendering": RP.work_order_text_rendering,
})

from propline.plans import contacts as C
from propline.plans import quality as Q

JOBS.update({
    "contact_locations": C.contact_locations,
    "current_lease_by_area": C.current_lease_by_area,
    "duplicate_key_report": Q.duplicate_key_report,
    "orphan_reference_report": Q.orphan_reference_report,
    "wo_history_dedup": Q.wo_history_dedup,
    "column_profile_approx": Q.column_profile_approx,
    "frequent_work_orders_approx": Q.frequent_work_orders_approx,
    "tenant_hierarchy_roots": Q.tenant_hierarchy_roots,
})

from propline.plans import imports as IM

JOBS.update({
    "feed_line_fields": IM.feed_line_fields,
    "feed_file_inventory": IM.feed_file_inventory,
    "feed_field_length_check": IM.feed_field_length_check,
    "import_units": IM.import_units,
    "import_contacts": IM.import_contacts,
    "import_leases": IM.import_leases,
    "incremental_feed_ingest": IM.incremental_feed_ingest,
})

from propline.plans import scripts as S

JOBS.update({
    "run_order_counts_script": S.run_order_counts_script,
})

JOBS.update({"declared_column_check": Q.declared_column_check})

from propline.plans import extracts as X

JOBS.update({"tr_extract": X.tr_extract})

JOBS.update({"pm_extract_file": X.pm_extract_file})

JOBS.update({"tr_extract_file": X.tr_extract_file, "contact_extract_file": X.contact_extract_file})

JOBS.update({"open_work_order_aging": RP.open_work_order_aging,
             "work_order_backlog_by_month": RP.work_order_backlog_by_month})

from propline.streaming import monitors as SMON

JOBS.update({"stream_work_order_board": SMON.stream_work_order_board})

JOBS.update({"concurrent_job_runs": M.concurrent_job_runs, "double_let_areas": C.double_let_areas,
             "duplicate_contact_groups": C.duplicate_contact_groups,
             "event_transition_times": RP.event_transition_times, "pm_workload_forecast": RP.pm_workload_forecast})
