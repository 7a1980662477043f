"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ambula.plans.changes import audit, history, merge
from ambula.plans.exchange import csv_exchange, publishing
from ambula.plans.loading import bulk, inspection, preparation
from ambula.plans.models import forecasts
from ambula.plans.quality import constraints, identity, repair, scorecard
from ambula.plans.reports import (
    appointments,
    billing,
    dashboard,
    doctors,
    lab_tests,
    medications,
    people,
    revenue,
    rooms,
    search,
    views,
)
from ambula.plans.requests import (
    additions,
    bill_edits,
    bookings,
    deletions,
    replay,
    resubmissions,
)
from ambula.plans.scheduling import availability, conflicts, policies
from ambula.streaming import changes, intake, requests

JOBS: Mapping[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        revenue.billing_per_patient,
        revenue.billing_per_doctor,
        revenue.doctor_revenue_rank,
        revenue.top_patients,
        revenue.top_doctors,
        revenue.monthly_revenue,
        revenue.recent_monthly_revenue,
        revenue.approx_bill_percentiles,
        billing.billing_summary,
        billing.accounts_receivable,
        billing.receivables_aging,
        billing.billing_ledger,
        billing.bill_records,
        billing.invoice_run,
        appointments.appointment_list,
        appointments.upcoming_appointments,
        appointments.upcoming_calendar,
        appointments.unbilled_appointments,
        appointments.appointments_without_prescription,
        appointments.appointments_without_room,
        doctors.avg_duration_per_doctor,
        doctors.idle_doctors,
        doctors.specialty_monthly_report,
        dashboard.dashboard_kpis,
        dashboard.completion_rate,
        dashboard.table_row_counts,
        people.people_directory,
        people.patient_directory,
        people.name_index,
        people.uninsured_patients,
        people.patients_per_plan,
        people.patient_summary,
        search.search_patients,
        search.search_appointments_by_doctor,
        search.search_appointments_by_date,
        rooms.room_schedule,
        rooms.resolve_room_names,
        rooms.appointments_with_rooms,
        rooms.room_utilization,
        rooms.room_occupancy,
        rooms.available_rooms,
        medications.medication_catalog,
        medications.default_variants,
        medications.prescriptions_per_medication,
        medications.top_medications,
        medications.approx_distinct_patients,
        lab_tests.lab_tests_by_status,
        lab_tests.lab_tests_without_results,
        views.sql_view_reports,
        views.patients_billed_over,
        views.doctors_with_long_visits,
        views.medications_prescribed_over,
        views.high_volume_doctors,
        views.run_sql,
        conflicts.overlapping_appointments,
        conflicts.double_booked_appointments,
        conflicts.appointment_conflict_groups,
        conflicts.room_double_bookings,
        policies.screen_bookings,
        availability.free_slots,
        scorecard.integrity_check_run,
        constraints.foreign_key_violations,
        constraints.orphan_appointments,
        constraints.check_violations,
        constraints.column_violations,
        constraints.key_violations,
        identity.patient_identity_groups,
        identity.merge_duplicate_patients,
        repair.repair_snapshot,
        additions.add_patients,
        additions.add_rooms,
        additions.assign_rooms,
        additions.add_medications,
        additions.prescribe,
        additions.add_bills,
        additions.bill_appointments,
        bookings.schedule_appointments,
        bookings.schedule_appointments_strict,
        bookings.schedule_appointments_open_ended,
        bill_edits.update_bills,
        bill_edits.mark_bills_paid,
        bill_edits.replay_bill_requests,
        deletions.delete_patients,
        deletions.delete_appointments,
        deletions.delete_bills,
        deletions.delete_medications,
        deletions.delete_rooms,
        replay.replay_all_requests,
        replay.continue_audit_log,
        resubmissions.double_submissions,
        audit.audit_trail,
        audit.change_feed_gaps,
        history.bill_history,
        history.receivables_trend,
        merge.merge_appointment_changes,
        merge.merge_prescription_changes,
        merge.refresh_doctor_billing,
        bulk.bulk_load,
        inspection.load_column_violations,
        inspection.load_key_violations,
        inspection.duplicate_patients,
        preparation.load_prescription_defaults,
        preparation.load_normalize_bills,
        publishing.publish_tables,
        publishing.publish_to_catalog,
        publishing.compact_tables,
        publishing.extract_database,
        csv_exchange.csv_table_exchange,
        csv_exchange.export_tables,
        csv_exchange.import_tables,
        changes.stream_audit,
        changes.stream_bill_upserts,
        changes.stream_hourly_activity,
        requests.stream_bookings,
        requests.stream_requests,
        intake.stream_load_intake,
        forecasts.cancellation_risk,
        forecasts.score_cancellations,
        forecasts.visit_duration_estimate,
        forecasts.score_durations,
    )
}
