"""Test that sketches stay within their error bounds and forecasts beat simple baselines on held-out appointments."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from ambula.plans.models.forecasts import (
    cancellation_risk,
    score_cancellations,
    visit_duration_estimate,
)
from ambula.plans.reports.medications import approx_distinct_patients
from ambula.plans.reports.revenue import approx_bill_percentiles
from ambula.sources.snapshot import open_snapshot
from tests.support.tables import NOW, at, query_duckdb, collect_tuples

pytestmark = pytest.mark.background

CUTOFF = datetime(2025, 1, 1)


@pytest.mark.parametrize("tables", ["sample", "cramped"])
def test_approx_distinct_patient_counts_are_within_tolerance(spark, folders, tables):
    source = folders[tables]
    _, exact = query_duckdb(
        source,
        """SELECT med_id, period, count(*), count(DISTINCT patient_id)
           FROM (SELECT *, unnest([strftime(starts_at, '%Y'), 'all']) AS period
                 FROM prescription JOIN medication_variant USING (variant_id) JOIN appointment USING (appt_id))
           GROUP BY ALL ORDER BY ALL""",
    )

    estimates = sorted(collect_tuples(approx_distinct_patients(spark, source)))

    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(1, 0.05 * expected[3])
        for actual, expected in zip(estimates, exact)
    )


@pytest.mark.parametrize("tables", ["sample", "cramped"])
def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, folders, tables
):
    source = folders[tables]
    sql = "SELECT strftime(billing_date, '%Y-%m'), lower(payment_method), list(amount ORDER BY amount) FROM billing"
    groups = {
        (month, method): amounts
        for month, method, amounts in query_duckdb(source, f"{sql} GROUP BY ALL")[1]
    }

    rows = collect_tuples(approx_bill_percentiles(spark, source))

    assert len(rows) == len(groups)
    for month, method, count, *percentiles in rows:
        amounts, tolerance = groups[month, method], 1 + count / 100
        assert count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in amounts
            assert (
                bisect_left(amounts, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(amounts, value) + tolerance
            )


def read_appointments(folder):
    return pd.read_parquet(f"{folder}/appointment.parquet").set_index("appt_id")


def group_mean_baseline(training, held_out, feature):
    return (
        held_out[feature]
        .map(training.groupby(feature).label.mean())
        .fillna(training.label.mean())
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cancellation_risk_beats_per_reason_baseline(spark, sample, output):
    appointments = read_appointments(sample)

    risk = pd.Series(dict(collect_tuples(cancellation_risk(spark, sample, output))))

    status = appointments.status.str.lower()
    labelled = appointments.assign(label=status == "cancelled")[
        status.isin(["cancelled", "completed"])
    ]
    training = labelled[labelled.starts_at < CUTOFF]
    held_out = labelled[(labelled.starts_at >= CUTOFF) & (labelled.starts_at < NOW)]
    baseline = group_mean_baseline(training, held_out, "reason")
    assert sorted(risk.index) == sorted(
        appointments.index[appointments.starts_at >= CUTOFF]
    )
    assert risk.between(0, 1).all()
    assert area_under_roc(risk[held_out.index], held_out.label) > area_under_roc(
        baseline, held_out.label
    )
    assert risk[held_out.index].mean() == pytest.approx(baseline.mean(), abs=0.02)
    assert (
        dict(collect_tuples(score_cancellations(spark, sample, model=output)))
        == risk.to_dict()
    )


def test_duration_estimates_beat_per_doctor_and_per_reason_baselines(spark, sample):
    appointments = read_appointments(sample)

    predicted_minutes = pd.Series(
        dict(collect_tuples(visit_duration_estimate(spark, sample)))
    )

    labelled = appointments.assign(
        label=(appointments.ends_at - appointments.starts_at).dt.total_seconds() // 60
    )
    usable = labelled[labelled.label.between(1, 480)]
    training = usable[usable.starts_at < CUTOFF]
    held_out = usable[usable.starts_at >= CUTOFF]
    assert sorted(predicted_minutes.index) == sorted(
        appointments.index[appointments.starts_at >= CUTOFF]
    )
    assert predicted_minutes.between(1, 480).all()
    mae = (predicted_minutes[held_out.index] - held_out.label).abs().mean()
    for feature in ("doctor_id", "reason"):
        assert (
            mae
            < (group_mean_baseline(training, held_out, feature) - held_out.label)
            .abs()
            .mean()
        )


@pytest.mark.parametrize("job", [cancellation_risk, visit_duration_estimate])
def test_forecasts_have_no_label_leakage_after_cutoff(spark, cramped, job):
    tables = dict(open_snapshot(spark, cramped))
    is_before_cutoff = expr("starts_at < TIMESTAMP_NTZ '2025-06-17'")
    masked_df = tables["appointment"].withColumns(
        {name: when(is_before_cutoff, col(name)) for name in ("status", "ends_at")}
    )

    predictions, masked_predictions = (
        dict(
            collect_tuples(
                job(spark, tables | {"appointment": df}, cutoff=at("00:00", day=17))
            )
        )
        for df in (tables["appointment"], masked_df)
    )

    assert predictions and predictions == pytest.approx(masked_predictions)


@pytest.mark.parametrize(
    ("job", "expected"), [(cancellation_risk, 0), (visit_duration_estimate, 20)]
)
def test_forecasts_use_defaults_without_training_data(spark, folder, job, expected):
    source = folder(
        appointment=[{"appt_id": 1, "patient_id": 1, "doctor_id": 1, "starts_at": NOW}]
    )
    assert collect_tuples(job(spark, source)) == [(1, expected)]
