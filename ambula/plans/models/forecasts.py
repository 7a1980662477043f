"""Predict appointment cancellation risk and visit duration.

Both jobs train on appointments that start before ``cutoff``, save the model, and use the saved model to score all
later appointments. All features are known at booking time; none uses an appointment's status or end time.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ambula.defaults import TRAINING_CUTOFF
from ambula.functions.text import has_status
from ambula.functions.times import visit_minutes, timestamp_ntz_literal
from ambula.plans.models.factors import FactorModel
from ambula.scratch import workspace
from ambula.sources.snapshot import Source, Tables, read_date_range, open_tables

CANCELLATION_MODEL = "cancellation_model"
DURATION_MODEL = "duration_model"

# Fit coarse-grained factors first, so that per-doctor and per-patient effects only capture the residual.
_CANCELLATION_FACTORS = (
    ("complaint", "insured", "weekday", "hour"),
    ("reason", "doctor_id", "patient_id"),
)
_DURATION_FACTORS = (("complaint",), ("reason", "doctor_id"))

# Durations (in minutes) outside this range are data entry errors or blocked-out time, not visits.
SHORTEST_VISIT, LONGEST_VISIT = 1, 480
_TYPICAL_VISIT_MINUTES = 20


def _with_booking_features(appointments_df: DataFrame) -> DataFrame:
    """Add the ``complaint``, ``weekday`` and ``hour`` features.

    ``complaint`` is the first clause of the reason, which groups rare wordings into a common category.
    """
    return appointments_df.withColumns(
        {
            "complaint": expr("lower(trim(substring_index(reason, ',', 1)))"),
            "weekday": expr("dayofweek(starts_at)"),
            "hour": expr("hour(starts_at)"),
        }
    )


def _with_insurance(appointments_df: DataFrame, tables: Tables) -> DataFrame:
    insurance_df = tables["patient"].selectExpr(
        "patient_id", "plan_id IS NOT NULL AS insured"
    )
    return appointments_df.join(insurance_df, "patient_id", "left")


def _appointments_before(tables: Tables, cutoff: datetime) -> DataFrame:
    appointments_df = read_date_range(tables, "appointment", last=cutoff.date())
    return _with_booking_features(appointments_df).filter(
        col("starts_at") < timestamp_ntz_literal(cutoff)
    )


def _appointments_since(tables: Tables, cutoff: datetime) -> DataFrame:
    appointments_df = read_date_range(tables, "appointment", first=cutoff.date())
    return _with_booking_features(appointments_df).filter(
        col("starts_at") >= timestamp_ntz_literal(cutoff)
    )


def score_cancellations(
    spark: SparkSession,
    source: Source,
    model: Source,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the cancellation probability of appointments from ``cutoff`` on, using the model saved at ``model``."""
    fitted_model = FactorModel.load(open_tables(spark, model), CANCELLATION_MODEL)
    tables = open_tables(spark, source)
    scoring_df = _with_insurance(_appointments_since(tables, cutoff), tables)
    return fitted_model.predict(scoring_df).selectExpr(
        "appt_id", "round(least(prediction, 1), 6) AS risk"
    )


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a cancellation model on cancelled and completed appointments before ``cutoff`` and score all later ones."""
    tables = open_tables(spark, source)
    is_cancelled = has_status("status", "cancelled")
    train_df = (
        _with_insurance(_appointments_before(tables, cutoff), tables)
        .filter(is_cancelled | has_status("status", "completed"))
        .withColumn("label", is_cancelled.cast("double"))
    )
    with workspace(spark):
        model_snapshot = FactorModel.fit(
            train_df, _CANCELLATION_FACTORS, fallback=0
        ).save(spark, output, CANCELLATION_MODEL)
    return score_cancellations(spark, tables, model_snapshot, cutoff)


def score_durations(
    spark: SparkSession,
    source: Source,
    model: Source,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the duration in minutes of appointments from ``cutoff`` on, using the model saved at ``model``."""
    fitted_model = FactorModel.load(open_tables(spark, model), DURATION_MODEL)
    scoring_df = _appointments_since(open_tables(spark, source), cutoff)
    minutes_sql = f"greatest({SHORTEST_VISIT}, least(round(prediction, 3), {LONGEST_VISIT})) AS predicted_minutes"
    return fitted_model.predict(scoring_df).selectExpr("appt_id", minutes_sql)


def visit_duration_estimate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a duration model by reason and doctor on appointments before ``cutoff`` and score all later ones."""
    tables = open_tables(spark, source)
    train_df = (
        _appointments_before(tables, cutoff)
        .withColumn("label", visit_minutes().cast("double"))
        .filter(col("label").between(SHORTEST_VISIT, LONGEST_VISIT))
    )
    with workspace(spark):
        model = FactorModel.fit(
            train_df, _DURATION_FACTORS, fallback=_TYPICAL_VISIT_MINUTES
        )
        # A few long visits skew the mean upward, so calibrate to the median, which minimizes absolute error.
        # Rounding to three decimals limits the number of distinct ratios that the exact median has to count.
        median_ratio = (
            model.predict(train_df)
            .selectExpr("median(round(label / prediction, 3))")
            .first()[0]
        )
        model_snapshot = replace(model, base=model.base * (median_ratio or 1)).save(
            spark, output, DURATION_MODEL
        )
    return score_durations(spark, tables, model_snapshot, cutoff)
