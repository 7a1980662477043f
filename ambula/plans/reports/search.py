"""Patient and appointment search. Names are matched by substring, ignoring case and accents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from ambula.defaults import AS_OF, DOCTOR_SEARCH_TERM, PATIENT_SEARCH_TERMS
from ambula.functions.text import normalize_name, matches_term
from ambula.plans.reports.appointments import (
    sort_newest_first,
    with_patient_and_doctor_names,
)
from ambula.plans.reports.people import patient_directory
from ambula.sources.snapshot import Source, Tables, read_date_range, open_tables


def search_patients(
    spark: SparkSession, source: Source, terms: Sequence[str] = PATIENT_SEARCH_TERMS
) -> DataFrame:
    """Search patient names for all ``terms`` in one scan and return one row per match, sorted by term and name.

    ``%`` and ``_`` are wildcards. A blank term matches no rows.
    """
    unique_terms = dict.fromkeys(
        term.strip() for term in ([terms] if isinstance(terms, str) else terms)
    )
    matches = array(
        *(when(matches_term(col("name"), term), term) for term in unique_terms)
    ).cast("array<string>")
    return (
        patient_directory(spark, source)
        .withColumn("name", normalize_name("full_name"))
        .select(explode(matches).alias("term"), "*")
        .filter("term IS NOT NULL")
        # A global sort reads its input twice. Shuffle the few matches first so patients are scanned only once.
        .hint("rebalance")
        .orderBy("term", "name", "patient_id")
        .drop("name")
    )


def _format_search_results(appointments: DataFrame, tables: Tables) -> DataFrame:
    enriched = with_patient_and_doctor_names(appointments, tables)
    return sort_newest_first(
        enriched.select("appt_id", "patient_name", "doctor_name", "starts_at", "status")
    )


def search_appointments_by_doctor(
    spark: SparkSession, source: Source, term: str = DOCTOR_SEARCH_TERM
) -> DataFrame:
    """Return appointments for doctors whose name matches ``term``, newest first. A blank term matches no rows."""
    tables = open_tables(spark, source)
    doctors = tables["doctor"].filter(matches_term(normalize_name("full_name"), term))
    return _format_search_results(
        tables["appointment"], {"patient": tables["patient"], "doctor": doctors}
    )


def search_appointments_by_date(
    spark: SparkSession, source: Source, day: str | date | None = AS_OF.date()
) -> DataFrame:
    """Return appointments starting on ``day`` (a date or ISO string), newest first. A blank day matches no rows."""
    tables = open_tables(spark, source)
    if isinstance(day, str):
        day = date.fromisoformat(day.strip()) if day.strip() else None
    appointments = (
        read_date_range(tables, "appointment", day, day)
        if day
        else tables["appointment"].filter("false")
    )
    return _format_search_results(appointments, tables)
