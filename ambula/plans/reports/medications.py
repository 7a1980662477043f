"""Medication catalog and prescription reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
)

from ambula.functions.text import normalize_name
from ambula.operators.joins import lookup_join
from ambula.sources.layout import variants_with_forms
from ambula.sources.snapshot import Source, Tables, open_tables


def default_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return each medication with the default variant used for orders and that variant's prescription count.

    The default is the variant with the lowest id, or null if the medication has no variants.
    """
    tables = open_tables(spark, source)
    defaults = (
        tables["medication_variant"]
        .groupBy("med_id")
        .agg(
            F.min("variant_id").alias("variant_id"),
            min_by("strength", "variant_id").alias("strength"),
        )
        .join(
            tables["prescription"].groupBy("variant_id").count(), "variant_id", "left"
        )
    )
    return (
        tables["medication"]
        .join(defaults, "med_id", "left")
        .selectExpr(
            "med_id",
            "med_name",
            "variant_id",
            "strength",
            "coalesce(count, 0) AS prescriptions_count",
        )
    )


def medication_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return all medications and their variants, sorted by name, with the default variant flagged.

    A medication with no variants appears once.
    """
    tables = open_tables(spark, source)
    variants = variants_with_forms(tables)
    defaults = variants.groupBy("med_id").agg(F.min("variant_id").alias("default_id"))
    medications = tables["medication"].join(defaults, "med_id", "left")
    is_default = "coalesce(variant_id = default_id, false) AS is_default"
    return (
        lookup_join(variants, medications, "med_id", how="inner")
        .unionByName(medications.filter("default_id IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "med_id",
            "variant_id",
            "med_name",
            "form_name",
            "strength",
            "notes",
            is_default,
        )
        .withColumn("name", normalize_name("med_name"))
        .orderBy("name", "med_id", "variant_id")
        .drop("name")
    )


def _prescription_counts(tables: Tables) -> DataFrame:
    """Count prescriptions per medication, pre-aggregating by variant to reduce the largest table before any shuffle."""
    return (
        tables["prescription"]
        .groupBy("variant_id")
        .count()
        .join(tables["medication_variant"], "variant_id")
        .groupBy("med_id")
        .agg(F.sum("count").alias("prescriptions"))
    )


def medication_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unsorted rows of :func:`prescriptions_per_medication`."""
    tables = open_tables(spark, source)
    return (
        tables["medication"]
        .join(_prescription_counts(tables), "med_id", "left")
        .selectExpr(
            "med_id", "med_name", "coalesce(prescriptions, 0) AS prescriptions_count"
        )
    )


def prescriptions_per_medication(spark: SparkSession, source: Source) -> DataFrame:
    """Return each medication's prescription count across all variants, highest first, including zero counts."""
    return medication_use(spark, source).orderBy(desc("prescriptions_count"), "med_id")


def top_medications(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the most prescribed medications, grouped by normalized name and labeled with ``min(med_name)``."""
    tables = open_tables(spark, source)
    return (
        tables["medication"]
        .join(_prescription_counts(tables), "med_id")
        .groupBy(normalize_name("med_name").alias("name"))
        .agg(
            F.min("med_name").alias("med_name"),
            F.sum("prescriptions").alias("times_prescribed"),
        )
        .drop("name")
        .orderBy(desc("times_prescribed"), "med_name")
        .limit(limit)
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, precision: int = 13
) -> DataFrame:
    """Estimate the distinct patient count for each medication, by year and overall (period ``all``).

    Uses HyperLogLog sketches with ``2**precision`` registers; the default has about 1% relative error. The overall
    estimate merges the yearly sketches, so prescriptions are scanned once. Prescriptions are pre-aggregated by
    appointment and medication before the join to appointments, which caps the fan-out at one row per medication.
    """
    tables = open_tables(spark, source)
    appointments = tables["appointment"].selectExpr(
        "appt_id", "patient_id", "year(starts_at) AS year"
    )
    return (
        tables["prescription"]
        .join(tables["medication_variant"], "variant_id")
        .groupBy("appt_id", "med_id")
        .count()
        .join(appointments, "appt_id")
        .groupBy("med_id", "year")
        .agg(
            F.sum("count").alias("prescriptions"),
            hll_sketch_agg("patient_id", precision).alias("patients"),
        )
        .withColumn(
            "period", expr("explode(array(format_string('%04d', year), 'all'))")
        )
        .groupBy("med_id", "period")
        .agg(
            F.sum("prescriptions").alias("prescriptions_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patients_estimate"),
        )
    )
