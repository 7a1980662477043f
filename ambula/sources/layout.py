"""Read tables in either the flat or the nested layout.

Dumps and database servers have fifteen flat tables. The stored layout has eleven, with the four side tables
denormalized into ``doctor``, ``medication_variant`` and ``lab_test``. These helpers let jobs read either layout.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from ambula.operators.joins import anti_join, lookup_join
from ambula.schema import TABLES


def specialties_per_doctor(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct (``doctor_id``, ``specialty_name``) pairs, with a null name for doctors with no specialty."""
    if "doctor_specialty" not in tables:
        explode_expr = "explode_outer(array_distinct(array_compact(specialties))) AS specialty_name"
        return tables["doctor"].selectExpr("doctor_id", explode_expr)
    pairs = (
        tables["doctor_specialty"]
        .join(tables["specialty"], "specialty_id")
        .select("doctor_id", "specialty_name")
    )
    return (
        tables["doctor"]
        .select("doctor_id")
        .join(pairs.dropna().distinct(), "doctor_id", "left")
    )


def awaiting_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return lab tests that have no results, regardless of status."""
    if "lab_test_result" in tables:
        return anti_join(tables["lab_test"], tables["lab_test_result"], "test_id")
    return tables["lab_test"].filter("results IS NULL OR size(results) = 0")


def variants_with_forms(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return medication variants with their ``form_name``."""
    variants = tables["medication_variant"]
    if "form_name" in variants.columns:
        return variants
    return lookup_join(variants, tables["medication_form"], "form_id")


def extract_medication_forms(variants: DataFrame) -> DataFrame:
    """Rebuild ``medication_form`` from denormalized variants. A form's name is null if no variant provides one."""
    forms = variants.select("form_id", "form_name").distinct()
    named_forms = forms.filter("form_name IS NOT NULL")
    return named_forms.unionByName(anti_join(forms, named_forms, "form_id"))


def extract_side_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Extract the side tables that exist only as embedded columns in ``tables``.

    Embedded specialties have no ID, so a hash of the name serves as a surrogate key that is stable across runs.
    """
    side_tables = {}
    if "doctor" in tables and "specialty" not in tables:
        specialty_id = shiftrightunsigned(xxhash64("specialty_name"), 1)
        doctor_specialties = (
            specialties_per_doctor(tables)
            .dropna()
            .withColumn("specialty_id", specialty_id)
        )
        side_tables["specialty"] = doctor_specialties.select(
            "specialty_id", "specialty_name"
        ).distinct()
        side_tables["doctor_specialty"] = doctor_specialties
    if "medication_variant" in tables and "medication_form" not in tables:
        side_tables["medication_form"] = extract_medication_forms(
            tables["medication_variant"]
        )
    if "lab_test" in tables and "lab_test_result" not in tables:
        side_tables["lab_test_result"] = tables["lab_test"].selectExpr(
            "test_id", "inline(array_compact(results))"
        )
    return {name: df.select(*TABLES[name].columns) for name, df in side_tables.items()}


def flatten_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all fifteen flat tables in dependency order, parent tables first."""
    all_tables = ChainMap(extract_side_tables(tables), tables)
    return {
        name: all_tables[name].select(*table.columns) for name, table in TABLES.items()
    }
