"""Entity resolution and deduplication for patient records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, trim, when

from ambula.defaults import AS_OF
from ambula.functions.audit import UPDATE, audit_details
from ambula.functions.text import normalize_name
from ambula.functions.times import timestamp_ntz_literal
from ambula.operators.components import connected_components
from ambula.operators.joins import lookup_join
from ambula.operators.skew import KeySkew, detect_key_skew, with_group_aggregates
from ambula.plans.changes.audit import AUDIT_LOG, number_audit_entries
from ambula.schema import TABLES
from ambula.scratch import materialize, workspace
from ambula.sources.snapshot import Snapshot, Source, open_snapshot, open_tables
from ambula.sources.store import Edit, Store, Writes

MERGED_PATIENTS = "merged_patients"

# Maximum number of records with the same name that a task links in memory (about 100 MB).
_RECORDS_IN_MEMORY = 500_000


def _link_duplicate_patients(records: DataFrame, names: KeySkew) -> DataFrame:
    """Return the connected components of records that share a name and an email or phone.

    Each record is linked only to the lowest id with the same name and contact, so the edge count stays linear rather
    than quadratic even when a million records share a placeholder value.
    """
    contacts_df = records.selectExpr(
        "patient_id AS node",
        "name",
        "stack(2, 'email', lower(email), 'phone', phone) AS (kind, contact)",
    ).filter("contact <> ''")
    edges_df = with_group_aggregates(
        contacts_df, names, within=("kind", "contact"), lower=F.min("node")
    ).filter("lower < node")
    return connected_components(edges_df, names)


def patient_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the patient ids that belong to the same person, using the lowest id as ``group_id``.

    Two records match when they have the same normalized name and share an email or a phone. Matching is transitive.
    Patients with no match are excluded.
    """
    patients_df = open_tables(spark, source)["patient"]
    records = patients_df.select(
        "patient_id", trim(normalize_name("full_name")).alias("name"), "email", "phone"
    )
    components_df = detect_key_skew(
        records, "name", never_calm=_RECORDS_IN_MEMORY
    ).apart(records, _link_duplicate_patients)
    return components_df.selectExpr(
        "node AS patient_id", "component AS group_id", "size AS group_size"
    )


def _merged_value(name: str) -> Column:
    """Aggregate a column to its first non-empty value by ``patient_id``, falling back to the survivor's value.

    ``full_name`` always comes from the survivor.
    """
    if name == "full_name":
        return min_by(name, "patient_id").alias(name)
    id_if_non_empty = when(col(name).cast("string") != "", col("patient_id"))
    return coalesce(min_by(name, id_if_non_empty), min_by(name, "patient_id")).alias(
        name
    )


def _build_merge_writes(tables: Snapshot, as_of: datetime) -> Writes:
    groups_df = materialize(
        patient_identity_groups(tables.spark, tables).drop("group_size")
    )
    members_df = tables["patient"].join(groups_df, "patient_id")
    survivors_df = members_df.groupBy("group_id").agg(
        *map(_merged_value, TABLES["patient"].columns[1:])
    )
    duplicates_df = groups_df.filter("patient_id != group_id").withColumnRenamed(
        "group_id", "survivor_id"
    )
    reassigned_df = materialize(
        lookup_join(tables["appointment"], duplicates_df, "patient_id", how="inner")
    )
    counts_df = reassigned_df.groupBy("patient_id").agg(
        count("*").alias("appointments_moved")
    )
    audit_df = reassigned_df.selectExpr(
        "appt_id", "struct(status) AS old", "struct(status) AS new"
    ).select(
        lit("appointment").alias("entity_name"),
        col("appt_id").alias("entity_id"),
        lit(UPDATE).alias("action"),
        timestamp_ntz_literal(as_of).alias("performed_at"),
        audit_details("appointment", UPDATE).alias("details"),
        lit(None).cast("bigint").alias("seq"),
    )
    return {
        "patient": Edit(
            survivors_df.withColumnRenamed("group_id", "patient_id"),
            [groups_df.select("patient_id")],
        ),
        "appointment": Edit(
            reassigned_df.withColumn("patient_id", col("survivor_id")),
            [duplicates_df.select("patient_id")],
        ),
        MERGED_PATIENTS: Edit(
            duplicates_df.join(counts_df, "patient_id", "left").fillna(
                0, ["appointments_moved"]
            )
        ),
        AUDIT_LOG: Edit(number_audit_entries(tables, audit_df, order=["entity_id"])),
    }


def merge_duplicate_patients(
    spark: SparkSession, source: str, output: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge each group from :func:`patient_identity_groups` into its lowest id and reassign appointments to that id.

    The survivor keeps its name and takes the group's first non-empty value for every other column. The same commit
    maps each removed id to its survivor in ``merged_patients`` and writes an audit entry at ``as_of`` for every
    reassigned appointment. An immediate rerun is a no-op. Returns all patients, with counts of the records merged into
    each and the appointments reassigned to it.
    """
    store = Store(spark, output, seed=open_snapshot(spark, source))
    if not store.last_commit_wrote(MERGED_PATIENTS):
        with workspace(spark):
            store.commit(_build_merge_writes(store.tables, as_of))
    tables = store.tables
    merge_counts_df = (
        tables[MERGED_PATIENTS]
        .groupBy(col("survivor_id").alias("patient_id"))
        .agg(
            count("*").alias("patients_removed"),
            F.sum("appointments_moved").alias("appointments_moved"),
        )
    )
    appointment_counts_df = (
        tables["appointment"]
        .groupBy("patient_id")
        .agg(count("*").alias("appointments_count"))
    )
    result_df = (
        tables["patient"]
        .join(merge_counts_df, "patient_id", "left")
        .join(appointment_counts_df, "patient_id", "left")
    )
    return result_df.fillna(
        0, ["patients_removed", "appointments_moved", "appointments_count"]
    )
