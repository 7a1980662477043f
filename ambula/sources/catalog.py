"""Access to tables in a Spark catalog database, regardless of their format and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from ambula.schema import INBOX, TABLES

# A source with this prefix refers to a catalog database instead of a directory.
CATALOG_PREFIX = "catalog:"

_BUCKET_KEY = TABLES["appointment"].id_column


def load_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Load the declared tables and the inbox from ``database``, skipping any that do not exist."""
    table_names = (
        name
        for name in (*TABLES, INBOX)
        if spark.catalog.tableExists(f"{database}.{name}")
    )
    return {name: spark.table(f"{database}.{name}") for name in table_names}


def create_table(df: DataFrame, name: str, path: str, num_buckets: int) -> None:
    """Save ``df`` as a new catalog table, bucketed by appointment id if it has that column."""
    if _BUCKET_KEY in df.columns:
        # Rebalance by bucket first; otherwise every task would write a file to every bucket.
        rebalanced = df.withColumn(
            "_bucket", pmod(F.hash(_BUCKET_KEY), lit(num_buckets))
        ).hint("rebalance", "_bucket")
        writer = (
            rebalanced.drop("_bucket")
            .write.bucketBy(num_buckets, _BUCKET_KEY)
            .sortBy(_BUCKET_KEY)
        )
    else:
        writer = df.write
    writer.saveAsTable(name, format="parquet", path=path)
