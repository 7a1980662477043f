"""Detection of duplicate request submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ambula.plans.requests.draft import StagedState
from ambula.plans.requests.replay import decide_all
from ambula.plans.scheduling.policies import DEFAULT_POLICY, policy_named
from ambula.schema import INBOX
from ambula.scratch import materialize
from ambula.sources.inbox import (
    REQUEST_FIELDS,
    deduplicate_messages,
    request_values_json,
    extract_requests,
)
from ambula.sources.snapshot import Source, open_tables


def double_submissions(
    spark: SparkSession, source: Source, policy: str = DEFAULT_POLICY
) -> DataFrame:
    """Find requests that would be applied more than once because the same payload has several ``seq`` values.

    The inbox is processed as a dry run, so a duplicate bill or registration is detected before it is created.
    Rejected and no-op submissions are not counted. ``request`` holds the payload as JSON.
    """
    tables = open_tables(spark, source)
    requests = materialize(
        deduplicate_messages(extract_requests(tables[INBOX], *REQUEST_FIELDS))
    )
    applied = decide_all(
        StagedState(tables), requests, policy_named(policy)
    ).outcomes.filter("outcome = 'applied'")
    return (
        requests.join(applied, "seq", "left_semi")
        .groupBy("action", request_values_json(requests).alias("request"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("submissions"),
        )
        .filter("submissions > 1")
    )
