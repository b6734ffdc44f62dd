"""Calls to a flaky HTTP service: which replies are errors, and what a retrying client ends with.

The service's answers are given per ``(request_id, attempt)``: how long it takes
(``wait_ms``, NULL if it never answers), the HTTP status and the body. A client
sends attempt 1, 2, ... and stops at the first success or after
``max_attempts`` (one try plus three retries by default). An attempt fails as

* ``timeout``      when the service does not answer within ``timeout_ms``;
* ``bad_body``     when the body is not a JSON object;
* ``error_status`` when the body's ``status_code`` is a JSON number above 400
  (the service reports errors in the body while answering HTTP 200).

Everything is column expressions plus one grouping by request, so requests are
resolved in parallel and a hot endpoint costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.sensor_json import is_json_object
from sensorium.storage import read_if_stored

DEFAULT_TIMEOUT_MS = 5000
MAX_ATTEMPTS = 4
ERROR_STATUS_ABOVE = 400


def body_reports_error(body: Column) -> Column:
    """True when the body is a JSON object whose ``status_code`` is a number above 400.

    A quoted number, a boolean or a nested value is not a number, so it never counts.
    """
    status = F.from_json(body, "status_code DOUBLE", {"allowNonNumericNumbers": "false"}).getField("status_code")
    flagged = is_json_object(body) & status.isNotNull() & ~F.isnan(status) & (status > F.lit(ERROR_STATUS_ABOVE))
    return F.coalesce(flagged, F.lit(False))


def attempt_outcome(timeout_ms: int = DEFAULT_TIMEOUT_MS) -> Column:
    """NULL for a successful attempt, else its failure kind."""
    body = F.col("body")
    return (
        F.when(F.col("wait_ms").isNull() | (F.col("wait_ms") > F.lit(timeout_ms)), F.lit("timeout"))
        .when(~F.coalesce(is_json_object(body), F.lit(False)), F.lit("bad_body"))
        .when(body_reports_error(body), F.lit("error_status"))
    )


def api_body_error_rule(replies: DataFrame) -> DataFrame:
    """Per reply with a body: does the body report an error status above 400?"""
    return (
        replies.where(F.col("body").isNotNull())
        .select("request_id", "attempt", body_reports_error(F.col("body")).alias("is_error"))
        .dropDuplicates(["request_id", "attempt"])
    )


def resolve_requests(
    replies: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """What a retrying client ends with, one row per request.

    ``attempts`` is how many attempts it sent, ``body`` the successful body,
    ``error`` the failure kind of the last attempt, ``last_status`` that attempt's
    HTTP status (NULL after a timeout). Each request has at most ``max_attempts``
    distinct answers, so the per-request list stays tiny.
    """
    tries = replies.where(F.col("attempt") <= F.lit(max_attempts)).select(
        "request_id",
        "url",
        "requested_at",
        F.struct(
            F.col("attempt").alias("attempt"),
            attempt_outcome(timeout_ms).alias("kind"),
            F.col("body").alias("body"),
            F.col("http_status").alias("status"),
        ).alias("t"),
    )
    per_request = tries.groupBy("request_id").agg(
        F.min("url").alias("url"),
        F.min("requested_at").alias("requested_at"),
        F.array_sort(F.collect_set("t")).alias("tries"),
    )
    first_ok = F.try_element_at(F.filter("tries", lambda t: t["kind"].isNull()), F.lit(1))
    sent = F.coalesce(first_ok["attempt"], F.lit(max_attempts))
    last = F.try_element_at(F.filter("tries", lambda t: t["attempt"] == F.col("attempts")), F.lit(1))
    return (
        per_request.withColumn("attempts", sent.cast("int"))
        .withColumn("last", last)
        .select(
            "request_id",
            "url",
            "requested_at",
            first_ok.isNotNull().alias("ok"),
            "attempts",
            F.when(first_ok.isNotNull(), F.col("last.body")).alias("body"),
            F.col("last.kind").alias("error"),
            F.when(F.col("last.kind") == "timeout", F.lit(None)).otherwise(F.col("last.status")).cast("int").alias(
                "last_status"
            ),
        )
    )


def api_fetch_flow(
    spark: SparkSession, replies: DataFrame, results_path: str, timeout_ms: int = DEFAULT_TIMEOUT_MS
) -> DataFrame:
    """Resolve every request with retries and a timeout, keep the results, return them.

    The results under ``results_path`` outlive the run: a later run sends only the requests that
    have none yet.
    """
    finished = read_if_stored(spark, results_path)
    waiting = replies if finished is None else replies.join(finished.select("request_id"), "request_id", "left_anti")
    resolve_requests(waiting, timeout_ms).write.mode("append").parquet(results_path)
    return spark.read.parquet(results_path).drop("requested_at")


def api_error_rates(replies: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Daily success and failure counts per endpoint, and the attempts they took."""
    r = resolve_requests(replies, timeout_ms)
    return r.groupBy("url", F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("ok"), 1)).alias("succeeded"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.sum("attempts").cast("long").alias("attempts_sent"),
    )
