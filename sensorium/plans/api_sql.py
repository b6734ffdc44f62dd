"""SQL (DuckDB dialect) stating the expected answers of the service-call reports, used to test them."""

_OBJECT = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
_ERROR = f"""COALESCE(CASE WHEN {_OBJECT}
  THEN json_type(body, '$.status_code') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       AND TRY_CAST(body->>'$.status_code' AS DOUBLE) > 400 END, false)"""

API_BODY_ERROR_RULE = f"""SELECT DISTINCT request_id, attempt, {_ERROR} AS is_error
FROM api_replies WHERE body IS NOT NULL"""

_OUTCOMES = f"""o AS (
  SELECT DISTINCT request_id, attempt, url, requested_at, http_status, body,
    CASE WHEN wait_ms IS NULL OR wait_ms > 5000 THEN 'timeout'
         WHEN NOT COALESCE({_OBJECT}, false) THEN 'bad_body'
         WHEN {_ERROR} THEN 'error_status' END AS kind
  FROM api_replies WHERE attempt <= 4
),
f AS (SELECT request_id, min(attempt) FILTER (WHERE kind IS NULL) AS ok_at FROM o GROUP BY 1),
r AS (
  SELECT o.request_id, o.url, o.requested_at, f.ok_at IS NOT NULL AS ok, CAST(COALESCE(f.ok_at, 4) AS INTEGER) AS attempts,
    CASE WHEN f.ok_at IS NOT NULL THEN o.body END AS body, o.kind AS error,
    CASE WHEN o.kind = 'timeout' THEN NULL ELSE o.http_status END AS last_status
  FROM o JOIN f ON o.request_id = f.request_id AND o.attempt = COALESCE(f.ok_at, 4)
)"""

API_FETCH_FLOW = f"""WITH {_OUTCOMES}
SELECT request_id, url, ok, attempts, body, error, last_status FROM r"""

API_ERROR_RATES = f"""WITH {_OUTCOMES}
SELECT url, CAST(requested_at AS DATE) AS request_date, count(*) AS requests,
  count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
  CAST(sum(attempts) AS BIGINT) AS attempts_sent
FROM r GROUP BY ALL"""
