"""Fetching URLs from executors, with a timeout and retries, errors kept as columns.

Each distinct URL is fetched once per call, in parallel across tasks and with several
requests at once in each task. A host is spared: at most ``TASKS_PER_HOST`` tasks ask it, each
with ``requests_per_host`` requests at a time, and pauses between tries grow. URLs without
a host, such as those of files, spread over all tasks. A request is retried on a timeout, a transport error, an HTTP status of 400 or more, or,
unless bodies are files to be kept as they are, a JSON body that reports an error
status above 400 (some services answer HTTP 200 with the error in the body).
``fetch_urls`` calls the service each time its result is computed; ``download_urls``
stores results, so that nothing finished is fetched again.

The ``transport`` callable does the actual GET and can be swapped, e.g. for a
scripted one in tests; the default uses ``urllib`` and also reads ``file://`` URLs.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict, deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import BoundedSemaphore

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.storage import read_if_stored

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

Transport = Callable[[str, float], tuple[int | None, bytes]]

TASKS_PER_HOST = 4
REQUESTS_AT_ONCE = 16
#: Bytes of fetched bodies that a task holds before it passes them on.
BODY_BYTES_AT_ONCE = 16 << 20


def urllib_transport(url: str, timeout: float) -> tuple[int | None, bytes]:
    """GET ``url``; returns (status, body), without a status for files. Timeouts raise ``TimeoutError``."""
    import socket
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None), resp.read()
    except urllib.error.HTTPError as err:
        return int(err.code), err.read() or b""
    except (socket.timeout, TimeoutError) as err:
        raise TimeoutError(str(err)) from err
    except urllib.error.URLError as err:
        if isinstance(err.reason, (socket.timeout, TimeoutError)):
            raise TimeoutError(str(err)) from err
        raise


def fetch_urls(
    df: DataFrame,
    url_col: str = "url",
    timeout_s: float = 5.0,
    max_attempts: int = 4,
    transport: Transport | None = None,
    check_body: bool = True,
    requests_per_host: int = 4,
    pause_s: float = 0.05,
) -> DataFrame:
    """One row per distinct URL: ``url, ok, attempts, http_status, body, error``.

    ``error`` is NULL on success, else the last attempt's failure: ``timeout``,
    ``transport``, ``http_status`` or ``error_status`` (error reported in the body;
    only looked for with ``check_body``). ``pause_s`` is the pause after a first failure; it
    doubles with each further one.
    """
    send = transport or urllib_transport

    def body_error(body: bytes) -> bool:
        import json

        try:
            doc = json.loads(body.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            return False
        code = doc.get("status_code") if isinstance(doc, dict) else None
        return isinstance(code, (int, float)) and not isinstance(code, bool) and code > 400

    def fetch_one(url: str) -> tuple:
        status, body, error = None, None, None
        attempt = 0
        for attempt in range(1, max_attempts + 1):
            if attempt > 1:
                time.sleep(pause_s * 2 ** (attempt - 2))
            try:
                status, body = send(url, timeout_s)
            except TimeoutError:
                status, body, error = None, None, "timeout"
                continue
            except Exception:  # the failure is recorded as a value, not raised
                status, body, error = None, None, "transport"
                continue
            if status is not None and status >= 400:
                error = "http_status"
            elif check_body and body_error(body):
                error = "error_status"
            else:
                return (url, True, attempt, status, body, None)
        return (url, False, attempt, status, body, error)

    def fetch_partition(batches):
        import pandas as pd

        def frame(rows):
            return pd.DataFrame(rows, columns=FETCH_SCHEMA.names).astype({"http_status": "Int32"})

        free = defaultdict(lambda: BoundedSemaphore(requests_per_host))
        free[""] = BoundedSemaphore(REQUESTS_AT_ONCE)

        def fetch(url, turn):
            with turn:
                return fetch_one(url)

        def answers(batch, pool):
            """Results in the order of the URLs; no more are under way or waiting than the pool has threads."""
            under_way = deque()
            for url, host in zip(batch["url"], batch["host"]):
                if len(under_way) == REQUESTS_AT_ONCE:
                    yield under_way.popleft().result()
                under_way.append(pool.submit(fetch, url, free[host]))
            while under_way:
                yield under_way.popleft().result()

        with ThreadPoolExecutor(REQUESTS_AT_ONCE) as pool:
            for batch in batches:
                rows, held = [], 0
                for row in answers(batch, pool):
                    rows.append(row)
                    held += len(row[4] or b"")
                    if held >= BODY_BYTES_AT_ONCE:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    urls = df.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    share = F.when(host == "", F.xxhash64("url")).otherwise(F.pmod(F.xxhash64("url"), F.lit(TASKS_PER_HOST)))
    # URLs are short but slow to fetch. With a fixed number of tasks Spark doesn't merge them by their size.
    tasks = df.sparkSession.sparkContext.defaultParallelism
    # Hosts' URLs alternate in a task, so that one host's limit does not hold up the others.
    spread = urls.withColumn("host", host).repartition(tasks, "host", share).sortWithinPartitions(F.xxhash64("url"))
    return spread.mapInPandas(fetch_partition, FETCH_SCHEMA)


def download_urls(
    df: DataFrame,
    results_path: str,
    url_col: str = "url",
    timeout_s: float = 5.0,
    max_attempts: int = 4,
    transport: Transport | None = None,
) -> DataFrame:
    """Files behind the distinct URLs of ``df``, in the columns of ``fetch_urls``; bodies are kept unchanged.

    Results are kept under ``results_path``, which outlives the run. A later run fetches only
    URLs that it has no body for: new ones, and those that failed before. A failed
    download has no ``body``.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    urls = df.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    earlier = read_if_stored(spark, results_path)
    waiting = urls if earlier is None else urls.join(earlier.where("ok").select("url"), "url", "left_anti")
    fetched = fetch_urls(waiting, "url", timeout_s, max_attempts, transport, check_body=False)
    kept = fetched.withColumn("body", F.when(F.col("ok"), F.col("body"))).withColumn("run", F.lit(run))
    kept.write.mode("append").parquet(results_path)
    results = spark.read.parquet(results_path).where(F.col("ok") | (F.col("run") == run)).drop("run")
    return results.join(urls, "url", "left_semi")
