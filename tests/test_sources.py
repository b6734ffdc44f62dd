import os

from pyspark.sql import functions as F

from sensorium.sources.files import read_binary_files, read_whole_text
from sensorium.sources.http import TASKS_PER_HOST, download_urls, fetch_urls


def test_binary_files_keep_bytes_and_empty_files(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    # made up for the test; latin.txt is deliberately not valid UTF-8
    contents = {"a.txt": b"hello\n", "empty.txt": b"", "sub/b.csv": b"x,y\r\n1,2\r\n", "latin.txt": b"caf\xe9"}
    for name, data in contents.items():
        with open(f"{scratch}/in/{name}", "wb") as fh:
            fh.write(data)
    rows = read_binary_files(spark, f"{scratch}/in").collect()
    got = {r.path.split("/in/", 1)[1]: (r.length, bytes(r.content)) for r in rows}
    assert got == {k: (len(v), v) for k, v in contents.items()}
    assert all(r.modification_time is not None for r in rows)


def test_whole_text_missing_path_is_empty(spark, scratch):
    assert read_whole_text(spark, f"{scratch}/absent").count() == 0


def _scripted(outcomes):
    """A transport that answers each URL from a script, one entry per attempt."""
    script = {u: list(v) for u, v in outcomes.items()}

    def transport(url, timeout):
        seen = transport.calls.setdefault(url, 0)
        transport.calls[url] = seen + 1
        kind, status, body = script[url][min(seen, len(script[url]) - 1)]
        if kind == "timeout":
            raise TimeoutError("no answer")
        if kind == "boom":
            raise ConnectionError("reset")
        return status, body

    transport.calls = {}
    return transport


def test_fetch_retries_and_records_errors(spark):
    # made up for the test: scripted answers of a flaky service
    t = _scripted(
        {
            "u1": [("timeout", None, None), ("ok", 200, b'{"status_code": 418}'), ("ok", 200, b'{"message": "ok"}')],
            "u2": [("timeout", None, None)],
            "u3": [("ok", 503, b"down")],
            "u4": [("boom", None, None), ("ok", 200, b"plain text")],
        }
    )
    df = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",), ("u1",), (None,)], "url string")
    out = {r.url: r for r in fetch_urls(df, transport=t).collect()}
    assert set(out) == {"u1", "u2", "u3", "u4"}
    assert (out["u1"].ok, out["u1"].attempts, bytes(out["u1"].body)) == (True, 3, b'{"message": "ok"}')
    assert (out["u2"].ok, out["u2"].attempts, out["u2"].error, out["u2"].http_status) == (False, 4, "timeout", None)
    assert (out["u3"].ok, out["u3"].attempts, out["u3"].error, out["u3"].http_status) == (False, 4, "http_status", 503)
    assert (out["u4"].ok, out["u4"].attempts) == (True, 2)


def test_requests_overlap_within_the_limit_of_a_host(spark):
    def slow(url, timeout):
        import time

        start = time.time()
        time.sleep(0.2)
        return 200, f"{start} {time.time()}".encode()

    urls = spark.createDataFrame([(f"http://{host}/{i}",) for host in ("a", "b") for i in range(40)], "url string")
    rows = fetch_urls(urls, transport=slow, check_body=False, requests_per_host=2).collect()
    spans = {row.url: tuple(map(float, bytes(row.body).decode().split())) for row in rows}
    assert len(spans) == 80

    def at_once(chosen):
        return max(sum(start <= at < end for start, end in chosen) for at, _ in chosen)

    for host in "ab":
        assert 2 <= at_once([span for url, span in spans.items() if url.startswith(f"http://{host}/")]) <= 8


def test_urls_without_a_host_spread_over_all_tasks(spark):
    def task(url, timeout):
        from pyspark import TaskContext

        return None, str(TaskContext.get().partitionId()).encode()

    urls = spark.range(200).select(F.concat(F.lit("file:///made/up/"), "id").alias("url"))
    rows = fetch_urls(urls, transport=task, check_body=False).collect()
    assert len(rows) == 200 and len({bytes(row.body) for row in rows}) > TASKS_PER_HOST


def test_fetch_reads_file_urls(spark, scratch):
    with open(f"{scratch}/doc.json", "wb") as fh:
        fh.write(b'{"message": "hola"}')
    df = spark.createDataFrame([(f"file://{scratch}/doc.json",), (f"file://{scratch}/missing",)], "url string")
    out = {r.url.rsplit("/", 1)[-1]: r for r in fetch_urls(df, timeout_s=2.0, max_attempts=2).collect()}
    assert out["doc.json"].ok and bytes(out["doc.json"].body) == b'{"message": "hola"}'
    assert not out["missing"].ok and out["missing"].error == "transport" and out["missing"].attempts == 2
    assert fetch_urls(df).where(F.col("ok")).count() == 1


def test_downloads_fetch_no_finished_url_again(spark, scratch):
    # made up for the test: one file looks like a service's error reply, one is missing at first
    files = {"error.json": b'{"status_code": 500}', "empty": b"", "late": b"\xff\r\n"}
    urls = spark.createDataFrame([(f"file://{scratch}/{name}",) for name in [*files, "late"]], "url string")

    def put(name, data):
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)

    def download():
        rows = download_urls(urls, f"{scratch}/results").collect()
        assert len(rows) == 3
        return {r.url.rsplit("/", 1)[-1]: (r.ok, r.attempts, r.http_status, r.body and bytes(r.body), r.error) for r in rows}

    put("error.json", files["error.json"])
    put("empty", b"")
    first = download()
    assert first["error.json"] == (True, 1, None, files["error.json"], None)
    assert first["late"] == (False, 4, None, None, "transport")
    put("error.json", b"changed")
    put("late", files["late"])
    again = download()
    assert again["error.json"] == first["error.json"]
    assert again["late"] == (True, 1, None, files["late"], None)
    assert again["empty"][0] and again["empty"][3] in (b"", bytearray())


def test_numbered_lines_across_splits(spark, scratch):
    from sensorium.sources.text_lines import read_lines

    os.makedirs(f"{scratch}/csv")
    big = "".join(f"{i},x\r\n" for i in range(20000)).encode()
    small = b"timestamp,a\nv1,\n\nv2\r"
    for name, data in {"big.csv": big, "small.csv": small, "empty.csv": b""}.items():
        with open(f"{scratch}/csv/{name}", "wb") as fh:
            fh.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, f"{scratch}/csv").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    assert by_file["big.csv"] == {i + 1: f"{i},x\r" for i in range(20000)}
    assert by_file["small.csv"] == {1: "timestamp,a", 2: "v1,", 3: "", 4: "v2\r"}


def test_generated_keyed_messages(spark, scratch):
    import json

    from sensorium.plans.messages import generate_keyed_messages, message_count, message_count_by_key
    from sensorium.sources.message_log import publish, read_log

    msgs = generate_keyed_messages(spark, 10)
    publish(spark, f"{scratch}/log", "test_topic", msgs)
    log = read_log(spark, f"{scratch}/log", "test_topic")
    assert message_count(log) == 10
    counts = {r.key: r.messages for r in message_count_by_key(log).collect()}
    assert counts == {f"mensaje_{i}": 1 for i in range(10)}
    values = [json.loads(bytes(r.value).decode()) for r in log.collect()]
    assert sorted(v["mensaje"] for v in values)[0] == "Mensaje número 0"
