import collections
import json

import duckdb
import pytest

from pyspark.sql import functions as F

from sensorium.functions.csv_text import split_fields
from sensorium.functions.sensor_json import READING_FIELDS
from sensorium.plans import csv_exports, csv_exports_sql
from sensorium.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows

EXPECTED = sorted(READING_FIELDS)


def split_quoted(text: str) -> list[str]:
    """Plain-Python model: commas split fields only outside double quotes."""
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def model(folder):
    files = collections.defaultdict(dict)
    for p, n, line in duckdb.sql(f"SELECT path, line_no, line FROM '{folder}/sensor_csv_lines.parquet'").fetchall():
        files[p][n] = line[:-1] if line.endswith("\r") else line
    header, shape, report, messages = {}, {}, {}, {}
    for p, lines in files.items():
        hf = lines[1].split(",")
        missing = sorted(set(EXPECTED) - set(hf))
        unknown = sorted(set(hf) - set(EXPECTED))
        ok = len(hf) == 13 and not missing and not unknown
        header[p] = (ok, missing, unknown)
        width = len(split_quoted(lines[1]))
        data = {n: t for n, t in lines.items() if n > 1 and t != ""}
        longs = shorts = 0
        for n, t in data.items():
            k = len(split_quoted(t))
            if k != width:
                shape[(p, n)] = (k, width, "short" if k < width else "long")
            longs += k > width
            shorts += k < width
        reason = "bad_header" if not ok else ("long_row" if longs else None)
        report[p] = (reason is None, reason, len(data), len(data) if reason is None else 0, shorts)
        if reason is None:
            for n, t in data.items():
                vals = [v.replace('"', "") for v in split_quoted(t)]
                messages[(p, n)] = {f: (vals[hf.index(f)] if hf.index(f) < len(vals) else None) for f in READING_FIELDS}
    return header, shape, report, messages


@pytest.fixture(scope="module")
def expected(sf_dir):
    return model(sf_dir)


def test_header_check(spark, sf_dir, expected):
    got = {r.path: (r.ok, list(r.missing), list(r.unknown)) for r in csv_exports.csv_header_check(read_table(spark, sf_dir, "sensor_csv_lines")).collect()}
    assert got == expected[0]


def test_row_shape_check(spark, sf_dir, expected):
    got = {(r.path, r.line_no): (r.fields, r.header_fields, r.status) for r in csv_exports.csv_row_shape_check(read_table(spark, sf_dir, "sensor_csv_lines")).collect()}
    assert got == expected[1]


def test_file_report(spark, sf_dir, expected):
    got = {r.path: tuple(r)[1:] for r in csv_exports.csv_file_report(read_table(spark, sf_dir, "sensor_csv_lines")).collect()}
    assert got == expected[2]


def test_published_messages(spark, sf_dir, expected):
    got = {(r.path, r.line_no): json.loads(r.value) for r in csv_exports.sensor_csv_publish(read_table(spark, sf_dir, "sensor_csv_lines")).collect()}
    assert got == expected[3]


@pytest.mark.parametrize("name", ["csv_header_check", "csv_row_shape_check", "csv_file_report"])
def test_matches_expected_sql(spark, sf_dir, name):
    df = getattr(csv_exports, name)(read_table(spark, sf_dir, "sensor_csv_lines"))
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, getattr(csv_exports_sql, name.upper())))


def test_quote_aware_split(spark):
    from pyspark.sql import functions as F

    from sensorium.functions.csv_text import field_count, split_fields

    texts = ['a,"b,c",d', '"x"', "", 'a,"open,quote', 'a,,"",b']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", field_count(F.col("t")).alias("n"), split_fields(F.col("t")).alias("f")).collect()
    for r in rows:
        assert r.n == len(split_quoted(r.t))
        assert r.f == [v.replace('"', "") for v in split_quoted(r.t)]


def test_export_files_on_disk(spark, tmp_path):
    from sensorium.sources.text_lines import read_lines

    header = ",".join(READING_FIELDS)
    good = header + "\r\n" + '2024-03-01 10:00:00,"21.5",50,400,20,50,400,20,50,400,20,50,400\r\n' + "\r\n"
    good += "2024-03-01 10:10:00,21.6\r\n"
    bad = "Timestamp," + ",".join(READING_FIELDS[1:]) + "\n2024-03-01 10:00:00,1,2,3,4,5,6,7,8,9,10,11,12\n"
    (tmp_path / "good.csv").write_bytes(good.encode())
    (tmp_path / "bad.csv").write_bytes(bad.encode())
    lines = read_lines(spark, str(tmp_path))
    report = {r.path.rsplit("/", 1)[-1]: r for r in csv_exports.csv_file_report(lines).collect()}
    assert (report["good.csv"].accepted, report["good.csv"].data_lines, report["good.csv"].short_rows) == (True, 2, 1)
    assert (report["bad.csv"].accepted, report["bad.csv"].reason) == (False, "bad_header")
    msgs = sorted(csv_exports.sensor_csv_publish(lines).collect(), key=lambda r: r.line_no)
    assert [m.line_no for m in msgs] == [2, 4]
    first, second = (json.loads(m.value) for m in msgs)
    assert first["temperature_salon"] == "21.5" and first["air_exterieur"] == "400"
    assert second["temperature_salon"] == "21.6" and second["air_exterieur"] is None


def test_long_lines_of_quoted_commas(spark):
    line = '","' * 5000 + ",x"
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert fields == ["," * 5000, "x"]
