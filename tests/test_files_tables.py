import collections
import os

import duckdb
import pytest

from sensorium.operators.latest_table import LatestTable
from sensorium.operators.paging import iter_pages, with_page, with_row_index
from sensorium.plans import files, tables, tables_sql
from sensorium.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows


def _raw_files(folder):
    return {p: bytes(c) for p, c in duckdb.sql(f"SELECT path, content FROM '{folder}/landed_files.parquet'").fetchall()}


def _style(b: bytes) -> str:
    cr, lf, crlf = b.count(b"\r"), b.count(b"\n"), b.count(b"\r\n")
    if cr == 0 and lf == 0:
        return "none"
    if cr == 0:
        return "lf"
    if lf == 0:
        return "cr"
    return "crlf" if crlf == cr == lf else "mixed"


def _utf8(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_inventory_matches_bytes(spark, sf_dir):
    raw = _raw_files(sf_dir)
    got = {r.path: r for r in files.landed_file_inventory(read_table(spark, sf_dir, "landed_files")).collect()}
    assert set(got) == set(raw)
    for p, b in raw.items():
        r = got[p]
        assert (r.length, r.utf8, r.line_ending, r.final_newline) == (len(b), _utf8(b), _style(b), b[-1:] in (b"\n", b"\r"))


def test_line_counts_match_bytes(spark, sf_dir, scratch):
    raw = _raw_files(sf_dir)
    got = {r.path: r.lines for r in files.file_line_count_flow(spark, read_table(spark, sf_dir, "landed_files"), scratch + "/t").collect()}
    assert got == {p: len(b.strip().split(b"\n")) for p, b in raw.items()}


# made up for the test: the last case is Latin-1 bytes that are not valid UTF-8
@pytest.mark.parametrize(
    "content,lines",
    [(b"", 1), (b"a\n", 1), (b"\n\nx\n\ny\n \n", 3), (b"x\r\ny\rz", 2), (b" \t\r\n", 1), (b"caf\xe9\n\n", 1)],
)
def test_line_count_cases(spark, content, lines):
    from pyspark.sql import functions as F

    from sensorium.functions.bytes_text import stripped_line_count

    df = spark.createDataFrame([(bytearray(content),)], "c binary")
    assert df.select(stripped_line_count(F.col("c"))).first()[0] == lines


def test_raw_ingest_keeps_bytes(spark, sf_dir, scratch):
    got = {r.path: (r.length, bytes(r.content)) for r in files.raw_file_ingest(spark, read_table(spark, sf_dir, "landed_files"), scratch + "/t").collect()}
    assert got == {p: (len(b), b) for p, b in _raw_files(sf_dir).items()}


def test_text_roundtrip_is_exact_and_overwrites(spark, sf_dir, scratch):
    df = read_table(spark, sf_dir, "landed_files")
    want = {p: b.decode() for p, b in _raw_files(sf_dir).items() if _utf8(b)}
    for _ in range(2):
        got = {r.path: r.text for r in files.text_file_roundtrip(spark, df, scratch + "/texts").collect()}
        assert got == want


def test_reading_missing_folder_gives_no_rows(spark, scratch):
    assert files.read_text_files(spark, scratch + "/nothing-here").count() == 0


def test_users_table_round_trip(spark, sf_dir, scratch):
    db = "tienda_" + scratch.rsplit("-", 1)[-1].replace("_", "")
    users = read_table(spark, sf_dir, "shop_users")
    few = tables.user_table_flow(spark, users, database=db, database_location=scratch + "/db").collect()
    appended = collections.Counter(
        (None if i is None else int(i), n, e)
        for i, n, e in duckdb.sql(f"SELECT id, nombre, email FROM '{sf_dir}/shop_users.parquet'").fetchall()
    )
    assert len(few) == min(5, sum(appended.values()))
    assert all(tuple(r) in appended for r in few)
    whole = collections.Counter(tuple(r) for r in spark.table(f"{db}.usuarios").collect())
    assert whole == appended
    tables.user_table_flow(spark, users, database=db)
    assert spark.table(f"{db}.usuarios").count() == 2 * sum(appended.values())


def test_customer_pages(spark, sf_dir, scratch):
    name = "customers_" + scratch.rsplit("-", 1)[-1].replace("_", "")
    rows = tables.customer_table_flow(spark, read_table(spark, sf_dir, "customer_rows"), table=name, location=scratch + "/c").collect()
    sizes = collections.Counter(r.page for r in rows)
    last = max(sizes)
    assert sorted(sizes) == list(range(1, last + 1))
    assert all(v == 2 for p, v in sizes.items() if p != last) and 1 <= sizes[last] <= 2
    want = collections.Counter(duckdb.sql(f"SELECT name, address FROM '{sf_dir}/customer_rows.parquet'").fetchall())
    assert collections.Counter((r.name, r.address) for r in rows) == want


def test_pages_of_five_rows(spark):
    df = spark.range(5).repartition(3)
    assert [len(p) for p in iter_pages(df, 2)] == [2, 2, 1]
    pages = collections.Counter(r.page for r in with_page(df, 2).collect())
    assert sorted(pages.values(), reverse=True) == [2, 2, 1]
    idx = sorted(r.row_index for r in with_row_index(spark.range(100).repartition(7)).collect())
    assert idx == list(range(100))


def test_user_rows_latest(spark, sf_dir, scratch):
    users = read_table(spark, sf_dir, "shop_users")
    want = duckdb_rows(sf_dir, tables_sql.USER_ROWS_LATEST)
    assert_same_rows(tables.user_rows_latest(users).collect(), want)
    assert_same_rows(tables.merge_user_batches(spark, users, scratch + "/u").collect(), want)


def test_latest_table_merge_order_does_not_matter(spark, sf_dir, scratch):
    users = read_table(spark, sf_dir, "shop_users").where("id IS NOT NULL")
    parts = users.randomSplit([1.0, 1.0, 1.0], seed=7)
    want = duckdb_rows(sf_dir, tables_sql.USER_ROWS_LATEST)
    t = tables.users_table(spark, scratch + "/a")
    for i in (2, 0, 1, 0):  # batch 0 merged twice
        t.merge(parts[i], batch_id=i)
    assert_same_rows(t.read().select("id", "batch_id", "nombre", "email").collect(), want)
    compacted = t.compact(scratch + "/b")
    assert_same_rows(compacted.read().select("id", "batch_id", "nombre", "email").collect(), want)
    assert isinstance(compacted, LatestTable)


def test_users_table_keeps_odd_values(spark, scratch):
    db = "tienda_odd_" + scratch.rsplit("-", 1)[-1].replace("_", "")
    values = ["\\N", "a\r\nb", "a\rb", "\n", "\r", 'say ""hi""', '"', "", None, " , ", "\\", "NULL"]
    users = spark.createDataFrame([(1, i, v, v) for i, v in enumerate(values)], "batch_id long, id long, nombre string, email string")
    tables.user_table_flow(spark, users, database=db, database_location=scratch + "/db")
    assert {r.id: (r.nombre, r.email) for r in spark.table(f"{db}.usuarios").collect()} == {i: (v, v) for i, v in enumerate(values)}


def test_many_text_files_share_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "FOLDERS", 5)
    texts = [(f"notes/{i % 60}/{i}.txt", "" if i % 7 == 0 else f"line {i % 90}\n\n") for i in range(300)]
    files.write_text_files(spark.createDataFrame(texts, "path string, text string"), scratch + "/texts")
    folders = [name for name in os.listdir(scratch + "/texts/data") if name.startswith("folder=")]
    written = [name for folder in folders for name in os.listdir(f"{scratch}/texts/data/{folder}") if name.endswith(".txt")]
    assert (len(folders), len(written)) == (5, 300)
    assert sorted(map(tuple, files.read_text_files(spark, scratch + "/texts").collect())) == sorted(texts)
