"""The audit of two archive copies against SQL, and the WARC files that it leaves."""

from __future__ import annotations

import hashlib
import os

import duckdb
import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from touchline.llm import fixity, jobs
from touchline.llm.fixity_sql import AUDIT_COPIES_SQL

CAPTURE = "record_id long, url string, captured_at string, status int, html string, sha256 string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_equals_sql(spark, folder):
    root, con = os.path.join(data_dir(), folder), duckdb.connect()
    for table in ("page_archive", "page_replica"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    assert_matches_sql(jobs.audit_archive_copies(spark, root), con, AUDIT_COPIES_SQL)


def capture(k, html, url="u", content=None):
    return k, url, "2024-01-01T00:00:00Z", 200, html, hashlib.sha256((html if content is None else content).encode() if html or content else b"").hexdigest()


def test_damage_of_every_kind(spark):
    # Made-up captures; some have deliberately lost or changed text.
    first = [capture(1, "a"), capture(2, "b", content="B"), capture(3, ""), capture(4, "é"), capture(900, "x"), capture(None, "n")]
    second = [capture(1, "a"), capture(2, "b", content="B"), capture(3, None), capture(4, "é", url="v"), capture(901, "y"), capture(1, "a")]
    a, b = (spark.createDataFrame(rows, CAPTURE) for rows in (first, second))
    expected = {
        (2, "damaged", "damaged", ""), (3, "intact", "intact", "html"), (4, "intact", "intact", "url"), (900, "intact", "missing", None), (901, "missing", "intact", None),
    }
    assert {tuple(r) for r in fixity.audit_copies(a, b).collect()} == expected
    assert {(k, y, x, d) for k, x, y, d in map(tuple, fixity.audit_copies(b, a).collect())} == expected
    assert fixity.audit_copies(a.where("false"), b.where("false")).count() == 0


def test_warc_files_hold_every_record(spark, tmp_path):
    pages = {1: "one\r\n\r\nWARC/1.1\r\n", 2: "", 3: None, 4: "é" * 70_000}
    table = spark.createDataFrame([capture(k, html, url="a\nb") for k, html in pages.items()], CAPTURE).repartition(2)
    fixity.write_warc(table, str(tmp_path / "warc"))
    found = {}
    for file in (tmp_path / "warc").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            head, rest = rest.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and fields["WARC-Target-URI"] == "a%0Ab" and rest[size : size + 4] == b"\r\n\r\n"
            found[int(fields["WARC-Record-ID"])] = rest[:size].decode()
            rest = rest[size + 4 :]
    assert found == {k: html or "" for k, html in pages.items()}
