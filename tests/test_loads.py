"""Text exports with odd and damaged records, made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tablewise.sources.exports import load_csv_export, load_json_export
from tablewise.sources.store import latest_snapshot, write_csv

FLAT = "id long, name string, note string, n int, price decimal(10,2), at timestamp_ntz, day date, ok boolean"
NESTED = "id long, at timestamp_ntz, items array<struct<dish:bigint,n:int,note:string>>"


def _file(text):
    path = tempfile.mkdtemp(prefix="tablewise-load-") + "/part"
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def _quarantined(spark, dataset):
    return [r.record for r in spark.read.parquet(latest_snapshot(spark, f"{dataset}/quarantine")).collect()]


def test_csv_keeps_every_text(spark):
    texts = [None, "", " x ", 'q"uote', "a,b", "back\\", '\\"', "line\nbreak", "cr\rlf\r\nend", "tab\t", "#", "é🎉", "null", "\\N", '"', '""', "\n", "﻿x", " "]
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 60)
    rows = [(i, t, texts[-i - 1], i if i % 3 else None, Decimal("1.10"), at, at.date(), None if i % 2 else True) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, FLAT)
    path = write_csv(made.select(*(made[c].cast("string") for c in made.columns)), tempfile.mkdtemp(prefix="tablewise-load-") + "/out")
    got = load_csv_export(spark, path, StructType.fromDDL(FLAT), "test-loads/texts").collect()
    assert sorted(map(tuple, got)) == sorted(rows) and _quarantined(spark, "test-loads/texts") == []


def test_damaged_csv_records_are_set_apart(spark):
    good = ["1,a,b,1,1.10,2024-01-02 03:04:05,2024-01-02,true", "2,,,,,,,"]
    bad = [
        "3,a,b,n/a,1.10,,,", '4,"a\nb ""q""",b,n/a,1.10,,,', "5,a,b,1,123456789.12,,,", "6,a,b,1,1.1,yesterday,,", "7,a,b,1,1.1",
        "8,a,b,1,1.1,,,,more", "9,a,b,1.0,1.1,,,", "10,a,b,1,1.1,,,maybe", "11,a,b,1,1.1,,2024-13-45,",
    ]
    path = _file("\n".join(["id,name,note,n,price,at,day,ok", *good, *bad, "12,a,b,1,1.234,,,"]) + "\n")
    got = load_csv_export(spark, path, StructType.fromDDL(FLAT), "test-loads/damaged")
    assert sorted(r.id for r in got.collect()) == [1, 2]
    held = _quarantined(spark, "test-loads/damaged")
    assert set(bad) < set(held) and len(held) == len(bad) + 1 and any(h.startswith("12,a,b,1,1.234") for h in held)


def test_wrong_header_is_an_error(spark):
    with pytest.raises(Exception, match="(?i)header"):
        load_csv_export(spark, _file("id,other\n1,2\n"), StructType.fromDDL("id long, name string"), "test-loads/header")


def test_json_lines(spark):
    good = ['{"id":1,"at":"2024-01-02T03:04:05.000006","items":[{"dish":1,"n":2,"note":""},{"dish":1},null]}', '{"id":2,"items":[]}', '{"id":3,"items":null,"extra":1}']
    bad = ['{"id":4,"items":[{"dish":1', '{"id":5,"items":[{"dish":"one"}]}', '{"id":"x"}', "not json", '{"id":6,"at":"soon"}', '{"id":7,"items":[{"n":1.5}]}']
    got = load_json_export(spark, _file("\n".join(good + bad)), StructType.fromDDL(NESTED), "test-loads/json").collect()
    rows = {r.id: r for r in got}
    assert set(rows) == {1, 2, 3} and rows[1].at == dt.datetime(2024, 1, 2, 3, 4, 5, 6)
    assert [x and tuple(x) for x in rows[1]["items"]] == [(1, 2, ""), (1, None, None), None] and rows[2]["items"] == [] and rows[3]["items"] is None
    assert sorted(_quarantined(spark, "test-loads/json")) == sorted(bad)
