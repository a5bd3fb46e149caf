import datetime as dt
import math

from pyspark.sql import functions as F

from sensorlake.functions.codes import decode_codes, model_code
from sensorlake.functions.numbers import lenient_number
from sensorlake.functions.times import local_iso, parse_utc
from sensorlake.sources.archive import archive_manifest
from sensorlake.sources.blacklist import read_blacklist
from sensorlake.sources.bulk import double_text


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_parse_utc_spellings(spark):
    texts = ["2024-10-01T08:00+02:00", "2024-03-25T00:00:33.025Z", "2024-03-25 03:23:34",
             "2024-03-25T00:00:33.1234567+0130", "28.03.2024 10:15", " 2024-03-25T00:00:33Z",
             "2024-02-30T00:00:00", "2024-03-25T10:00-0530", None]
    got = _one(spark, parse_utc, texts)
    assert got == [dt.datetime(2024, 10, 1, 6, 0), dt.datetime(2024, 3, 25, 0, 0, 33, 25000),
                   dt.datetime(2024, 3, 25, 3, 23, 34), dt.datetime(2024, 3, 24, 22, 30, 33, 123456),
                   None, None, None, dt.datetime(2024, 3, 25, 15, 30), None]


def test_parse_utc_takes_whole_texts(spark):
    assert _one(spark, parse_utc, ["2024-03-25T00:00:33Z\n"]) == [None]
    texts = ["2024-03-25T10:15", "2024-03-25 10:15:00.5", "2024-03-25T10:15Z", "2024-03-25T10:15:00+0100"]
    assert [t is None for t in _one(spark, lambda c: parse_utc(c, zone=False), texts)] == [False, False, True, True]


def test_local_iso_across_daylight_saving(spark):
    ts = [dt.datetime(2026, 1, 15, 12, 0), dt.datetime(2024, 10, 27, 0, 30), dt.datetime(2024, 10, 27, 1, 30), None]
    assert _one(spark, local_iso, ts, "timestamp") == [
        "2026-01-15T13:00:00+01:00", "2024-10-27T02:30:00+02:00", "2024-10-27T02:30:00+01:00", None]
    minutes = _one(spark, lambda c: local_iso(c, timespec="minutes"), ts[:1], "timestamp")
    assert minutes == ["2026-01-15T13:00+01:00"]


def test_lenient_number(spark):
    texts = [" 1.5 ", "-2", "1e3", "nan", "Infinity", "-inf", "", "n/a", "1_0", None, "1d"]
    got = _one(spark, lenient_number, texts)
    assert got[:3] == [1.5, -2.0, 1000.0]
    assert math.isnan(got[3]) and got[4] == float("inf") and got[5] == float("-inf")
    assert got[6:] == [None] * 5
    assert _one(spark, lenient_number, ["\t5\r\n"]) == [5.0]
    finite = _one(spark, lambda c: lenient_number(c, finite=True), ["nan", "inf", "2"])
    assert finite == [None, None, 2.0]


def _files(spark, *files):
    rows = [(i, path, dt.datetime(2024, 1, 1), text) for i, (path, text) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, path string, fetched_at timestamp, content string")


def test_blacklist_entries(spark):
    files = _files(spark, ("config/blacklist.json", '{"devices": ["a\\n", "5.0", 7, 8.0, 1e3, null, true, " "]}'))
    assert {r.device for r in read_blacklist(files).collect()} == {"a", "5.0", "7"}


def test_manifest_resolves_links(spark):
    page = """<A HREF='2024-01-02/'>day</A> <a href="../x/./a_sds011.csv">up</a> <a data-href="no_sds011.csv">no</a>
              <a class=x href=/root_bme280.gz>top</a> <a href="//other.example.org/b_dht22.csv">host</a>"""
    found = archive_manifest(_files(spark, ("archive/2024-01-01/", page)), "https://a.example.org")
    assert {tuple(r) for r in found.collect()} == {
        ("https://a.example.org/2024-01-01/2024-01-02/", "directory"), ("https://a.example.org/x/a_sds011.csv", "file"),
        ("https://a.example.org/root_bme280.gz", "file"), ("https://other.example.org/b_dht22.csv", "file")}


def test_double_text_matches_python_repr(spark):
    values = [1.0, 0.1, 98862.26, 1e7, 12345678.9, 1e16, 1.5e-5, 0.0001, 0.001, -2.5e-7, 1e22, -0.0,
              1.7976931348623157e308, 2.0 / 3, 1e15]
    assert _one(spark, double_text, values, "double") == [repr(v) for v in values]
    special = _one(spark, double_text, [float("nan"), float("inf"), float("-inf"), None], "double")
    assert special == ["NaN", "Infinity", "-Infinity", None]


def test_codes_with_fallbacks(spark):
    m = spark.createDataFrame([(13,), (99,), (None,)], "sensor_model int")
    v = spark.createDataFrame([(3,), (42,)], "dimension int")
    rows = {(r.kind, r.code): r for r in decode_codes(m, v).collect()}
    assert rows[("sensor_model", 13)].name == "SDS011" and rows[("sensor_model", 13)].manufacturer == "Nova Fitness"
    assert rows[("sensor_model", 99)].name == "Unknown Sensor" and rows[("sensor_model", None)].manufacturer is None
    assert rows[("dimension", 3)].unit == "µg/m³" and rows[("dimension", 42)].name == "Unknown"
    assert _one(spark, model_code, ["sds011", "PMS7003", "HPM"]) == [13, 17, None]
