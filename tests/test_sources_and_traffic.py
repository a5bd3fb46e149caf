import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators.traffic import latency_quantiles, request_counts, request_rates, top_endpoints
from sensorlake.operators.windows import global_rank, running_max
from sensorlake.session import job_dir
from sensorlake.sources.archive import archive_manifest, read_archive_csv
from sensorlake.sources.blacklist import read_blacklist
from sensorlake.sources.bulk import bulk_tsv_import, write_bulk

from helpers import T, statistics_fixture

FILES = "file_id long, path string, fetched_at timestamp, content string"


def test_archive_csv_headers_per_file(spark):
    # Made-up archive files with different trailing columns and dirty cells.
    a = "sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2\n501;SDS011;9;47.07;15.44;2024-01-30T10:00:00;18.2;9.1\r\n" \
        "501;SDS011;9;47.07;15.44;2024-01-30T10:05:00;err;\n501;SDS011;9;47.07;15.44;2024-01-30T10:10"
    b = "sensor_id;sensor_type;location;lat;lon;timestamp;temperature;humidity;other\n" \
        "7;DHT22;3;48.0;16.0;2024-01-30T11:00:00; 21.5 ;nan;4\n"
    files = spark.createDataFrame([(1, "archive/d/a_sds011_sensor_501.csv", T, a),
                                   (2, "archive/d/b_dht22_sensor_7.csv", T, b),
                                   (3, "archive/d/b_dht22_sensor_7.csv", T - dt.timedelta(days=1), "junk")], FILES)
    rows = sorted((r.path.split("_")[-1], r.line, r.dimension, r.value) for r in read_archive_csv(files).collect())
    assert [r[:3] for r in rows] == [("501.csv", 1, 3), ("501.csv", 1, 5), ("7.csv", 1, 6), ("7.csv", 1, 7)]
    assert rows[1][3] == 18.2 and rows[0][3] == 9.1 and math.isnan(rows[2][3]) and rows[3][3] == 21.5


def test_manifest_links(spark):
    html = '<a href="../">../</a><a href="2024/">y</a><a href="2024-01-05/">d</a><a href="x_sds011_sensor_1.csv">f</a>' \
           '<a href="x_ppd42ns_sensor_2.csv">g</a><a href="x_bme280_sensor_3.csv.gz">h</a><a href="a.txt">t</a>'
    files = spark.createDataFrame([(1, "archive/", T, html), (2, "archive/2024-01-05/", T, html)], FILES)
    got = sorted((r.url, r.kind) for r in archive_manifest(files, "https://a.example/").collect())
    assert ("https://a.example/2024/", "directory") in got
    assert ("https://a.example/2024-01-05/x_sds011_sensor_1.csv", "file") in got
    assert ("https://a.example/x_bme280_sensor_3.csv.gz", "file") in got
    assert not any("ppd42ns" in u or u.endswith(".txt") or u.endswith("../") for u, _ in got)


def test_blacklist_shapes(spark):
    # Made-up blacklist files.
    files = spark.createDataFrame([
        (1, "config/blacklist.json", T, '["3SC", "  0B5F ", 10000, "", "   ", null, 1.5, true]'),
        (2, "config/other.json", T, '{"devices": ["x", null, 17.5]}'),
        (3, "config/bad.json", T, '{"nope": 1}')], FILES)
    assert sorted(r.device for r in read_blacklist(files).collect()) == ["0B5F", "10000", "3SC"]
    assert [r.device for r in read_blacklist(files, "config/other.json").collect()] == ["x"]
    assert read_blacklist(files, "config/missing.json").count() == 0
    with pytest.raises(Exception):
        read_blacklist(files, "config/bad.json").collect()


def test_bulk_round_trip(spark):
    net = statistics_fixture(spark)
    path = job_dir(spark, "test_bulk")
    write_bulk(net, path)
    back = sorted(tuple(r) for r in bulk_tsv_import(spark, path).filter(F.col("time_measured").isNotNull())
                  .select("value_id", "dimension", "value", "measurement_id", "time_measured").collect())
    want = sorted(tuple(r) for r in net.readings(False).select("value_id", "dimension", "value", "measurement_id",
                                                                "time_measured").collect())
    assert back == want


LOG = "request_id long, ts timestamp, path string, handler string, method string, status int, duration_s double"


def _log(spark):
    rows, rng = [], np.random.default_rng(3)
    for i in range(400):
        path = ["/v1/city/all", "/city/all", "/health", "/v1/station/current", "/metrics"][i % 5]
        handler = path.replace("/v1", "") if path != "/metrics" else "/metrics"
        rows.append((i, T + dt.timedelta(seconds=int(i * 7)), path, handler, "GET", [200, 404, 503][i % 3],
                     float(rng.exponential(0.4))))
    rows.append(rows[0])
    return spark.createDataFrame(rows, LOG)


def test_request_counts_and_top(spark):
    got = {(r.grouping, r.path, r.status): r.requests for r in request_counts(_log(spark)).collect()}
    assert got[("total", None, None)] == 240
    assert got[("path", "/city/all", None)] == 160 and got[("path", "/station/current", None)] == 80
    top = [(r.rank, r.name, r.requests) for r in top_endpoints(_log(spark), n=2).collect()]
    assert top == [(1, "/city/all", 160), (2, "/health", 80)]


def test_top_endpoints_in_a_time_range(spark):
    # Made-up requests: one shipped twice, one without a handler, one before the range and one at its end.
    rows = [(1, -1, "/a"), (2, 0, "/b"), (2, 0, "/b"), (3, 30, None), (4, 40, "/b"), (5, 60, "/a")]
    log = spark.createDataFrame([(i, T + dt.timedelta(minutes=m), h) for i, m, h in rows],
                                "request_id long, ts timestamp, handler string")
    top = top_endpoints(log, start=T, end=T + dt.timedelta(hours=1)).collect()
    assert [tuple(r) for r in top] == [(1, "/b", 2), (2, None, 1)]


def test_sliding_rates_count_each_request_per_window(spark):
    r = request_rates(_log(spark)).collect()
    assert sum(x.rate * 300 for x in r) == pytest.approx(400 * 10)


def test_latency_quantiles_against_bucket_walk(spark):
    log = _log(spark)
    bounds = [0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0]
    got = {(r.window_start, r.prob): r.seconds for r in latency_quantiles(log).collect()}
    rows = {r.request_id: r for r in log.collect()}.values()
    for (w, p), s in list(got.items())[:20]:
        d = [r.duration_s for r in rows if w <= r.ts < w + dt.timedelta(minutes=5)]
        counts = [sum(1 for x in d if (bounds[i - 1] if i else -1) < x <= b) for i, b in enumerate(bounds)]
        counts.append(sum(1 for x in d if x > bounds[-1]))
        rank, cum = p * len(d), 0
        for i, c in enumerate(counts):
            if cum + c >= rank:
                want = bounds[-1] if i == len(bounds) else (
                    (bounds[i - 1] if i else 0.0) + ((bounds[i] - (bounds[i - 1] if i else 0.0)) *
                                                     ((rank - cum) / c if c else 1.0)))
                break
            cum += c
        assert s == pytest.approx(want)


def test_running_max_and_global_rank_against_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), int(i), T + dt.timedelta(minutes=int(i) * 17), float(v) if v > 0.1 else None)
            for i, (k, v) in enumerate(zip(rng.integers(0, 3, 300), rng.random(300)))]
    df = spark.createDataFrame(rows, "k long, i long, t timestamp, v double")
    got = {r.i: r.running_max for r in running_max(df, ["k"], ["t", "i"], "v", F.date_trunc("hour", "t")).collect()}
    for k in range(3):
        best = None
        for _, i, _, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[1])):
            best = v if best is None else (max(best, v) if v is not None else best)
            assert got[i] == best
    ranked = {r.i: r.rank for r in global_rank(df, [("k", False), ("i", True)], partitions=4).collect()}
    want = {i: n + 1 for n, (_, i, _, _) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert ranked == want


def test_pending_archive_files_newest_first(spark):
    from sensorlake.sources.archive import pending_archive_files
    html = '<a href="2024-01-02_sds011_sensor_7.csv">a</a><a href="2024-01-03_sds011_sensor_7.csv">b</a>' \
           '<a href="2024-01-03_dht22_sensor_8.csv">c</a><a href="2024-01-01_sds011_sensor_9.csv">d</a>'
    files = spark.createDataFrame([(1, "archive/x/", T, html)], FILES)
    stations = spark.createDataFrame([("7",), ("8",)], "device string")
    known = spark.createDataFrame([("https://a.example/y/2024-01-04_sds011_sensor_8.csv",)], "url string")
    loaded = spark.createDataFrame([("2024-01-02_sds011_sensor_7.csv",)], "name string")
    got = [(r.rank, r.url.split("/")[-1], r.sensor_id)
           for r in pending_archive_files(files, stations, known, loaded, "https://a.example/").orderBy("rank").collect()]
    assert got == [(1, "2024-01-04_sds011_sensor_8.csv", "8"), (2, "2024-01-03_dht22_sensor_8.csv", "8"),
                   (3, "2024-01-03_sds011_sensor_7.csv", "7")]
