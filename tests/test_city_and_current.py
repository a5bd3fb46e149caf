import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators.city import city_current, city_station_counts, trimmed_mean
from sensorlake.operators.filters import plausible

from helpers import T, Builder, network


def _trim(spark, values):
    df = spark.createDataFrame([("c", 1, float(v), i) for i, v in enumerate(values)],
                               "g string, dimension int, value double, station_id long")
    return trimmed_mean(df, ["g", "dimension"]).collect()


def test_trim_examples(spark):
    r = _trim(spark, [1, 2, 3, 4, 100])
    assert r[0].value == pytest.approx(3.0) and r[0].value_count == 5
    assert _trim(spark, [7, 7])[0].value == 7.0
    assert _trim(spark, [1, 2]) == []
    assert _trim(spark, [5])[0].value == 5.0


def test_trim_against_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(40):
        for i, v in enumerate(np.round(rng.exponential(10, size=rng.integers(1, 30)), 2)):
            rows.append((f"g{g}", 3, float(v), i % 4))
    df = spark.createDataFrame(rows, "g string, dimension int, value double, station_id long")
    got = {r.g: r.value for r in trimmed_mean(df, ["g", "dimension"]).collect()}
    for g in {r[0] for r in rows}:
        v = np.array([r[2] for r in rows if r[0] == g])
        lo, hi = np.percentile(v, [5, 95])
        kept = v[(v >= lo) & (v <= hi)]
        if len(kept):
            assert got[g] == pytest.approx(kept.mean())
        else:
            assert g not in got


def _two_stations(spark, nan=False):
    b = Builder()
    b.add(1, T, 13, {3: 12.5, 5: 31.0})
    b.add(2, T, 13, {3: float("nan") if nan else 13.5, 5: 44.0, 6: 71.0})
    stations = [(1, "attic", "4.2", "a", T, 1, 1), (2, "yard", "4.1", "y", T, 1, 1)]
    return network(spark, stations, b.measurements, b.values)


def test_city_current_two_stations_keep_only_single_value_dimension(spark):
    rows = city_current(_two_stations(spark), as_of=T, lookback="1 hour").collect()
    assert [(r.city_slug, r.dimension, r.value, r.value_count, r.station_count) for r in rows] == [
        ("maribor", 6, 71.0, 1, 1)]
    counts = {r.city_slug: r.stations for r in city_station_counts(_two_stations(spark)).collect()}
    assert counts == {"maribor": 2, "bergen": 0}


def test_city_current_blacklist_removes_first(spark):
    rows = city_current(_two_stations(spark), as_of=T, blacklist=["yard"]).collect()
    assert sorted((r.dimension, r.value) for r in rows) == [(3, 12.5), (5, 31.0)]


def test_bounds_replace_only_the_named_dimension(spark):
    readings = spark.createDataFrame([(3, -1.0), (3, 5.0), (7, 90.0), (7, 20.0)], "dimension int, value double")
    assert {tuple(r) for r in plausible(readings, {7: (-40, 60)}).collect()} == {(3, 5.0), (7, 20.0)}


def test_daily_coverage_longest_gap(spark):
    from sensorlake.operators.quality import station_daily_coverage
    b = Builder()
    times = [dt.datetime(2024, 1, 30, 0, 0), dt.datetime(2024, 1, 30, 0, 5), dt.datetime(2024, 1, 30, 2, 5),
             dt.datetime(2024, 1, 31, 23, 59)]
    for t in times:
        b.add(1, t, 13, {3: 1.0})
    b.add(1, dt.datetime(2024, 1, 30, 1, 0), 13, {3: 1.0}, calibration=True)
    net = network(spark, [(1, "a", "1", "k", T, 1, 1)], b.measurements, b.values)
    got = {r.date.day: (r.measurements, r.longest_gap_s) for r in station_daily_coverage(net).collect()}
    assert got == {30: (3, 7200.0), 31: (1, None)}
