"""Repairs and histories on small networks, with results worked out by hand."""

import datetime as dt
import os

from helpers import Builder, T, network

from sensorlake.operators.history import station_location_history
from sensorlake.operators.repairs import merge_duplicate_locations, remove_duplicate_measurements
from sensorlake.operators.statistics import statistics_snapshot
from sensorlake.plans.dated import replace_dates
from sensorlake.plans.late_hours import hourly_means, packet_readings, read_hours, repair_late_hours
from sensorlake.session import job_dir

HOUR = dt.timedelta(hours=1)


def test_repeated_places_become_one(spark):
    places = [(1, 1.0, 2.0, None, None, None), (2, 1.0, 2.0, None, None, 9), (3, 1.0, 2.0, None, 5, 8), (4, 1.0, 2.0, 0.0, None, None),
              (5, 1.0, 2.0, -0.0, None, 7), (6, None, 2.0, None, 5, 8), (7, None, 2.0, None, 5, 8)]
    b = Builder()
    for place in (1, 3, 3, 5):
        b.add(1, T, 13, {3: 1.0}, location_id=place)
    net = network(spark, [(1, "a", None, None, T, 1, 3), (2, "b", None, None, T, 1, None)], b.measurements, b.values,
                  geo={"countries": [], "cities": [], "locations": places})
    report, fixed = merge_duplicate_locations(net)
    assert sorted(map(tuple, report.collect())) == [(2, 1, 0, 0, 5, 8), (3, 1, 1, 2, 5, 8), (5, 4, 0, 1, None, 7)]
    assert sorted((r.location_id, r.city_id, r.country_id) for r in fixed.locations.collect()) == [(1, 5, 8), (4, None, 7), (6, 5, 8), (7, 5, 8)]
    assert sorted(r.location_id for r in fixed.measurements.collect()) == [1, 1, 1, 4]
    assert {r.station_id: r.location_id for r in fixed.stations.collect()} == {1: 1, 2: None}
    assert merge_duplicate_locations(fixed)[0].count() == 0


def test_repeated_measurements_go_with_their_values(spark):
    b = Builder()
    late = b.add(1, T, None, {3: 1.0, 5: 2.0}, received=T + HOUR)
    first = b.add(1, T, None, {}, received=T)
    channel = b.add(1, T, None, {3: 4.0}, calibration=True)
    again = b.add(1, T, None, {3: 5.0}, calibration=True, received=T)
    b.measurements += [(50, None, None, 13, 1, 1, False), (51, None, None, 13, 1, 1, False)]
    report, fixed = remove_duplicate_measurements(network(spark, [], b.measurements, b.values))
    assert sorted(map(tuple, report.collect())) == [(late, first, 2), (again, channel, 1)]
    assert sorted(r.measurement_id for r in fixed.measurements.collect()) == [first, channel, 50, 51]
    assert [r.value for r in fixed.values.collect()] == [4.0]
    assert remove_duplicate_measurements(fixed)[0].count() == 0


def test_stays_join_over_days_and_a_return_is_a_new_stay(spark):
    b = Builder()
    for hours, place in ((0, 1), (1, 1), (30, 1), (31, 2), (60, 2), (61, 1), (90, 1), (91, None)):
        b.add(1, T + hours * HOUR, 13, {}, location_id=place)
    rows = station_location_history(network(spark, [(1, "a", None, None, T, 1, 1)], b.measurements, b.values)).orderBy("stay").collect()
    assert [(r.stay, r.location_id, (r.first_time - T) / HOUR, (r.last_time - T) / HOUR, r.measurements) for r in rows] == [
        (1, 1, 0, 30, 3), (2, 2, 31, 60, 2), (3, 1, 61, 90, 2)]


def packet(i, received, time, values):
    body = ('{"station": {"time": "%s", "device": "D", "firmware": "1", "apikey": "k", "location": {"lat": 1, "lon": 2}}, '
            '"sensors": {"1": {"type": 13, "data": {%s}}}}' % (time.isoformat(), values))
    return i, received, "/v1/station/data", body


def test_late_readings_repair_their_hours_only(spark):
    rows = [packet(1, T, T, '"3": 2'), packet(2, T + 5 * HOUR, T, '"3": 99, "3": 4'), packet(3, T + HOUR, T + HOUR, '"3": 7'),
            packet(4, T, T + 40 * HOUR, '"3": 1')]  # of a repeated key the last value counts
    readings = packet_readings(spark.createDataFrame(rows, "packet_id long, received_at timestamp, endpoint string, body string"))
    path = job_dir(spark, "test_hours")
    replace_dates(hourly_means(readings.filter("not late")), path)
    for _ in range(2):
        assert [tuple(r)[2:] for r in repair_late_hours(readings, path).collect()] == [(3, 3.0, 2, 1)]
        assert sorted((r.hour, r.value, r.value_count) for r in read_hours(spark, path).collect()) == [
            (T, 3.0, 2), (T + HOUR, 7.0, 1), (T + 40 * HOUR, 1.0, 1)]


def test_countries_without_a_name_are_counted(spark):
    geo = {"countries": [(1, None, None, None)], "cities": [(1, "x", None, None, 1, None, None)], "locations": [(1, 1.0, 1.0, None, 1, 1)]}
    row = statistics_snapshot(network(spark, [(1, "a", None, None, T, 1, 1)], geo=geo), T).first()
    assert row.distribution.by_country == {"unknown": 1}
