"""The daily rollup and the date-partitioned store as the read path."""

import datetime as dt
from dataclasses import replace

from helpers import Builder, network
from pyspark.sql import functions as F

from sensorlake.operators.city import city_current
from sensorlake.plans.dated import replace_dates
from sensorlake.plans.rollup import daily_means, read_daily_rollup, update_daily_rollup
from sensorlake.session import job_dir
from sensorlake.sources.tables import load_network, read_store, store_network, stored_readings

DAY = dt.datetime(2024, 3, 20)
HOUR = dt.timedelta(hours=1)


def stored(spark, net):
    path = job_dir(spark, "test_store")
    store_network(load_network(net), path)
    return read_store(spark, path)


def test_rollup_replaces_changed_dates_only(spark):
    b = Builder()
    b.add(1, DAY + HOUR, 13, {3: 10.0, 5: None})
    b.add(1, DAY + 30 * HOUR, 13, {3: 1.0})
    b.add(2, DAY + 2 * HOUR, 13, {3: 7.0})
    since = DAY + 100 * HOUR
    b.add(1, DAY + 3 * HOUR, 13, {3: 20.0}, received=since)  # late
    b.add(1, since + HOUR, 13, [(3, 5.0), (None, float("nan"))])
    b.measurements.append((99, None, DAY + 4 * HOUR, 13, 1, 3, False))  # no time of receipt: new
    b.values.append((999, 3, 2.0, 99, None))
    nested = stored(spark, network(spark, [], b.measurements, b.values))
    path = job_dir(spark, "test_rollup")
    replace_dates(daily_means(stored_readings(nested.filter(F.col("time_received") < F.lit(since)))), path)
    untouched = {f for f in read_daily_rollup(spark, path).inputFiles() if "date=2024-03-21" in f}
    day, later = DAY.date(), (since + HOUR).date()
    for _ in range(2):
        rows = update_daily_rollup(nested, path, since).collect()
        assert sorted((r.station_id, r.date, r.dimension or 0, str(r.value), r.value_count, r.previous_count) for r in rows) == [
            (1, day, 3, "15.0", 2, 1), (1, later, 0, "nan", 1, 0), (1, later, 3, "5.0", 1, 0), (3, day, 3, "2.0", 1, 0)]
        key = lambda df: sorted(map(str, df.select("station_id", "date", "dimension", "value", "value_count").collect()))
        assert key(read_daily_rollup(spark, path)) == key(daily_means(stored_readings(nested)))
    assert untouched and untouched <= set(read_daily_rollup(spark, path).inputFiles())


def test_city_means_read_the_needed_dates_only(spark):
    b = Builder()
    as_of = DAY + 50 * HOUR
    for i, value in enumerate([1.0, 2.0, 3.0, 4.0, 100.0]):
        b.add(i, as_of - HOUR / 2, 13, {3: value})
        b.add(i, as_of - 40 * HOUR, 13, {3: 50.0})
    net = network(spark, [(i, f"d{i}", None, None, None, 1, 1) for i in range(5)], b.measurements, b.values)
    dated = replace(net, nested=stored(spark, net))
    found = city_current(dated, as_of)
    assert [tuple(r)[1:] for r in found.collect()] == [(3, 3.0, 5, 5)] == [tuple(r)[1:] for r in city_current(net, as_of).collect()]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line and "is_calibration" in line]
    assert filters and all("date" in line.split("PartitionFilters")[1] for line in filters)
    assert city_current(dated, as_of, blacklist=["d4"]).first()["value_count"] == 4
