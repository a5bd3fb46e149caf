import pytest
from pyspark.sql import functions as F

from sensorlake.operators import statistics as st
from sensorlake.plans.refresh import read_summary, refresh_summaries
from sensorlake.session import job_dir

from helpers import T, network, statistics_fixture


def test_fixture_counts(spark):
    net = statistics_fixture(spark)
    t = st.network_totals(net).first()
    assert (t.countries, t.cities, t.locations, t.stations, t.measurements, t.calibration_measurements,
            t["values"], t.status_entries) == (2, 2, 2, 4, 6, 2, 10, 4)
    a = st.active_station_counts(net, as_of=T).first()
    assert (a.active_1h, a.active_24h, a.active_7d, a.active_30d) == (2, 2, 3, 4)
    f = st.measurement_timeframes(net, as_of=T).first()
    assert (f.last_24h, f.last_7d, f.last_30d) == (2, 4, 6)
    assert {r.source: r.stations for r in st.stations_by_source(net).collect()} == {1: 2, 2: 1, 3: 1}
    assert {r.country: r.stations for r in st.stations_by_country(net).collect()} == {"Slovenia": 1, "Norway": 3}
    models = {(r.channel, r.model_name): r.measurements for r in st.sensor_model_counts(net).collect()}
    assert models == {("regular", "SDS011"): 4, ("regular", "BME280"): 2, ("calibration", "SDS011"): 2}
    assert {r.level_key: r.entries for r in st.status_by_level(net).collect()} == {"level_1": 2, "level_3": 1, None: 1}
    dims = {r.dimension: r for r in st.dimension_statistics(net).collect()}
    assert dims[3]["count"] == 5 and dims[3].mean == pytest.approx(9.8) and (dims[3].min, dims[3].max) == (6.0, 16.0)
    assert dims[7]["count"] == 2 and dims[7].mean == pytest.approx(3.0) and dims[3].name == "PM2.5"


def test_empty_network(spark):
    net = network(spark, geo={"countries": [], "cities": [], "locations": []})
    t = st.network_totals(net).first()
    assert t.stations == 0 and t["values"] == 0 and t.earliest_measurement is None
    assert st.dimension_statistics(net).count() == 0
    snap = st.statistics_snapshot(net, as_of=T).first()
    assert snap.totals.measurements == 0 and snap.dimensions == [] and snap.data_coverage.earliest is None


def test_blacklist_correction_equals_filter_then_count(spark):
    net = statistics_fixture(spark)
    bl = spark.createDataFrame([("roof",)], "device string")
    corrected = {(r.metric, r.source): r.value for r in st.blacklist_corrected_statistics(net, bl, T).collect()}
    t = st.network_totals(net, ["roof"]).first()
    assert corrected[("stations", None)] == t.stations == 3
    assert corrected[("measurements", None)] == t.measurements == 4
    assert corrected[("values", None)] == t["values"]
    assert corrected[("status_entries", None)] == t.status_entries == 3
    a = st.active_station_counts(net, T, ["roof"]).first()
    assert corrected[("active_1h", None)] == a.active_1h == 1
    assert corrected[("source", 1)] == 2 and corrected[("source", 3)] == 1
    empty = spark.createDataFrame([], "device string")
    plain = {(r.metric, r.source): r.value for r in st.blacklist_corrected_statistics(net, empty, T).collect()}
    assert plain[("stations", None)] == 4 and plain[("source", 1)] == 2


def test_top_cities_and_summary(spark):
    net = statistics_fixture(spark)
    top = [(r.rank, r.city, r.stations) for r in st.top_cities(net, n=1).collect()]
    assert top == [(1, "Bergen", 3)]
    summary = {r.device: r.measurements for r in st.station_summary(net).collect()}
    assert summary == {"bridge": 1, "garden": 1, "roof": 2, "school": 2}


def test_refresh_publishes_one_version(spark):
    net = statistics_fixture(spark)
    path = job_dir(spark, "test_refresh")
    first = {r.summary: r.rows for r in refresh_summaries(net, path, as_of=T).collect()}
    again = {r.summary: r.rows for r in refresh_summaries(net, path, as_of=T).collect()}
    assert first == again and first["station_summary"] == 4 and len(first) == 12
    assert read_summary(spark, path, "totals").first().stations == 4
