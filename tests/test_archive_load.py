import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators.archive_load import archive_file_batches, archive_measurements, import_archive_files, match_archive, merge_archive_batches
from sensorlake.sources.archive import read_archive_csv

from helpers import T, Builder, network

HEADER = "sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2\n"


def _inputs(spark):
    # Made-up archive files: a stored reading, a new one that both files hold, an unknown place and an unknown model.
    b = Builder()
    b.add(21, dt.datetime(2024, 1, 30, 10), 13, {3: 1.0})
    stations = [(22, "later", None, None, T, 3, 1), (21, "first", None, None, T, 3, 1)]
    one = HEADER + "5;SDS011;9;46.5547;15.6459;2024-01-30T10:00:00;18;9\n5;sds011;9;46.5547;15.6459;2024-01-30T11:00:00;20;10\n" \
        "5;SDS011;9;1.5;1.5;2024-01-30T11:00:00;20;10\n5;NOPE;9;46.5547;15.6459;2024-01-30T11:00:00;20;10\n"
    two = HEADER + "5;SDS011;9;46.5547;15.6459;2024-01-30T11:00:00;99;99\n"
    files = spark.createDataFrame([(1, "d/a.csv", T, one), (2, "d/b.csv", T, two)], "file_id long, path string, fetched_at timestamp, content string")
    return files, network(spark, stations, b.measurements, b.values)


def test_archive_rows_match_one_by_one(spark):
    files, net = _inputs(spark)
    rows = {(r.path, r.line): (r.station_id, r.sensor_model, r.matched, r.reason) for r in match_archive(read_archive_csv(files), net).collect()}
    assert rows == {("d/a.csv", 1): (21, 13, True, None), ("d/a.csv", 2): (21, 13, True, None), ("d/a.csv", 3): (None, 13, False, "no_station"),
                    ("d/a.csv", 4): (21, None, False, "unknown_model"), ("d/b.csv", 1): (21, 13, True, None)}


def test_archive_import_adds_each_reading_once(spark):
    files, net = _inputs(spark)
    row, = import_archive_files(files, net).collect()
    assert (row.device, row.time_measured, row.sensor_model, row.location_id) == ("first", dt.datetime(2024, 1, 30, 11), 13, 1)
    assert sorted(map(tuple, row["values"])) == [(3, 10.0), (5, 20.0)]
    measurements, values = archive_file_batches(archive_measurements(files, net)[0])
    lost = values.withColumn("local_measurement_id", F.lit(99).cast("long"))
    merged = merge_archive_batches(measurements, values.unionByName(lost)).collect()
    assert len(merged) == 2 and len({r.measurement_id for r in merged}) == 1
