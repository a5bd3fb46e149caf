"""Small hand-built networks for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from sensorlake.network import Network

T = dt.datetime(2024, 1, 31, 0, 0, 0)

SCHEMAS = {
    "countries": "country_id long, name string, slug string, code string",
    "cities": "city_id long, name string, slug string, tz string, country_id long, lat double, lon double",
    "locations": "location_id long, lat double, lon double, height double, city_id long, country_id long",
    "stations": "station_id long, device string, firmware string, apikey string, last_active timestamp, "
                "source int, location_id long",
    "measurements": "measurement_id long, time_received timestamp, time_measured timestamp, sensor_model int, "
                    "location_id long, station_id long, is_calibration boolean",
    "measurement_values": "value_id long, dimension int, value double, measurement_id long, "
                          "calibration_measurement_id long",
    "station_status": "status_id long, station_id long, timestamp timestamp, level int, message string",
}

GEO = {
    "countries": [(1, "Slovenia", "slovenia", "SI"), (2, "Norway", "norway", "NO")],
    "cities": [(1, "Maribor", "maribor", "Europe/Ljubljana", 1, 46.5547, 15.6459),
               (2, "Bergen", "bergen", "Europe/Oslo", 2, 60.3929, 5.3242)],
    "locations": [(1, 46.5547, 15.6459, 275.0, 1, 1), (2, 60.3929, 5.3242, 12.0, 2, 2)],
}


def network(spark, stations=(), measurements=(), values=(), status=(), geo=None) -> Network:
    """A network from row tuples in the stored schemas."""
    g = GEO if geo is None else geo

    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Network(df("countries", g["countries"]), df("cities", g["cities"]), df("locations", g["locations"]),
                   df("stations", stations), df("measurements", measurements), df("measurement_values", values),
                   df("station_status", status))


class Builder:
    """Accumulates measurements with values; ids are assigned in order."""

    def __init__(self):
        self.measurements = []
        self.values = []

    def add(self, station_id, time, model, vals, calibration=False, location_id=1, received=None):
        mid = len(self.measurements) + 1
        self.measurements.append((mid, received or time, time, model, location_id, station_id, calibration))
        for dim, v in vals.items() if isinstance(vals, dict) else vals:
            vid = len(self.values) + 1
            self.values.append((vid, dim, v, None if calibration else mid, mid if calibration else None))
        return mid


def statistics_fixture(spark) -> Network:
    """Four stations, one of them in Maribor: two active now, one last week and one last month."""
    minute, day = dt.timedelta(minutes=1), dt.timedelta(days=1)
    stations = [(11, "bridge", None, None, T - 20 * day, 3, 2), (12, "garden", "3.1", "g", T - 50 * minute, 1, 1),
                (13, "roof", "3.2", "r", T - 10 * minute, 2, 2), (14, "school", "2.9", "s", T - 6 * day, 1, 2)]
    b = Builder()
    b.add(13, T - 20 * minute, 13, {3: 8.0, 5: 11.0}, location_id=2)
    b.add(13, T - 3 * day, 13, {3: 6.0}, location_id=2)
    b.add(12, T - 50 * minute, 3, {7: 4.5})
    b.add(14, T - 6 * day, 3, {3: 10.0, 7: 1.5}, location_id=2)
    b.add(14, T - 25 * day, 13, {5: 30.0}, location_id=2)
    b.add(11, T - 20 * day, 13, {3: 16.0}, location_id=2)
    b.add(12, T - 120 * minute, 13, {3: 9.0}, calibration=True)
    b.add(13, T - 180 * minute, 13, {5: 12.0}, calibration=True, location_id=2)
    status = [(1, 13, T - 60 * minute, 3, "low battery"), (2, 12, T - 2 * day, 1, "started"),
              (3, 12, T - 3 * day, 1, "started"), (4, 11, T - 21 * day, None, "retry")]
    return network(spark, stations, b.measurements, b.values, status)
