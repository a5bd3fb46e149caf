from sensorlake.operators.admin import rotate_station_keys, update_cities

from helpers import T, GEO, SCHEMAS

CHANGES = "change int, slug string, name string, tz string, lat double, lon double, country_code string"


def test_city_changes_in_order(spark):
    cities = spark.createDataFrame(GEO["cities"] + [(3, "Linz", "linz", "Europe/Vienna", 1, 48.3, 14.3)],
                                   SCHEMAS["cities"])
    countries = spark.createDataFrame(GEO["countries"], SCHEMAS["countries"])
    changes = spark.createDataFrame([
        (1, "nowhere", "X", None, None, None, "SI"),
        (2, "maribor", "", None, None, None, "SI"),
        (3, "maribor", "Lent", None, 200.0, 16.0, "SI"),
        (4, "maribor", "Lent", None, 48.2, 16.4, "ZZ"),
        (5, "maribor", "Bergen", None, 48.2, 16.4, "SI"),
        (6, "maribor", "Lent", "Europe/Vienna", 48.2, 16.4, "si"),
        (7, "linz", "Lent", "Europe/Vienna", 48.3, 14.3, "SI"),
        (8, "bergen", "Bergen Mitte", "Europe/Berlin", 52.5, 13.4, "NO"),
    ], CHANGES)
    result, updated = update_cities(cities, countries, changes)
    got = {r.change: (r.accepted, r.reason, r.new_slug) for r in result.collect()}
    assert got == {1: (False, "unknown_city", None), 2: (False, "bad_name", None),
                   3: (False, "bad_coordinates", None), 4: (False, "unknown_country", None),
                   5: (False, "slug_clash", None), 6: (True, None, "lent"), 7: (False, "slug_clash", None),
                   8: (True, None, "bergen-mitte")}
    rows = {r.city_id: (r.name, r.slug) for r in updated.collect()}
    assert rows == {1: ("Lent", "lent"), 2: ("Bergen Mitte", "bergen-mitte"), 3: ("Linz", "linz")}


def test_key_rotation(spark):
    stations = spark.createDataFrame([(1, "a", "1", "old-key-0000000001", T, 1, 1), (2, "b", None, None, T, 3, 1)],
                                     SCHEMAS["stations"])
    # Made-up keys for the test.
    changes = spark.createDataFrame([(1, "a", "new-key-0000000001"), (2, "zz", "new-key-0000000002"),
                                     (3, "b", "short"), (4, "b", None), (5, "a", "new-key-0000000003")],
                                    "change int, device string, new_apikey string")
    result, updated = rotate_station_keys(stations, changes)
    got = {r.change: (r.accepted, r.reason) for r in result.collect()}
    assert got == {1: (True, None), 2: (False, "unknown_device"), 3: (False, "bad_length"),
                   4: (False, "bad_length"), 5: (True, None)}
    keys = {r.device: r.apikey for r in updated.collect()}
    assert keys["a"].startswith("sha256:") and "new-key" not in keys["a"] and keys["b"] is None
    import hashlib
    assert keys["a"] == "sha256:" + hashlib.sha256(b"new-key-0000000003").hexdigest()


def test_slugs_freed_by_earlier_changes_are_free(spark):
    cities = spark.createDataFrame([(i, n, n, None, 1, None, None) for i, n in enumerate(["a", "b", "c"], 1)], SCHEMAS["cities"])
    countries = spark.createDataFrame(GEO["countries"], SCHEMAS["countries"])
    code = GEO["countries"][0][3]
    steps = [("a", "n"), ("n", "m"), ("b", "a"), ("c", "a"), ("c", "b"), ("a", ""), (None, "x"), ("m", "M")]
    changes = spark.createDataFrame([(i, slug, name, None, None, None, code) for i, (slug, name) in enumerate(steps, 1)], CHANGES)
    result, updated = update_cities(cities, countries, changes)
    assert [r.reason for r in result.orderBy("change").collect()] == [None, None, None, "slug_clash", None, "bad_name", "unknown_city", None]
    assert [(r.city_id, r.name, r.slug) for r in updated.orderBy("city_id").collect()] == [(1, "M", "m"), (2, "a", "a"), (3, "b", "b")]
    assert update_cities(cities, countries, changes.limit(0))[0].count() == 0
