"""Code tables: dimensions, sensor models, manufacturers, sources, import names.

The tables are literal maps compiled into the plan (``create_map``), so
decoding stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension code -> (name, unit).
DIMENSIONS = {
    1: ("PM0.1", "µg/m³"),
    2: ("PM1.0", "µg/m³"),
    3: ("PM2.5", "µg/m³"),
    4: ("PM4.0", "µg/m³"),
    5: ("PM10.0", "µg/m³"),
    6: ("Humidity", "%"),
    7: ("Temperature", "°C"),
    8: ("VOC Index", "Index"),
    9: ("NOx Index", "Index"),
    10: ("Pressure", "hPa"),
    11: ("CO2", "ppm"),
    12: ("Ozone (O3)", "ppb"),
    13: ("Air Quality Index (AQI)", "Index"),
    14: ("Gas Resistance", "Ω"),
    15: ("Total VOC", "ppb"),
    16: ("Nitrogen Dioxide (NO2)", "ppb"),
    17: ("SGP40 Raw Gas", "Ω"),
    18: ("SGP40 Adjusted Gas", "Ω"),
}
UNKNOWN_DIMENSION = "Unknown"

# Sensor model code -> name.
SENSOR_MODELS = {
    1: "SEN5X", 2: "BMP280", 3: "BME280", 4: "BME680", 5: "SCD4X", 6: "AHT20",
    7: "SHT30", 8: "SHT31", 9: "AGS02MA", 10: "SHT4X", 11: "SGP40", 12: "DHT22",
    13: "SDS011", 14: "SHT35", 15: "SPS30", 16: "PMS5003", 17: "PMS7003",
}
UNKNOWN_SENSOR = "Unknown Sensor"

# Sensor model code -> manufacturer.
MANUFACTURERS = {
    1: "Sensirion", 2: "Bosch Sensortec", 3: "Bosch Sensortec", 4: "Bosch Sensortec",
    5: "Sensirion", 6: "ASAIR", 7: "Sensirion", 8: "Sensirion", 9: "ASAIR",
    10: "Sensirion", 11: "Sensirion", 12: "ASAIR", 13: "Nova Fitness", 14: "Sensirion",
    15: "Sensirion", 16: "Plantower", 17: "Plantower",
}

# Community-feed and archive column names -> dimension code. Note P1 is PM10
# and P10 is PM1.0 in this naming.
IMPORT_NAMES = {
    "P01": 1, "P10": 2, "P2": 3, "P4": 4, "P1": 5, "humidity": 6, "temperature": 7,
    "pressure": 10, "co2_ppm": 11, "ozone_ppb": 12, "tvoc": 15, "no2_ppb": 16,
}

# Data source code -> label.
SOURCES = {1: "own network", 2: "own network over LoRaWAN", 3: "community feed"}
UNKNOWN_SOURCE = "Unknown"

# Plausibility bounds (exclusive) per dimension; other dimensions are unbounded.
PLAUSIBLE_BOUNDS = {3: (0.0, 999.0)}

# Seconds a measurement counts as current, and the trim fractions.
FRESH_MINUTES = 20
CITY_TRIM_ALPHA = 0.1
MASK_ALPHA = 0.01


def literal_map(mapping: dict) -> Column:
    """A literal map column from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def dimension_name(code: Column) -> Column:
    names = {k: v[0] for k, v in DIMENSIONS.items()}
    return F.coalesce(F.try_element_at(literal_map(names), code), F.lit(UNKNOWN_DIMENSION))


def dimension_unit(code: Column) -> Column:
    units = {k: v[1] for k, v in DIMENSIONS.items()}
    return F.coalesce(F.try_element_at(literal_map(units), code), F.lit(UNKNOWN_DIMENSION))


def model_name(code: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(SENSOR_MODELS), code), F.lit(UNKNOWN_SENSOR))


def model_manufacturer(code: Column) -> Column:
    return F.try_element_at(literal_map(MANUFACTURERS), code)


def model_code(name: Column) -> Column:
    """Sensor model code from its name, case-insensitively; null if unknown."""
    codes = {v: k for k, v in SENSOR_MODELS.items()}
    return F.try_element_at(literal_map(codes), F.upper(name))


def model_code_exact(name: Column) -> Column:
    """Sensor model code from its exact upper-case name; null if unknown."""
    codes = {v: k for k, v in SENSOR_MODELS.items()}
    return F.try_element_at(literal_map(codes), name)


def import_dimension(name: Column) -> Column:
    """Dimension code for a feed or archive column name; null if unknown."""
    return F.try_element_at(literal_map(IMPORT_NAMES), name)


def source_label(code: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(SOURCES), code), F.lit(UNKNOWN_SOURCE))


def decode_codes(measurements: DataFrame, values: DataFrame) -> DataFrame:
    """Every distinct dimension and sensor model code in the data, decoded.

    Columns: kind, code, name, unit, manufacturer. Unknown codes (and null)
    get the fallback labels.
    """
    dims = values.select(F.col("dimension").alias("code")).distinct().select(
        F.lit("dimension").alias("kind"), "code",
        dimension_name(F.col("code")).alias("name"),
        dimension_unit(F.col("code")).alias("unit"),
        F.lit(None).cast("string").alias("manufacturer"),
    )
    models = measurements.select(F.col("sensor_model").alias("code")).distinct().select(
        F.lit("sensor_model").alias("kind"), "code",
        model_name(F.col("code")).alias("name"),
        F.lit(None).cast("string").alias("unit"),
        model_manufacturer(F.col("code")).alias("manufacturer"),
    )
    return dims.unionByName(models)


def run_decode_codes(spark, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return decode_codes(read_table(spark, root, "measurements"), read_table(spark, root, "measurement_values"))


DECODE_CODES_SQL = """
WITH d AS (SELECT DISTINCT dimension AS code FROM measurement_values),
m AS (SELECT DISTINCT sensor_model AS code FROM measurements)
SELECT 'dimension' AS kind, code,
  CASE code WHEN 1 THEN 'PM0.1' WHEN 2 THEN 'PM1.0' WHEN 3 THEN 'PM2.5' WHEN 4 THEN 'PM4.0'
    WHEN 5 THEN 'PM10.0' WHEN 6 THEN 'Humidity' WHEN 7 THEN 'Temperature' WHEN 8 THEN 'VOC Index'
    WHEN 9 THEN 'NOx Index' WHEN 10 THEN 'Pressure' WHEN 11 THEN 'CO2' WHEN 12 THEN 'Ozone (O3)'
    WHEN 13 THEN 'Air Quality Index (AQI)' WHEN 14 THEN 'Gas Resistance' WHEN 15 THEN 'Total VOC'
    WHEN 16 THEN 'Nitrogen Dioxide (NO2)' WHEN 17 THEN 'SGP40 Raw Gas' WHEN 18 THEN 'SGP40 Adjusted Gas'
    ELSE 'Unknown' END AS name,
  CASE WHEN code BETWEEN 1 AND 5 THEN 'µg/m³' WHEN code = 6 THEN '%' WHEN code = 7 THEN '°C'
    WHEN code IN (8, 9, 13) THEN 'Index' WHEN code = 10 THEN 'hPa' WHEN code = 11 THEN 'ppm'
    WHEN code IN (12, 15, 16) THEN 'ppb' WHEN code IN (14, 17, 18) THEN 'Ω' ELSE 'Unknown' END AS unit,
  NULL::VARCHAR AS manufacturer
FROM d
UNION ALL
SELECT 'sensor_model', code,
  CASE code WHEN 1 THEN 'SEN5X' WHEN 2 THEN 'BMP280' WHEN 3 THEN 'BME280' WHEN 4 THEN 'BME680'
    WHEN 5 THEN 'SCD4X' WHEN 6 THEN 'AHT20' WHEN 7 THEN 'SHT30' WHEN 8 THEN 'SHT31' WHEN 9 THEN 'AGS02MA'
    WHEN 10 THEN 'SHT4X' WHEN 11 THEN 'SGP40' WHEN 12 THEN 'DHT22' WHEN 13 THEN 'SDS011' WHEN 14 THEN 'SHT35'
    WHEN 15 THEN 'SPS30' WHEN 16 THEN 'PMS5003' WHEN 17 THEN 'PMS7003' ELSE 'Unknown Sensor' END,
  NULL::VARCHAR,
  CASE WHEN code IN (1, 5, 7, 8, 10, 11, 14, 15) THEN 'Sensirion' WHEN code IN (2, 3, 4) THEN 'Bosch Sensortec'
    WHEN code IN (6, 9, 12) THEN 'ASAIR' WHEN code = 13 THEN 'Nova Fitness' WHEN code IN (16, 17) THEN 'Plantower'
    END
FROM m
"""
