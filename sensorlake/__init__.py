"""Spark-native analytics for air-quality sensor networks.

Every operator is a function from DataFrames to a DataFrame, built on Spark's
public DataFrame and Structured Streaming APIs. The stored network (countries,
cities, locations, stations, measurements, measurement values and station
status) is read as Parquet; raw device packets, community-feed polls, crawled
archive files and the API request log are read as they landed.

Module map:

- ``sensorlake.network``     the stored tables and the reading views over them
- ``sensorlake.functions``   column functions: codes, times, numbers, slugs, geo
- ``sensorlake.sources``     readers and writers: packets, feed, archive, bulk TSV, exports
- ``sensorlake.operators``   filters, joins, latest state, series, city, statistics,
                             ingest, archive load, request-log analytics
- ``sensorlake.plans``       multi-step batch jobs: summary refresh, versioned store
- ``sensorlake.streaming``   Structured Streaming forms of ingest, dedup, state and windows
"""

from sensorlake.network import AS_OF, Network

__all__ = ["AS_OF", "Network"]
