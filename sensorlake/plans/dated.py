"""Tables stored by date, of which single dates are read and replaced."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_dates(table: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """The rows of these dates; the other partitions are not read."""
    return table.filter(F.col("date").isin(sorted(dates)))


def replace_dates(rows: DataFrame, path: str) -> None:
    """Replace the dates that occur in ``rows`` and leave all others as they are.

    ``rows`` must not read the table at ``path`` itself. A repeated attempt writes the same partitions again.
    """
    rows.repartitionByRange("date", *[c for c in rows.columns if c.endswith("_id")]) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
