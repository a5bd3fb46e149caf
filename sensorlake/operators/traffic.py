"""API request-log analytics: counts, areas, sliding rates, latency quantiles, top endpoints.

Rows shipped twice carry the same ``request_id``; every query drops such
copies first (one shuffle on the id, which is never skewed) and then
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.network import read_table, ts_lit

AREAS = ("station", "city", "statistics", "health", "monitor", "metrics")
LATENCY_BUCKETS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0)
LATENCY_PROBS = (0.5, 0.95, 0.99)


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per request id."""
    return log.dropDuplicates(["request_id"])


def display_path(path: Column) -> Column:
    """The path with one leading '/v1' removed ('/' if nothing is left)."""
    rest = F.regexp_replace(path, "^/v1(?=/|$)", "")
    return F.when(rest == "", F.lit("/")).otherwise(rest)


def area(handler: Column) -> Column:
    """First route segment of the handler among the known areas, else 'other'."""
    first = F.regexp_extract(handler, "^/([^/]*)", 1)
    return F.when(first.isin(*AREAS), first).otherwise(F.lit("other"))


def request_counts(log: DataFrame) -> DataFrame:
    """Requests in total, by path and by status, without probes and the version prefix.

    A single grouping-sets aggregate computes all three groupings in one pass.
    """
    r = unique_requests(log).select(display_path(F.col("path")).alias("p"), "status")
    r = r.filter(~(F.col("p").startswith("/monitor") | F.col("p").startswith("/metrics")
                   | F.col("p").startswith("/health")))
    g = r.groupingSets([[], ["p"], ["status"]], "p", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("_gid"))
    grouping = F.when(F.col("_gid") == 3, F.lit("total")).when(F.col("_gid") == 1, F.lit("path")) \
        .otherwise(F.lit("status"))
    return g.select(grouping.alias("grouping"), F.col("p").alias("path"), "status", "requests")


def run_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return request_counts(read_table(spark, root, "request_log"))


def requests_by_area(log: DataFrame) -> DataFrame:
    """Requests by area, method and status class, without metric, health and monitor probes."""
    r = unique_requests(log)
    r = r.filter(~((F.col("path") == "/metrics") | (F.col("path") == "/health/simple")
                   | F.col("path").startswith("/monitor")))
    cls = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    return r.groupBy(area(F.col("handler")).alias("area"), "method", cls.alias("status_class")) \
        .agg(F.count(F.lit(1)).alias("requests"))


def run_requests_by_area(spark: SparkSession, root: str) -> DataFrame:
    return requests_by_area(read_table(spark, root, "request_log"))


def _group_column(by: str | None) -> Column:
    if by is None or by == "none":
        return F.lit(None).cast("string")
    if by == "area":
        return area(F.col("handler"))
    if by in ("handler", "method", "status"):
        return F.col(by).cast("string")
    raise ValueError("by must be none, handler, area, method or status")


def _seconds(duration: str) -> int:
    n, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(n) * scale


def request_rates(log: DataFrame, by: str | None = None, window: str = "5 minutes",
                  slide: str = "30 seconds", errors_only: bool = False, dedup: bool = True) -> DataFrame:
    """Requests per second in sliding windows aligned to the epoch, in total or per group."""
    r = unique_requests(log) if dedup else log
    if errors_only:
        r = r.filter((F.col("status") >= 400) & (F.col("status") <= 599))
    w = F.window("ts", window, slide)
    counts = r.groupBy(w.alias("w"), _group_column(by).alias("group")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "group",
                         (F.col("n") / F.lit(float(_seconds(window)))).alias("rate"))


def run_request_rates(spark: SparkSession, root: str) -> DataFrame:
    return request_rates(read_table(spark, root, "request_log"))


def latency_quantiles(log: DataFrame, by: str | None = None, probs=LATENCY_PROBS,
                      buckets=LATENCY_BUCKETS, window: str = "5 minutes") -> DataFrame:
    """Latency quantiles per tumbling window, interpolated within histogram buckets.

    Per (window, group) the requests are counted per bucket (``duration <=
    upper bound``, with a final infinite bucket) in one aggregate; the
    quantile of each probability is then found by walking the cumulative
    counts, all in unrolled column expressions.
    """
    bounds = [float(b) for b in buckets]
    nb = len(bounds) + 1
    r = unique_requests(log)
    d = F.col("duration_s")
    idx = F.lit(nb - 1)
    for i in reversed(range(len(bounds))):
        idx = F.when(d <= F.lit(bounds[i]), F.lit(i)).otherwise(idx)
    grp = F.lit(None).cast("string") if by is None or by == "none" else F.col(by).cast("string")
    agg = r.groupBy(F.window("ts", window).alias("w"), grp.alias("group")).agg(
        *[F.count_if(idx == i).alias(f"c{i}") for i in range(nb)])
    cum = []
    running = F.lit(0).cast("long")
    for i in range(nb):
        running = running + F.col(f"c{i}")
        cum.append(running)
    total = cum[-1]
    rows = agg.select(F.col("w.start").alias("window_start"), "group",
                      *[c.alias(f"k{i}") for i, c in enumerate(cum)], *[F.col(f"c{i}") for i in range(nb)],
                      F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
    rank = F.col("prob") * F.col(f"k{nb - 1}")
    top_finite = F.lit(bounds[-1]) if bounds else F.lit(None).cast("double")
    value = top_finite
    for i in reversed(range(nb)):
        if i == nb - 1:
            here = top_finite
        else:
            lower = F.lit(0.0) if i == 0 else F.lit(bounds[i - 1])
            upper = F.lit(bounds[i])
            before = F.lit(0).cast("long") if i == 0 else F.col(f"k{i - 1}")
            frac = F.when(F.col(f"c{i}") > 0, (rank - before) / F.col(f"c{i}")).otherwise(F.lit(1.0))
            here = lower + (upper - lower) * frac
        value = F.when(F.col(f"k{i}") >= rank, here).otherwise(value)
    return rows.filter(F.col(f"k{nb - 1}") > 0).select("window_start", "group", "prob",
                                                       value.alias("seconds"))


def run_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return latency_quantiles(read_table(spark, root, "request_log"))


def top_endpoints(log: DataFrame, start=None, end=None, by: str = "handler", n: int = 25) -> DataFrame:
    """The ``n`` most requested handlers (or paths) in [start, end).

    Copies of a request share its time, so the range is applied at the scan, before they are dropped.
    """
    if by not in ("handler", "path"):
        raise ValueError("by must be 'handler' or 'path'")
    if start is not None:
        log = log.filter(F.col("ts") >= ts_lit(start))
    if end is not None:
        log = log.filter(F.col("ts") < ts_lit(end))
    c = unique_requests(log).groupBy(F.col(by).alias("name")).agg(F.count(F.lit(1)).alias("requests"))
    keys = [F.col("requests").desc(), F.col("name").asc_nulls_last()]
    return c.orderBy(*keys).limit(n).select(
        F.row_number().over(Window.orderBy(*keys)).alias("rank"), "name", "requests")


def run_top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return top_endpoints(read_table(spark, root, "request_log"))


REQUEST_COUNTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id,
         CASE WHEN path LIKE '/v1%' THEN coalesce(nullif(substr(path, 4), ''), '/') ELSE path END AS p,
         status
  FROM request_log
), k AS (
  SELECT * FROM r WHERE NOT (p LIKE '/monitor%' OR p LIKE '/metrics%' OR p LIKE '/health%')
)
SELECT 'total' AS grouping, NULL AS path, NULL::INTEGER AS status, count(*) AS requests FROM k
UNION ALL SELECT 'path', p, NULL, count(*) FROM k GROUP BY p
UNION ALL SELECT 'status', NULL, status, count(*) FROM k GROUP BY status
"""

REQUESTS_BY_AREA_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log)
SELECT CASE WHEN regexp_matches(handler, '^/(station|city|statistics|health|monitor|metrics)(/|$)')
            THEN split_part(handler, '/', 2) ELSE 'other' END AS area,
       method, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class, count(*) AS requests
FROM r WHERE NOT (path = '/metrics' OR path = '/health/simple' OR path LIKE '/monitor%')
GROUP BY 1, 2, 3
"""

TOP_ENDPOINTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
c AS (SELECT handler AS name, count(*) AS requests FROM r GROUP BY 1)
SELECT row_number() OVER (ORDER BY requests DESC, name ASC NULLS LAST) AS rank, name, requests
FROM c ORDER BY rank LIMIT 25
"""

REQUEST_RATES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
w AS (
  SELECT to_timestamp((floor(epoch(ts) / 30) - k) * 30) AS window_start
  FROM r, range(0, 10) AS t(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, NULL::VARCHAR AS "group",
       count(*) / 300.0 AS rate
FROM w GROUP BY window_start
"""
