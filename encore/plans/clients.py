"""Reports on client apps: which agent family and version a session or an event belongs to.

Client apps report their starts; a session can have several, for instance after
an update. Repeated reports of one start change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.operators.quantiles import exact_quantiles
from encore.operators.totals import share
from encore.plans.events import unique_events
from encore.plans.sessions import session_summary
from encore.sources.tables import listen_log, read_table


def session_length_by_agent(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Session durations per agent family and app version: exact quantiles, beside the family's median.

    A session belongs to the client of its first start; sessions without one
    are a group of their own.
    """
    first = starts.groupBy(F.col("sessionId").alias("session_id")).agg(F.min(F.struct("ts", "agentFamily", "appVersion")).alias("_s"))
    clients = first.select("session_id", F.col("_s.agentFamily").alias("agent_family"), F.col("_s.appVersion").alias("app_version"))
    lasted = session_summary(log).select("session_id", "duration_ms").join(clients, "session_id", "left")
    minute = F.floor(F.col("duration_ms") / 60_000)
    versions = exact_quantiles(lasted, ["agent_family", "app_version"], "duration_ms", {"p10_ms": 10, "median_ms": 50, "p90_ms": 90}, minute)
    families = exact_quantiles(lasted, ["agent_family"], "duration_ms", {"family_median_ms": 50}, minute)
    families = families.select(F.col("agent_family").alias("_family"), "family_median_ms")
    return versions.join(families, F.col("agent_family").eqNullSafe(F.col("_family"))).select(
        "agent_family", "app_version", F.col("n").alias("sessions"), "p10_ms", "median_ms", "p90_ms", "family_median_ms")


def release_health(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Sessions, events and errors per day and app version, with the version's share of its family's events.

    An event belongs to the latest start of its session up to then, so an
    update within a session counts from that moment on.
    """
    order = Window.partitionBy("_session").orderBy("_from")
    one = starts.groupBy(F.col("sessionId").alias("_session"), F.col("ts").alias("_from")).agg(F.min(F.struct("agentFamily", "appVersion")).alias("_c"))
    spans = one.withColumn("_to", F.lead("_from").over(order))
    ev = unique_events(log).select("sessionId", "ts", "status")
    meets = (ev["sessionId"] == spans["_session"]) & (ev["ts"] >= spans["_from"]) & (spans["_to"].isNull() | (ev["ts"] < spans["_to"]))
    # Counted per session first, so that distinct sessions need no second copy of the events.
    per_session = ev.join(spans, meets, "left").groupBy(
        utc_date("ts").alias("day"), F.col("_c.agentFamily").alias("agent_family"), F.col("_c.appVersion").alias("app_version"), "sessionId").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors"))
    versions = per_session.groupBy("day", "agent_family", "app_version").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"), F.sum("errors").alias("errors"))
    families = versions.groupBy(F.col("day").alias("_day"), F.col("agent_family").alias("_family")).agg(F.sum("events").alias("_all"))
    out = versions.join(families, (F.col("day") == F.col("_day")) & F.col("agent_family").eqNullSafe(F.col("_family")))
    return out.select("day", "agent_family", "app_version", "sessions", "events", "errors",
                      share("errors", "events").alias("error_rate"), share("events", "_all").alias("family_share"))


# Runners over a data folder.

def run_session_length_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return session_length_by_agent(listen_log(spark, root), read_table(spark, root, "client_starts"))


def run_release_health(spark: SparkSession, root: str) -> DataFrame:
    return release_health(listen_log(spark, root), read_table(spark, root, "client_starts"))


# DuckDB statements over the views listen_log and client_starts.

SESSION_LENGTH_BY_AGENT_SQL = """WITH s AS (SELECT sessionId, max(ts) - min(ts) AS d FROM listen_log GROUP BY 1),
c AS (SELECT sessionId, agentFamily AS f, appVersion AS v FROM client_starts
  QUALIFY row_number() OVER (PARTITION BY sessionId ORDER BY ts) = 1),
j AS (SELECT f, v, d, row_number() OVER (PARTITION BY f, v ORDER BY d) AS r, count(*) OVER (PARTITION BY f, v) AS n,
  row_number() OVER (PARTITION BY f ORDER BY d) AS fr, count(*) OVER (PARTITION BY f) AS fn FROM s LEFT JOIN c USING (sessionId)),
m AS (SELECT f, min(d) FILTER (WHERE 2 * fr >= fn) AS family_median_ms FROM j GROUP BY 1)
SELECT j.f AS agent_family, v AS app_version, count(*) AS sessions, min(d) FILTER (WHERE 10 * r >= n) AS p10_ms,
  min(d) FILTER (WHERE 2 * r >= n) AS median_ms, min(d) FILTER (WHERE 10 * r >= 9 * n) AS p90_ms, any_value(family_median_ms)
FROM j JOIN m ON j.f IS NOT DISTINCT FROM m.f GROUP BY 1, 2"""

RELEASE_HEALTH_SQL = """WITH e AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_log),
c AS (SELECT DISTINCT sessionId AS s, ts AS t, agentFamily, appVersion FROM client_starts),
j AS (SELECT CAST(make_timestamp(e.ts // 1000 * 1000000) AS DATE) AS day, agentFamily AS f, appVersion AS v, sessionId, status
  FROM e ASOF LEFT JOIN c ON e.sessionId = c.s AND e.ts >= c.t),
g AS (SELECT day, f, v, count(DISTINCT sessionId) AS sessions, count(*) AS events, count(*) FILTER (WHERE status >= 400) AS errors FROM j GROUP BY ALL)
SELECT *, errors / events, events / sum(events) OVER (PARTITION BY day, f) FROM g"""
