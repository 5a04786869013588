"""Jobs over the web gate's request log, block history, address rules and audit logs."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humus.operators import gate as G
from humus.profile import DEFAULT_POLICY
from humus.sources.tables import read_table
from humus.sources.workspace import job_folder

# Reference time of the active-blocks report.
BLOCKS_AS_OF = dt.datetime(2024, 4, 30, 12, 0, 0)


def resolved(spark: SparkSession, folder: str) -> DataFrame:
    return G.resolve_requests(read_table(spark, folder, "requests"))


def rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_rules")


def resolve_clients(spark: SparkSession, folder: str) -> DataFrame:
    return resolved(spark, folder).select("id", "client_ip", "route")


def match_ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    return G.match_rules(resolved(spark, folder), rules(spark, folder)).select("id", "client_ip", "in_deny", "in_allow")


def ip_access(spark: SparkSession, folder: str) -> DataFrame:
    matched = G.match_rules(resolved(spark, folder), rules(spark, folder))
    return G.ip_access(matched).select("id", "client_ip", "status", "event")


def honeypot_hits(spark: SparkSession, folder: str) -> DataFrame:
    return G.honeypot_hits(resolved(spark, folder))


def rate_limits(spark: SparkSession, folder: str) -> DataFrame:
    return G.rate_limits(resolved(spark, folder)).select(
        "id", "client_ip", "minute_count", "hour_count", "post_count", "event", "status", "starts_block")


def ip_stats(spark: SparkSession, folder: str) -> DataFrame:
    return G.ip_stats(G.rate_limits(resolved(spark, folder)))


def auth_failures(spark: SparkSession, folder: str) -> DataFrame:
    return G.auth_failures(resolved(spark, folder))


def request_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return G.request_integrity(read_table(spark, folder, "requests"))


def sanitize_request_params(spark: SparkSession, folder: str) -> DataFrame:
    return G.sanitize_params(read_table(spark, folder, "requests"))


def active_blocks(spark: SparkSession, folder: str, as_of: dt.datetime = BLOCKS_AS_OF) -> DataFrame:
    return G.active_blocks(read_table(spark, folder, "blocks"), as_of)


def blocked_requests(spark: SparkSession, folder: str) -> DataFrame:
    return G.blocked_requests(resolved(spark, folder), read_table(spark, folder, "blocks"))


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return G.gate_verdicts(G.gate_flags(resolved(spark, folder), rules(spark, folder)))


def gate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the gate; writes the verdicts, audit lines, block list and per-address counters."""
    verdicts = _verdicts(spark, folder).checkpoint()
    root = job_folder(spark, "gate_requests")
    G.audit_lines(verdicts).write.mode("overwrite").parquet(f"{root}/audit_lines")
    spark.read.parquet(f"{root}/audit_lines").select("line").write.mode("overwrite").text(f"{root}/audit_log")
    blocks = verdicts.filter(F.col("block_minutes").isNotNull()).select(
        F.col("client_ip").alias("ip"), F.col("block_reason").alias("reason"), F.col("ts").alias("blocked_at"),
        F.timestamp_add("MINUTE", F.col("block_minutes"), F.col("ts")).alias("until"))
    blocks.write.mode("overwrite").parquet(f"{root}/blocks")
    G.counter_state(verdicts).write.mode("overwrite").parquet(f"{root}/counters")
    out = verdicts.select("id", "client_ip", "route", "status", "event", "block_minutes")
    out.write.mode("overwrite").parquet(f"{root}/verdicts")
    return spark.read.parquet(f"{root}/verdicts")


def gate_lockout_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose verdict changes once wrong keys lock addresses out; writes the block list and failure counts."""
    flags = G.gate_flags(resolved(spark, folder), rules(spark, folder))
    policies = {"before_": DEFAULT_POLICY, "after_": replace(DEFAULT_POLICY, check_keys=True)}
    root = job_folder(spark, "gate_lockout_impact")
    G.compare_policies(flags, policies).select(
        "id", "client_ip", "ts", "before_status", "before_event", "after_status", "after_event", "after_block_minutes",
        "after_block_reason", "after_refused_keys").write.parquet(f"{root}/replays")
    both = spark.read.parquet(f"{root}/replays")
    both.where("after_block_minutes IS NOT NULL").select(
        F.col("client_ip").alias("ip"), F.col("after_block_reason").alias("reason"), F.col("ts").alias("blocked_at"),
        F.timestamp_add("MINUTE", F.col("after_block_minutes"), F.col("ts")).alias("until")).write.parquet(f"{root}/blocks")
    both.groupBy("client_ip").agg(F.max_by("after_refused_keys", "id").alias("failures")).write.parquet(f"{root}/failures")
    changed = ~F.col("before_status").eqNullSafe(F.col("after_status")) | ~F.col("before_event").eqNullSafe(F.col("after_event"))
    return both.where(changed).select(
        "id", "client_ip", F.col("before_status").alias("status_before"), F.col("before_event").alias("event_before"),
        F.col("after_status").alias("status_after"), F.col("after_event").alias("event_after"))


def gate_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per request day and status class, how many requests the replayed gate refused and how many distinct
    client addresses they came from."""
    return G.refusal_summary(_verdicts(spark, folder))


def write_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's audit lines, written as text files and returned with their keys."""
    lines = G.audit_lines(_verdicts(spark, folder))
    root = job_folder(spark, "audit_log")
    lines.write.mode("overwrite").parquet(f"{root}/keyed")
    spark.read.parquet(f"{root}/keyed").select("line").write.mode("overwrite").text(f"{root}/text")
    return spark.read.parquet(f"{root}/keyed")


def parse_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return G.parse_audit_lines(read_table(spark, folder, "audit_lines"))


def audit_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.audit_event_counts(G.parse_audit_lines(read_table(spark, folder, "audit_lines")))


# Reference SQL (DuckDB dialect, tables as views by name) for the stateless gate queries.

REQUEST_INTEGRITY_SQL = """
SELECT id,
  CASE WHEN method = 'POST' AND NOT contains(lower(coalesce(content_type, '')), 'application/json') THEN 415
       WHEN coalesce(content_length, 0) > 8192 THEN 413
       WHEN method NOT IN ('GET', 'POST', 'DELETE', 'OPTIONS', 'HEAD') THEN 405 END AS status,
  CASE WHEN method = 'POST' AND NOT contains(lower(coalesce(content_type, '')), 'application/json')
         THEN 'BAD_CONTENT_TYPE'
       WHEN coalesce(content_length, 0) > 8192 THEN 'BODY_TOO_LARGE' END AS event
FROM requests
"""

ACTIVE_BLOCKS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY blocked_at DESC, until DESC, reason ASC) AS rn
  FROM blocks WHERE blocked_at <= TIMESTAMP '2024-04-30 12:00:00')
SELECT ip, reason, blocked_at, until,
  CAST(ceil(date_diff('microsecond', TIMESTAMP '2024-04-30 12:00:00', until) / 60000000.0) AS BIGINT)
    AS remaining_minutes
FROM ranked WHERE rn = 1 AND until > TIMESTAMP '2024-04-30 12:00:00'
"""

AUDIT_EVENT_COUNTS_SQL = r"""
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS l FROM audit_lines),
m AS (SELECT regexp_extract(l, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \| (.*?) \| IP=(.*?) \| (.*)$',
                            ['ts', 'event', 'ip', 'ctx']) AS g
      FROM l WHERE regexp_matches(l, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \| .*? \| IP=.*? \| .*$'))
SELECT CAST(try_strptime(g.ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, trim(g.event) AS event, count(*) AS lines,
       count(DISTINCT trim(g.ip)) AS addresses
FROM m WHERE try_strptime(g.ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL
"""

SANITIZE_REQUEST_PARAMS_SQL = r"""
WITH p AS (SELECT id, params['device_id'] AS dev, params['level'] AS lvl,
                  trim(params['hours'], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(0)) AS h,
                  trim(params['limit'], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(0)) AS lim,
                  trim(params['days'], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(0)) AS d
           FROM requests),
c AS (SELECT *,
        left(trim(regexp_replace(regexp_replace(dev, '<[^>]*>|<[^>]*$', '', 'g'), '[' || chr(0) || chr(13) || chr(10) || ']', '', 'g'),
                  ' ' || chr(9) || chr(11)), 64) AS dev_c,
        left(trim(regexp_replace(regexp_replace(lvl, '<[^>]*>|<[^>]*$', '', 'g'), '[' || chr(0) || chr(13) || chr(10) || ']', '', 'g'),
                  ' ' || chr(9) || chr(11)), 64) AS lvl_c,
        CASE WHEN regexp_full_match(h, '[+-]?(0|[1-9][0-9]*)') THEN TRY_CAST(h AS INTEGER) END AS h_n,
        CASE WHEN regexp_full_match(lim, '[+-]?(0|[1-9][0-9]*)') THEN TRY_CAST(lim AS INTEGER) END AS lim_n,
        CASE WHEN regexp_full_match(d, '[+-]?(0|[1-9][0-9]*)') THEN TRY_CAST(d AS INTEGER) END AS d_n
      FROM p)
SELECT id, CASE WHEN dev IS NULL THEN 'D1R32_01' ELSE dev_c END AS device_id, lvl_c AS level,
  CASE WHEN h_n BETWEEN 1 AND 8760 THEN h_n ELSE 24 END AS hours,
  CASE WHEN lim_n BETWEEN 1 AND 5000 THEN lim_n ELSE 500 END AS "limit",
  CASE WHEN d_n BETWEEN 1 AND 90 THEN d_n ELSE 7 END AS days
FROM c
"""
