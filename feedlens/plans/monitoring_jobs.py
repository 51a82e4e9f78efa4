"""Metric-monitoring jobs over 15-minute buckets.

Standard runs: the intraday tables at 2023-02-14 12:00 UTC, and the alert
check at 2023-02-14 03:30 UTC (inside an outage of Android rows).  The
deployed band uses 5 periods and width 3.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import to_instant, utc_date
from feedlens.operators import breakdown, corrections
from feedlens.operators import monitoring as mon
from feedlens.sources import read_feed, read_messages, read_profiles
from feedlens.sources.sinks import computed_once, fresh_work_dir, path_exists, write_changed_partitions, write_partitions

SERIES_AS_OF = "2023-02-14 12:00"
ALERT_AS_OF = "2023-02-14 03:30"
#: Inside a burst of likes from one platform.
BREAKDOWN_AS_OF = "2023-02-13 19:45"
PERIODS = 5
WIDTH = 3.0
TUNED_PERIODS, TUNED_WIDTHS = (4, 5), (1.5, 3.0)


def feed_intraday(spark: SparkSession, tables_dir: str, as_of=SERIES_AS_OF) -> DataFrame:
    """Feed metrics per platform and closed 15-minute bucket since yesterday."""
    return mon.feed_intraday(read_feed(spark, tables_dir), as_of)


def message_intraday(spark: SparkSession, tables_dir: str, as_of=SERIES_AS_OF) -> DataFrame:
    """Messenger metrics per closed 15-minute bucket since yesterday."""
    return mon.message_intraday(read_messages(spark, tables_dir), as_of)


def feed_intraday_filled(spark: SparkSession, tables_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Feed metrics with every platform and bucket present; outages show as zeros."""
    return mon.feed_intraday_filled(read_feed(spark, tables_dir), as_of)


def series(spark: SparkSession, tables_dir: str, as_of=SERIES_AS_OF, fill_gaps=False) -> DataFrame:
    return mon.intraday_series(
        read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, fill_gaps=fill_gaps
    )


def intraday_series(spark: SparkSession, tables_dir: str, as_of=SERIES_AS_OF) -> DataFrame:
    """The ten monitored series in long form."""
    return series(spark, tables_dir, as_of)


def iqr_bands_centered(spark: SparkSession, tables_dir: str, as_of=SERIES_AS_OF, periods=PERIODS,
                       width=WIDTH) -> DataFrame:
    """Interquartile bands smoothed over a centred row window (the chart's band)."""
    return mon.iqr_bands(series(spark, tables_dir, as_of), periods, width, mon.CENTERED)


def iqr_bands_trailing(spark: SparkSession, tables_dir: str, as_of=SERIES_AS_OF, periods=PERIODS,
                       width=WIDTH) -> DataFrame:
    """Interquartile bands smoothed over trailing rows (what a live check sees)."""
    return mon.iqr_bands(series(spark, tables_dir, as_of), periods, width, mon.TRAILING)


def latest_anomaly_status(spark: SparkSession, tables_dir: str, as_of=ALERT_AS_OF, periods=PERIODS,
                          width=WIDTH) -> DataFrame:
    """Status of the newest closed bucket of each series."""
    bands = mon.iqr_bands(series(spark, tables_dir, as_of), periods, width, mon.TRAILING)
    return mon.latest_anomaly(bands)


def metric_alerts_gap_filled(spark: SparkSession, tables_dir: str, as_of=ALERT_AS_OF, periods=PERIODS,
                             width=WIDTH) -> DataFrame:
    """Newest-bucket status when empty buckets count as zero activity."""
    bands = mon.iqr_bands(series(spark, tables_dir, as_of, fill_gaps=True), periods, width, mon.TRAILING)
    return mon.latest_anomaly(bands)


def alert_context(spark: SparkSession, tables_dir: str, as_of=ALERT_AS_OF, periods=PERIODS,
                  width=WIDTH) -> DataFrame:
    """Today's values and centred band of every alerting series."""
    s = series(spark, tables_dir, as_of)
    latest = mon.latest_anomaly(mon.iqr_bands(s, periods, width, mon.TRAILING))
    centered = mon.iqr_bands(s, periods, width, mon.CENTERED)
    return mon.alert_context(centered, latest, as_of)


def alert_history(spark: SparkSession, tables_dir: str, periods=PERIODS, width=WIDTH) -> DataFrame:
    """Verdict for every bucket of the ten series over the whole history."""
    full = mon.intraday_series(read_feed(spark, tables_dir), read_messages(spark, tables_dir), None)
    return mon.with_status(mon.iqr_bands(full, periods, width, mon.TRAILING))


def alert_band_tuning(spark: SparkSession, tables_dir: str, periods=TUNED_PERIODS, widths=TUNED_WIDTHS) -> DataFrame:
    """How often each series would have alerted over the whole history under each band setting."""
    # All settings read the same few rows.
    full = computed_once(mon.intraday_series(read_feed(spark, tables_dir), read_messages(spark, tables_dir)))
    return mon.band_tuning(full, periods, widths)


def alert_corrections(spark: SparkSession, tables_dir: str, periods=PERIODS, width=WIDTH,
                      work_dir: str | None = None) -> DataFrame:
    """False and missed live alerts: buckets whose verdict changed once late events were in.

    The verdict table under ``work_dir``, by UTC date, is corrected to the final verdicts; dates
    without a changed row are not written.  A new table first gets the verdicts that live checks gave.
    """
    work_dir = work_dir or fresh_work_dir(spark, "verdicts")
    table = os.path.join(work_dir, "verdicts")
    # Final and live verdicts read these few rows again and again.
    increments = computed_once(corrections.bucket_increments(
        corrections.with_arrival(read_feed(spark, tables_dir)), corrections.with_arrival(read_messages(spark, tables_dir))))
    both = computed_once(corrections.live_and_final(
        corrections.unfinished_verdicts(increments, periods, width), corrections.final_verdicts(increments, periods, width)))
    keys = [*mon.SERIES_KEYS, "ts"]
    date = utc_date("ts").alias("date")
    if not path_exists(spark, table):
        write_partitions(both.where("live.status IS NOT NULL").select(*keys, "live.*", date), table, "date")
    write_changed_partitions(both.select(*keys, "final.*", date), table, "date")
    return both.where(~F.col("live.status").eqNullSafe(F.col("final.status"))).select(
        *keys, F.col("live.value").alias("live_value"), F.col("final.value").alias("final_value"),
        F.col("live.status").alias("live_status"), F.col("final.status").alias("final_status"))


def alert_outages(spark: SparkSession, tables_dir: str, as_of="2023-02-15 11:00") -> DataFrame:
    """Outages over the whole history: runs of empty 15-minute buckets per platform and in the messenger."""
    return mon.outages(read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of)


def metric_alert_run(spark: SparkSession, tables_dir: str, as_of=ALERT_AS_OF, periods=PERIODS,
                     width=WIDTH) -> DataFrame:
    """One alert run: a row per series whose newest bucket falls outside its band."""
    latest = latest_anomaly_status(spark, tables_dir, as_of, periods, width)
    return latest.filter(F.col("is_alert")).select(
        "service", "slice", "metric", "ts", "value", "low", "high",
        mon.alert_text(
            F.col("service"), F.col("slice"), F.col("metric"),
            F.col("value"), F.col("low"), F.col("high"),
        ).alias("text"),
    )


def alert_breakdown(spark: SparkSession, tables_dir: str, as_of=BREAKDOWN_AS_OF, periods=PERIODS, width=WIDTH) -> DataFrame:
    """Which profile groups moved each alerting metric of a run away from its last buckets."""
    feed, messages = read_feed(spark, tables_dir), read_messages(spark, tables_dir)
    # Alerts and buckets both come from these few rows.
    s = computed_once(mon.intraday_series(feed, messages, as_of))
    latest = mon.latest_anomaly(mon.iqr_bands(s, periods, width, mon.TRAILING))
    return breakdown.alert_breakdown(latest.where("is_alert"), s, feed, messages, read_profiles(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for cross-checking
# the standard runs above.  Bands use DuckDB's interpolated quantile over the
# same row frames.
# ---------------------------------------------------------------------------


def _range_sql(as_of) -> tuple[str, str]:
    lo, hi = mon.intraday_range(as_of)
    return (f"TIMESTAMPTZ '{lo:%Y-%m-%d %H:%M:%S}+00'", f"TIMESTAMPTZ '{hi:%Y-%m-%d %H:%M:%S}+00'")


def _feed_intraday_sql(as_of) -> str:
    lo, hi = _range_sql(as_of)
    return f"""SELECT os AS slice, to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action = 'like'))::DOUBLE / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions
WHERE time >= {lo} AND time < {hi} AND os IN ('iOS', 'Android')
GROUP BY ALL"""


def _message_intraday_sql(as_of) -> str:
    lo, hi = _range_sql(as_of)
    return f"""SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
       count(DISTINCT user_id) AS active_users, count(*) AS msg_sent
FROM message_actions WHERE time >= {lo} AND time < {hi}
GROUP BY ALL"""


def _filled_sql(as_of) -> tuple[str, str]:
    lo, hi = mon.intraday_range(as_of)
    last = hi - dt.timedelta(minutes=15)
    spine = f"""spine AS (SELECT ts FROM generate_series(TIMESTAMPTZ '{lo:%Y-%m-%d %H:%M:%S}+00',
                TIMESTAMPTZ '{last:%Y-%m-%d %H:%M:%S}+00', INTERVAL 15 MINUTE) AS g(ts))"""
    feed = f"""WITH {spine}, slices(slice) AS (VALUES ('iOS'), ('Android')), got AS ({_feed_intraday_sql(as_of)})
SELECT s.slice, spine.ts, coalesce(got.active_users, 0) AS active_users, coalesce(got.likes, 0) AS likes,
       coalesce(got.views, 0) AS views, got.ctr
FROM slices AS s CROSS JOIN spine LEFT JOIN got ON got.slice = s.slice AND got.ts = spine.ts"""
    msg = f"""WITH {spine}, got AS ({_message_intraday_sql(as_of)})
SELECT spine.ts, coalesce(got.active_users, 0) AS active_users, coalesce(got.msg_sent, 0) AS msg_sent
FROM spine LEFT JOIN got ON got.ts = spine.ts"""
    return feed, msg


def _series_sql(feed_sql: str, msg_sql: str) -> str:
    parts = [
        f"SELECT 'feed' AS service, slice, '{m}' AS metric, ts, {m}::DOUBLE AS value FROM f"
        for m in mon.FEED_METRICS
    ] + [
        f"SELECT 'messenger', NULL::VARCHAR, '{m}', ts, {m}::DOUBLE FROM m"
        for m in mon.MESSAGE_METRICS
    ]
    return f"WITH f AS ({feed_sql}), m AS ({msg_sql})\n" + "\nUNION ALL ".join(parts)


def _bands_sql(series_sql: str, smoothing: str, periods=PERIODS, width=WIDTH) -> str:
    p = int(periods)
    ahead = (p - 1) // 2 if smoothing == mon.CENTERED else 0
    return f"""WITH s AS ({series_sql}),
q AS (
    SELECT *,
           CASE WHEN count(value) OVER prev = {p} THEN quantile_cont(value, 0.25) OVER prev END AS q25,
           CASE WHEN count(value) OVER prev = {p} THEN quantile_cont(value, 0.75) OVER prev END AS q75
    FROM s
    WINDOW prev AS (PARTITION BY service, slice, metric ORDER BY ts ROWS BETWEEN {p} PRECEDING AND 1 PRECEDING)),
raw AS (SELECT *, q25 - {width} * (q75 - q25) AS raw_low, q75 + {width} * (q75 - q25) AS raw_high FROM q)
SELECT service, slice, metric, ts, value, q25, q75,
       avg(raw_low) OVER sm AS low, avg(raw_high) OVER sm AS high
FROM raw
WINDOW sm AS (PARTITION BY service, slice, metric ORDER BY ts ROWS BETWEEN {p // 2} PRECEDING AND {ahead} FOLLOWING)"""


_STATUS_SQL = """CASE WHEN value IS NULL OR low IS NULL OR high IS NULL THEN 'undefined'
            WHEN value < low THEN 'low' WHEN value > high THEN 'high' ELSE 'ok' END"""


def _latest_sql(bands_sql: str) -> str:
    return f"""WITH b AS ({bands_sql}),
n AS (SELECT *, row_number() OVER (PARTITION BY service, slice, metric ORDER BY ts DESC) AS rn FROM b),
l AS (SELECT service, slice, metric, ts, value, low, high, {_STATUS_SQL} AS status FROM n WHERE rn = 1)
SELECT *, status IN ('low', 'high') AS is_alert FROM l"""


FEED_INTRADAY_SQL = _feed_intraday_sql(SERIES_AS_OF)
MESSAGE_INTRADAY_SQL = _message_intraday_sql(SERIES_AS_OF)
FEED_INTRADAY_FILLED_SQL = _filled_sql(ALERT_AS_OF)[0]
INTRADAY_SERIES_SQL = _series_sql(FEED_INTRADAY_SQL, MESSAGE_INTRADAY_SQL)
IQR_BANDS_CENTERED_SQL = _bands_sql(INTRADAY_SERIES_SQL, mon.CENTERED)
IQR_BANDS_TRAILING_SQL = _bands_sql(INTRADAY_SERIES_SQL, mon.TRAILING)
_ALERT_SERIES_SQL = _series_sql(_feed_intraday_sql(ALERT_AS_OF), _message_intraday_sql(ALERT_AS_OF))
LATEST_ANOMALY_STATUS_SQL = _latest_sql(_bands_sql(_ALERT_SERIES_SQL, mon.TRAILING))
METRIC_ALERTS_GAP_FILLED_SQL = _latest_sql(_bands_sql(_series_sql(*_filled_sql(ALERT_AS_OF)), mon.TRAILING))

ALERT_CONTEXT_SQL = f"""WITH latest AS ({LATEST_ANOMALY_STATUS_SQL}),
c AS ({_bands_sql(_ALERT_SERIES_SQL, mon.CENTERED)})
SELECT c.service, c.slice, c.metric, c.ts, c.value, c.low, c.high
FROM c JOIN latest AS l
  ON l.service = c.service AND l.slice IS NOT DISTINCT FROM c.slice AND l.metric = c.metric
WHERE l.is_alert
  AND (CAST(timezone('UTC', c.ts) AS DATE) = DATE '{to_instant(ALERT_AS_OF).date()}' OR c.ts = l.ts)"""

_FULL_SERIES_SQL = _series_sql(
    """SELECT os AS slice, to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action = 'like'))::DOUBLE / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions WHERE os IN ('iOS', 'Android') GROUP BY ALL""",
    """SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS active_users,
       count(*) AS msg_sent FROM message_actions GROUP BY ALL""",
)

ALERT_HISTORY_SQL = f"""WITH b AS ({_bands_sql(_FULL_SERIES_SQL, mon.TRAILING)})
SELECT service, slice, metric, ts, value, low, high, {_STATUS_SQL} AS status FROM b"""

ALERT_BAND_TUNING_SQL = "\nUNION ALL\n".join(
    f"""SELECT service, slice, metric, {p} AS periods, {w}::DOUBLE AS width, count(*) FILTER (WHERE status <> 'undefined') AS checked,
       count(*) FILTER (WHERE status = 'low') AS low, count(*) FILTER (WHERE status = 'high') AS high,
       CASE WHEN count(*) FILTER (WHERE status <> 'undefined') > 0
            THEN count(*) FILTER (WHERE status IN ('low', 'high'))::DOUBLE / count(*) FILTER (WHERE status <> 'undefined') END AS alert_share,
       count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) FILTER (WHERE status IN ('low', 'high')) AS alert_days
FROM (SELECT *, {_STATUS_SQL} AS status FROM (
          SELECT * REPLACE (low - {mon.BOUND_TOLERANCE} AS low, high + {mon.BOUND_TOLERANCE} AS high)
          FROM ({_bands_sql(_FULL_SERIES_SQL, mon.TRAILING, p, w)})))
GROUP BY service, slice, metric"""
    for p in TUNED_PERIODS for w in TUNED_WIDTHS
)

METRIC_ALERT_RUN_SQL = f"""WITH l AS ({LATEST_ANOMALY_STATUS_SQL})
SELECT service, slice, metric, ts, value, low, high,
       printf('Alert: %s %s = %s outside [%s, %s]', concat_ws(' ', service, slice), metric,
              printf('%.2f', value), printf('%.2f', low), printf('%.2f', high)) AS text
FROM l WHERE is_alert"""


def alert_breakdown_sql(as_of=BREAKDOWN_AS_OF) -> str:
    series = _series_sql(_feed_intraday_sql(as_of), _message_intraday_sql(as_of))
    lo, hi = _range_sql(as_of)
    groups = {"gender": "gender::VARCHAR", "age": "(age // 10 * 10)::VARCHAR", "country": "lower(trim(country))",
              "source": "source", "exp_group": "exp_group::VARCHAR"}
    split = "\nUNION ALL ".join(f"SELECT user_id, '{a}' AS attribute, {g} AS grp FROM user_profiles" for a, g in groups.items())
    names = ", ".join(f"('{a}')" for a in groups)
    bucket = "to_timestamp(floor(epoch(time) / 900) * 900) AS ts"
    return f"""WITH latest AS ({_latest_sql(_bands_sql(series, mon.TRAILING))}),
alerts AS (SELECT * FROM latest WHERE is_alert AND metric <> 'ctr'),
series AS ({series}),
near AS (
    SELECT a.service, a.slice, a.metric, s.ts, row_number() OVER (PARTITION BY a.service, a.slice, a.metric ORDER BY s.ts DESC) AS back
    FROM alerts AS a JOIN series AS s
      ON s.service = a.service AND s.slice IS NOT DISTINCT FROM a.slice AND s.metric = a.metric AND s.ts <= a.ts),
e AS (
    SELECT 'feed' AS service, os AS slice, {bucket}, user_id, action FROM feed_actions
    WHERE time >= {lo} AND time < {hi} AND os IN ('iOS', 'Android')
    UNION ALL SELECT 'messenger', NULL, {bucket}, user_id, NULL FROM message_actions WHERE time >= {lo} AND time < {hi}),
split AS ({split}),
names(attribute) AS (VALUES {names}),
parts AS (
    SELECT n.service, n.slice, n.metric, n.back, names.attribute, split.grp,
           CASE n.metric WHEN 'active_users' THEN count(DISTINCT e.user_id) WHEN 'msg_sent' THEN count(*)
                WHEN 'likes' THEN count(*) FILTER (WHERE e.action = 'like')
                ELSE count(*) FILTER (WHERE e.action = 'view') END AS value
    FROM near AS n JOIN e ON e.service = n.service AND e.slice IS NOT DISTINCT FROM n.slice AND e.ts = n.ts
    CROSS JOIN names LEFT JOIN split ON split.user_id = e.user_id AND split.attribute = names.attribute
    WHERE n.back <= 6 GROUP BY n.service, n.slice, n.metric, n.back, names.attribute, split.grp),
g AS (
    SELECT service, slice, metric, attribute, grp, coalesce(sum(value) FILTER (WHERE back = 1), 0)::DOUBLE AS value,
           coalesce(sum(value) FILTER (WHERE back > 1), 0)::DOUBLE / 5 AS before
    FROM parts GROUP BY ALL)
SELECT service, slice, metric, attribute, grp, value, before, value - before AS change FROM g"""


ALERT_BREAKDOWN_SQL = alert_breakdown_sql()
