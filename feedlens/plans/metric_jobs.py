"""Product-metric jobs: daily KPIs, engagement, audience and row quality.

The standard run is the morning report of 2023-02-15 at 11:00 UTC, so
"yesterday" is 2023-02-14 and the 7-day window starts 2023-02-08.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.time import to_day, utc_date, yesterday
from feedlens.operators import appeal
from feedlens.operators import audience as au
from feedlens.operators import churn
from feedlens.operators import cleaning
from feedlens.operators import kpis
from feedlens.operators import quality
from feedlens.operators import visits
from feedlens.operators.digests import app_digest as _app_digest
from feedlens.operators.digests import feed_digest as _feed_digest
from feedlens.sources import read_feed, read_messages
from feedlens.sources.sinks import computed_once, fresh_work_dir, replace_partitions, write_run

AS_OF = "2023-02-15 11:00"
DAYS = 7
CHURN_AS_OF, CHURN_SEED = "2023-02-08", 20230208
USER_DAYS_START, USER_DAYS_END = "2023-02-07", "2023-02-14"


def feed_kpis_day(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Yesterday's feed views, likes, CTR and DAU."""
    y = yesterday(as_of)
    return kpis.feed_daily(read_feed(spark, tables_dir), y, y)


def feed_kpis_week(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Feed KPIs for each of the last ``days`` days."""
    start, end = kpis.window_days(as_of, days)
    return kpis.feed_daily(read_feed(spark, tables_dir), start, end)


def feed_kpis_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed KPIs for every date of the table."""
    return kpis.feed_daily(read_feed(spark, tables_dir))


def feed_engagement(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Likes, views, CTR and per-user ratios of the feed for the last ``days`` days."""
    start, end = kpis.window_days(as_of, days)
    return kpis.feed_engagement(read_feed(spark, tables_dir), start, end)


def message_engagement(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Messages sent, per sender and per recipient, for the last ``days`` days."""
    start, end = kpis.window_days(as_of, days)
    return kpis.message_engagement(read_messages(spark, tables_dir), start, end)


def app_kpis(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Feed and messenger KPIs for dates present in both services."""
    start, end = kpis.window_days(as_of, days)
    return kpis.app_kpis(read_feed(spark, tables_dir), read_messages(spark, tables_dir), start, end)


def app_kpis_full(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Feed and messenger KPIs for dates present in either service."""
    start, end = kpis.window_days(as_of, days)
    return kpis.app_kpis(
        read_feed(spark, tables_dir), read_messages(spark, tables_dir), start, end, how="full"
    )


def service_segments(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each user's lifetime segment: both, feed or message."""
    return au.service_segments(read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of)


def user_days(spark: SparkSession, tables_dir: str, start=USER_DAYS_START, end=USER_DAYS_END) -> DataFrame:
    """Distinct (user, date) of activity in either service."""
    return au.user_days(read_feed(spark, tables_dir), read_messages(spark, tables_dir), start, end)


def dau_by_segment(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Daily active users split by lifetime segment."""
    return au.dau_by_segment(read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, days)


def daily_retention(spark: SparkSession, tables_dir: str, start=USER_DAYS_START,
                    end=USER_DAYS_END) -> DataFrame:
    """Active users per date and those also active the previous day."""
    return au.daily_retention(read_feed(spark, tables_dir), read_messages(spark, tables_dir), start, end)


def audience_flow(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """New, retained and gone users per date."""
    return au.audience_flow(read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, days)


def audience_flow_filled(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Audience flow with every calendar date present."""
    return au.audience_flow(
        read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, days, fill_gaps=True
    )


def first_seen_feed(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """First feed date per user."""
    return au.first_seen(read_feed(spark, tables_dir), as_of)


def first_seen_message(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """First message-sending date per user."""
    return au.first_seen(read_messages(spark, tables_dir), as_of)


def cross_service_adoption(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Users newly using both services, by adoption date."""
    return au.cross_service_adoption(
        read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, days
    )


def cross_service_adoption_asymmetric(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                                      days=DAYS) -> DataFrame:
    """Cross-service adoption counted when the feed was first used yesterday or the messenger within the window."""
    return au.cross_service_adoption(
        read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, days, rule=au.ASYMMETRIC
    )


def retention_cohorts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Weekly cohorts of new feed users with their day-1, day-7 and day-28 return."""
    return au.retention_cohorts(read_feed(spark, tables_dir), as_of)


def feed_digest(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Yesterday's feed digest row with a text line."""
    return _feed_digest(feed_kpis_day(spark, tables_dir, as_of))


def app_digest(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Yesterday's app digest row with a text line."""
    return _app_digest(app_kpis(spark, tables_dir, as_of, days), yesterday(as_of))


def app_sessions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Table of app visits, by the UTC date they began on; a rerun replaces them."""
    table = os.path.join(work_dir or fresh_work_dir(spark, "visits"), "sessions")
    found = visits.app_sessions(read_feed(spark, tables_dir), read_messages(spark, tables_dir))
    # Ranges of date and user, so that each task writes few dates and no date is one task's alone.
    by_date = found.withColumn("date", utc_date("start_ts")).repartitionByRange("date", "user_id")
    replace_partitions(by_date, table, "date")
    return spark.read.schema(found.schema).parquet(table).select(*found.columns)


APP_SESSIONS_SQL = """WITH e AS (
    SELECT user_id, time, action = 'view' AS v, action = 'like' AS l, false AS m FROM feed_actions
    UNION ALL SELECT user_id, time, false, false, true FROM message_actions),
o AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS visit FROM o)
SELECT user_id, min(time) AS start_ts, max(time) AS end_ts, count(*) FILTER (WHERE v) AS views,
       count(*) FILTER (WHERE l) AS likes, count(*) FILTER (WHERE m) AS messages
FROM s GROUP BY user_id, visit"""


def churn_forecast(spark: SparkSession, tables_dir: str, as_of=CHURN_AS_OF, seed=CHURN_SEED, work_dir: str | None = None) -> DataFrame:
    """Recently active users with the chance that they stay away in the week from ``as_of`` on.

    The model learns from two earlier weeks.  How well it does on the week after those, the last
    one before ``as_of``, is written to ``quality`` under ``work_dir``.
    """
    work_dir = work_dir or fresh_work_dir(spark, "churn")
    cut, week = to_day(as_of), dt.timedelta(days=churn.AHEAD)
    first = cut - 3 * week - dt.timedelta(days=churn.WINDOW)
    # Every week's users come from these rows.
    days = computed_once(au.user_days(read_feed(spark, tables_dir), read_messages(spark, tables_dir), first, cut - dt.timedelta(days=1)))
    model = churn.learn(days, [cut - 3 * week, cut - 2 * week], seed)
    tested = computed_once(churn.with_risk(churn.activity(days, cut - week), model))
    write_run(churn.quality(tested), os.path.join(work_dir, "quality"), {"as_of": cut})
    return churn.with_risk(churn.activity(days, cut), model).select("user_id", "last_date", "risk")


def post_appeal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each post is liked than its readers usually like."""
    return appeal.post_appeal(read_feed(spark, tables_dir))


def feed_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events with unified spellings, each once, by UTC date."""
    return cleaning.clean_feed_events(read_feed(spark, tables_dir))


def publish_feed_events(spark: SparkSession, tables_dir: str, events_path: str, quarantine_path: str) -> None:
    """Write clean and quarantined feed events to tables by date; a rerun replaces all dates, emptied ones too."""
    replace_partitions(feed_events_clean(spark, tables_dir), events_path, "date")
    unusable = cleaning.quarantined_feed_events(read_feed(spark, tables_dir))
    replace_partitions(unusable.withColumn("date", utc_date("time")), quarantine_path, "date")


def feed_row_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day counts of feed rows the metrics leave out or double count."""
    return quality.feed_row_quality(read_feed(spark, tables_dir))


def message_row_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day counts of message rows treated specially or double counted."""
    return quality.message_row_quality(read_messages(spark, tables_dir))




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for cross-checking
# the standard runs above.
# ---------------------------------------------------------------------------

_Y = yesterday(AS_OF)
_WEEK_START, _WEEK_END = kpis.window_days(AS_OF, DAYS)
_AS_OF_TS = f"TIMESTAMPTZ '{AS_OF}:00+00'"


def _feed_daily_sql(where: str) -> str:
    return f"""WITH d AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions)
SELECT date,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action = 'like'))::DOUBLE / count(*) FILTER (WHERE action = 'view') END AS ctr,
       count(DISTINCT user_id) AS dau
FROM d {where} GROUP BY date"""


FEED_KPIS_DAY_SQL = _feed_daily_sql(f"WHERE date = DATE '{_Y}'")
FEED_KPIS_WEEK_SQL = _feed_daily_sql(f"WHERE date BETWEEN DATE '{_WEEK_START}' AND DATE '{_WEEK_END}'")
FEED_KPIS_HISTORY_SQL = _feed_daily_sql("")

def feed_engagement_sql(start, end) -> str:
    return f"""WITH d AS (
    SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions
    WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
a AS (SELECT date,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers,
             count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers
      FROM d GROUP BY date)
SELECT date, likes, views,
       CASE WHEN views = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
       CASE WHEN likers = 0 THEN NULL ELSE likes::DOUBLE / likers END AS likes_per_user,
       CASE WHEN viewers = 0 THEN NULL ELSE views::DOUBLE / viewers END AS views_per_user
FROM a"""


FEED_ENGAGEMENT_SQL = feed_engagement_sql(_WEEK_START, _WEEK_END)

def message_engagement_sql(start, end) -> str:
    return f"""WITH d AS (
    SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM message_actions
    WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')
SELECT date, count(*) AS messages_sent,
       count(*)::DOUBLE / count(DISTINCT user_id) AS sent_per_user,
       CASE WHEN count(DISTINCT receiver_id) = 0 THEN NULL
            ELSE count(receiver_id)::DOUBLE / count(DISTINCT receiver_id) END AS received_per_user
FROM d GROUP BY date"""


MESSAGE_ENGAGEMENT_SQL = message_engagement_sql(_WEEK_START, _WEEK_END)

_APP_COLUMNS = """f.likes, f.views, f.ctr, m.messages_sent, f.likes_per_user, f.views_per_user,
       m.sent_per_user, m.received_per_user"""

def app_kpis_sql(start, end) -> str:
    return f"""WITH f AS ({feed_engagement_sql(start, end)}), m AS ({message_engagement_sql(start, end)})
SELECT f.date, {_APP_COLUMNS} FROM f JOIN m ON f.date = m.date"""


APP_KPIS_SQL = app_kpis_sql(_WEEK_START, _WEEK_END)

APP_KPIS_FULL_SQL = f"""WITH f AS ({FEED_ENGAGEMENT_SQL}), m AS ({MESSAGE_ENGAGEMENT_SQL})
SELECT coalesce(f.date, m.date) AS date, {_APP_COLUMNS} FROM f FULL JOIN m ON f.date = m.date"""

def segments_cte(as_of_ts: str) -> str:
    return f"""fu AS (SELECT DISTINCT user_id FROM feed_actions WHERE time < {as_of_ts}),
mu AS (SELECT DISTINCT user_id FROM message_actions WHERE time < {as_of_ts}),
seg AS (
    SELECT coalesce(fu.user_id, mu.user_id) AS user_id,
           CASE WHEN fu.user_id IS NOT NULL AND mu.user_id IS NOT NULL THEN 'both'
                WHEN fu.user_id IS NOT NULL THEN 'feed' ELSE 'message' END AS segment
    FROM fu FULL JOIN mu ON fu.user_id = mu.user_id)"""


_SEGMENTS_CTE = segments_cte(_AS_OF_TS)

SERVICE_SEGMENTS_SQL = f"WITH {_SEGMENTS_CTE} SELECT user_id, segment FROM seg"


def _user_days_cte(start, end) -> str:
    return f"""ud AS (
    SELECT DISTINCT user_id, date FROM (
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions
        UNION ALL
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS date FROM message_actions) AS a
    WHERE date BETWEEN DATE '{start}' AND DATE '{end}')"""


USER_DAYS_SQL = f"WITH {_user_days_cte(USER_DAYS_START, USER_DAYS_END)} SELECT user_id, date FROM ud"

def dau_by_segment_sql(as_of_ts: str, start, end) -> str:
    return f"""WITH {segments_cte(as_of_ts)}, {_user_days_cte(start, end)}
SELECT ud.date,
       count(*) FILTER (WHERE seg.segment = 'both') AS dau_both,
       count(*) FILTER (WHERE seg.segment = 'feed') AS dau_feed,
       count(*) FILTER (WHERE seg.segment = 'message') AS dau_message
FROM ud JOIN seg ON seg.user_id = ud.user_id GROUP BY ud.date"""


DAU_BY_SEGMENT_SQL = dau_by_segment_sql(_AS_OF_TS, _WEEK_START, _WEEK_END)


def _retention_sql(start, end) -> str:
    return f"""WITH {_user_days_cte(start, end)}
SELECT ud.date, count(*) AS dau, count(prev.user_id) AS retain
FROM ud LEFT JOIN ud AS prev ON prev.user_id = ud.user_id AND prev.date = ud.date - 1
GROUP BY ud.date"""


DAILY_RETENTION_SQL = _retention_sql(USER_DAYS_START, USER_DAYS_END)

_FLOW_START = _WEEK_START - dt.timedelta(days=1)

def audience_flow_sql(start, end) -> str:
    flow_start = start - dt.timedelta(days=1)
    return f"""WITH r AS ({_retention_sql(flow_start, end)}),
l AS (SELECT date, dau, retain, coalesce(lag(dau) OVER (ORDER BY date), 0) AS prev FROM r)
SELECT date, dau - retain AS new, retain, retain - prev AS gone FROM l WHERE date >= DATE '{start}'"""


AUDIENCE_FLOW_SQL = audience_flow_sql(_WEEK_START, _WEEK_END)

AUDIENCE_FLOW_FILLED_SQL = f"""WITH r AS ({_retention_sql(_FLOW_START, _WEEK_END)}),
spine AS (SELECT CAST(d AS DATE) AS date
          FROM generate_series(DATE '{_FLOW_START}', DATE '{_WEEK_END}', INTERVAL 1 DAY) AS g(d)),
f AS (SELECT spine.date, coalesce(r.dau, 0) AS dau, coalesce(r.retain, 0) AS retain
      FROM spine LEFT JOIN r ON r.date = spine.date),
l AS (SELECT date, dau, retain, coalesce(lag(dau) OVER (ORDER BY date), 0) AS prev FROM f)
SELECT date, dau - retain AS new, retain, retain - prev AS gone FROM l WHERE date >= DATE '{_WEEK_START}'"""


def _first_seen_sql(table: str, as_of_ts: str = _AS_OF_TS) -> str:
    return f"""SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS first_date
FROM {table} WHERE time < {as_of_ts} GROUP BY user_id"""


FIRST_SEEN_FEED_SQL = _first_seen_sql("feed_actions")
FIRST_SEEN_MESSAGE_SQL = _first_seen_sql("message_actions")


def _adopters_sql(as_of_ts: str) -> str:
    return f"""WITH ff AS ({_first_seen_sql("feed_actions", as_of_ts)}), fm AS ({_first_seen_sql("message_actions", as_of_ts)}),
both_ AS (SELECT ff.user_id, ff.first_date AS feed_first, fm.first_date AS msg_first,
                 greatest(ff.first_date, fm.first_date) AS adopted
          FROM ff JOIN fm ON ff.user_id = fm.user_id)"""


_ADOPTERS = _adopters_sql(_AS_OF_TS)


def adoption_sql(as_of_ts: str, start, end) -> str:
    return f"""{_adopters_sql(as_of_ts)}
SELECT adopted AS date, count(*) AS user_cnt FROM both_
WHERE adopted BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY adopted"""


CROSS_SERVICE_ADOPTION_SQL = adoption_sql(_AS_OF_TS, _WEEK_START, _WEEK_END)

CROSS_SERVICE_ADOPTION_ASYMMETRIC_SQL = f"""{_ADOPTERS}
SELECT adopted AS date, count(*) AS user_cnt FROM both_
WHERE feed_first = DATE '{_WEEK_END}' OR msg_first BETWEEN DATE '{_WEEK_START}' AND DATE '{_WEEK_END}'
GROUP BY adopted"""

FEED_ROW_QUALITY_SQL = """WITH d AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions),
rep AS (SELECT date, sum(k - 1)::BIGINT AS repeats
        FROM (SELECT date, count(*) AS k FROM d
              GROUP BY date, user_id, post_id, action, time, os, source, exp_group) AS g GROUP BY date)
SELECT d.date, count(*) AS rows,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS bad_action,
       count(*) FILTER (WHERE os IS NULL OR os NOT IN ('iOS', 'Android')) AS bad_os,
       count(*) FILTER (WHERE exp_group IS NULL) AS null_arm,
       any_value(rep.repeats) AS repeats
FROM d JOIN rep ON rep.date = d.date GROUP BY d.date"""

MESSAGE_ROW_QUALITY_SQL = """WITH d AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM message_actions),
rep AS (SELECT date, sum(k - 1)::BIGINT AS repeats
        FROM (SELECT date, count(*) AS k FROM d GROUP BY date, user_id, receiver_id, time, os, source) AS g
        GROUP BY date)
SELECT d.date, count(*) AS rows,
       count(*) FILTER (WHERE receiver_id IS NULL) AS null_receiver,
       count(*) FILTER (WHERE receiver_id = user_id) AS self_sent,
       count(*) FILTER (WHERE os IS NULL OR os NOT IN ('iOS', 'Android')) AS bad_os,
       any_value(rep.repeats) AS repeats
FROM d JOIN rep ON rep.date = d.date GROUP BY d.date"""

RETENTION_COHORTS_SQL = f"""WITH days AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions
    WHERE time < {_AS_OF_TS}),
firsts AS (SELECT user_id, min(date) AS first FROM days GROUP BY user_id),
flags AS (
    SELECT f.user_id, f.first,
           max(CASE WHEN d.date = f.first + 1 THEN 1 ELSE 0 END) AS a1,
           max(CASE WHEN d.date = f.first + 7 THEN 1 ELSE 0 END) AS a7,
           max(CASE WHEN d.date = f.first + 28 THEN 1 ELSE 0 END) AS a28
    FROM firsts AS f JOIN days AS d USING (user_id) GROUP BY f.user_id, f.first),
c AS (
    SELECT date_trunc('week', first)::DATE AS cohort_week, count(*) AS users,
           count(*) FILTER (WHERE first + 1 <= DATE '{_Y}') AS d1_eligible,
           count(*) FILTER (WHERE first + 1 <= DATE '{_Y}' AND a1 = 1) AS d1_retained,
           count(*) FILTER (WHERE first + 7 <= DATE '{_Y}') AS d7_eligible,
           count(*) FILTER (WHERE first + 7 <= DATE '{_Y}' AND a7 = 1) AS d7_retained,
           count(*) FILTER (WHERE first + 28 <= DATE '{_Y}') AS d28_eligible,
           count(*) FILTER (WHERE first + 28 <= DATE '{_Y}' AND a28 = 1) AS d28_retained
    FROM flags GROUP BY ALL)
SELECT cohort_week, users,
       d1_eligible, d1_retained, d1_retained::DOUBLE / nullif(d1_eligible, 0) AS d1_share,
       d7_eligible, d7_retained, d7_retained::DOUBLE / nullif(d7_eligible, 0) AS d7_share,
       d28_eligible, d28_retained, d28_retained::DOUBLE / nullif(d28_eligible, 0) AS d28_share
FROM c"""

_CTR_TEXT_SQL = "CASE WHEN ctr IS NULL THEN NULL ELSE printf('%.2f%%', ctr * 100) END"

FEED_DIGEST_SQL = f"""WITH k AS ({FEED_KPIS_DAY_SQL}), t AS (SELECT *, {_CTR_TEXT_SQL} AS ctr_text FROM k)
SELECT date, dau, views, likes, ctr, ctr_text,
       printf('Feed report for %s: DAU %d, views %d, likes %d, CTR %s',
              strftime(date, '%Y-%m-%d'), dau, views, likes, coalesce(ctr_text, 'n/a')) AS text
FROM t"""

APP_DIGEST_SQL = f"""WITH k AS ({APP_KPIS_SQL}),
t AS (SELECT *, {_CTR_TEXT_SQL} AS ctr_text FROM k WHERE date = DATE '{_Y}')
SELECT date, likes, views, ctr, ctr_text, messages_sent,
       printf('App report for %s: likes %d, views %d, CTR %s, messages sent %d',
              strftime(date, '%Y-%m-%d'), likes, views, coalesce(ctr_text, 'n/a'), messages_sent) AS text
FROM t"""
