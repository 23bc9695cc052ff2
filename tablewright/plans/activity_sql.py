r"""Reference SQL (DuckDB dialect) for the activity-log jobs, over tables registered as views by name.

``EVENT_TIME`` restates the time stamp rule: trimmed text of the shape yyyy-MM-dd with an optional
space or 'T' and HH:mm:ss plus up to six fraction digits, naming a real date and time.
"""

TRIMMED = r"regexp_replace(time_stamp, '^\s+|\s+$', '', 'g')"
EVENT_TIME = (
    rf"CASE WHEN regexp_full_match({TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?)?')"
    rf" AND NOT regexp_matches({TRIMMED}, '[ T]24:') THEN TRY_CAST(replace({TRIMMED}, 'T', ' ') AS TIMESTAMP) END"
)

TIMED = f"timed AS (SELECT *, {EVENT_TIME} AS event_time FROM activity_log)"
VALID_ACTIONS = f"""{TIMED},
valid AS (
  SELECT DISTINCT ON (log_id) *, CAST(event_time AS DATE) AS event_date
  FROM timed WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""

USER_RECENT_ACTION_COUNTS = f"""
WITH {TIMED}
SELECT user_id, count(DISTINCT log_id) AS actions FROM timed
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND CAST(event_time AS DATE) >= DATE '2025-03-13'
GROUP BY user_id
"""

RECENT_ACTIVITY_ROWS = f"""
WITH {TIMED}
SELECT log_id, user_id, user_activity, time_stamp, CAST(event_time AS DATE) AS event_date FROM timed
WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-02-08' AND DATE '2025-02-15'
"""

ACTIVITY_COLUMNS_RENAMED = """
SELECT log_id AS action_id, user_id AS actor_id, user_activity AS action, time_stamp AS action_time_text,
       received_at AS arrived_at
FROM activity_log
"""

ACTIVITY_DATES_PARSED = f"""
WITH {TIMED}
SELECT log_id, user_id, user_activity, CAST(event_time AS DATE) AS time_stamp, received_at FROM timed
"""

ACTIVITY_DATE_PARTS = f"""
WITH {TIMED}, d AS (SELECT log_id, CAST(event_time AS DATE) AS event_date FROM timed)
SELECT log_id, event_date, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(day(event_date) AS INTEGER) AS day
FROM d
"""

DAILY_ACTIVE_USERS = f"""
WITH {TIMED}
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT log_id) AS actions
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

USER_SESSIONS = f"""
WITH {VALID_ACTIONS},
g AS (
  SELECT user_id, log_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM valid WINDOW w AS (PARTITION BY user_id ORDER BY event_time, log_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, log_id) AS session FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS actions
FROM s GROUP BY user_id, session
"""

USER_ACTIVITY_MIX = r"""
WITH a AS (
  SELECT user_id, log_id, lower(regexp_replace(user_activity, '^\s+|\s+$', '', 'g')) AS activity
  FROM activity_log)
SELECT user_id, activity, count(DISTINCT log_id) AS actions FROM a
WHERE user_id IS NOT NULL AND activity IS NOT NULL AND activity <> ''
GROUP BY user_id, activity
"""

TOP_ACTIVE_USERS = """
WITH u AS (SELECT user_id, count(DISTINCT log_id) AS actions FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INTEGER) AS rank, * FROM u)
SELECT rank, user_id, actions FROM r WHERE rank <= 10
"""

ACTIVITY_BY_DAY_JSON = f"""
WITH {TIMED}
SELECT log_id, user_id, user_activity, event_time, received_at, CAST(year(event_time) AS INTEGER) AS year,
       CAST(month(event_time) AS INTEGER) AS month, CAST(day(event_time) AS INTEGER) AS day
FROM timed WHERE event_time IS NOT NULL
"""

DUPLICATE_LOG_IDS = """
SELECT log_id, count(*) AS copies FROM activity_log GROUP BY log_id HAVING count(*) > 1
"""

LATE_ARRIVALS = f"""
WITH {TIMED}
SELECT DISTINCT log_id, user_id, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM timed
WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 3600000000
"""

ROLLING_7DAY_ACTIONS = f"""
WITH {VALID_ACTIONS},
d AS (SELECT user_id, event_date, count(*) AS day_actions FROM valid GROUP BY user_id, event_date)
SELECT user_id, event_date, day_actions,
       CAST(sum(day_actions) OVER (PARTITION BY user_id ORDER BY event_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS actions_7d
FROM d
"""

ACTIVITY_LOG_QUARANTINE = f"""
WITH {TIMED},
r AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user'
                 WHEN user_activity IS NULL OR regexp_replace(user_activity, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_activity'
                 WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM timed)
SELECT log_id, user_id, user_activity, time_stamp, reason FROM r WHERE reason IS NOT NULL
"""

ACTIVITY_LOG_PUBLISH = f"""
WITH {TIMED}
SELECT log_id, user_id, user_activity, event_time, CAST(event_time AS DATE) AS login_date,
       strftime(CAST(event_time AS DATE), '%Y-%m-%d') AS login_day
FROM timed
"""

ACTIVITY_LOG_APPEND = """
SELECT log_id, user_id, user_activity, time_stamp, received_at, CAST(received_at AS DATE) AS arrival_date
FROM activity_log
"""

STREAM_DAILY_ACTION_COUNTS = f"""
WITH {VALID_ACTIONS}
SELECT user_id, event_date, count(*) AS actions FROM valid GROUP BY user_id, event_date
"""

LATE_ARRIVAL_SHARE_BY_DAY = f"""
WITH {TIMED},
d AS (
  SELECT CAST(received_at AS DATE) AS arrival_date, count(DISTINCT log_id) AS actions,
         count(DISTINCT CASE WHEN event_time IS NOT NULL
                              AND epoch_us(received_at) - epoch_us(event_time) > 3600000000 THEN log_id END) AS late_actions
  FROM timed GROUP BY 1)
SELECT arrival_date, actions, late_actions, late_actions / actions AS late_share FROM d
"""

DAILY_PURCHASE_FUNNEL = rf"""
WITH {VALID_ACTIONS},
a AS (
  SELECT event_date, user_id, row(event_time, log_id) AS moment,
         lower(regexp_replace(user_activity, '^\s+|\s+$', '', 'g')) AS activity
  FROM valid),
v AS (SELECT event_date, user_id, min(moment) AS moment FROM a WHERE activity = 'view' GROUP BY ALL),
c AS (
  SELECT event_date, user_id, min(a.moment) AS moment FROM a JOIN v USING (event_date, user_id)
  WHERE activity = 'click' AND a.moment > v.moment GROUP BY ALL),
p AS (
  SELECT DISTINCT event_date, user_id FROM a JOIN c USING (event_date, user_id)
  WHERE activity = 'purchase' AND a.moment > c.moment)
SELECT event_date, count(DISTINCT user_id) AS users,
       (SELECT count(*) FROM v WHERE v.event_date = a.event_date) AS viewed,
       (SELECT count(*) FROM c WHERE c.event_date = a.event_date) AS clicked,
       (SELECT count(*) FROM p WHERE p.event_date = a.event_date) AS purchased
FROM a GROUP BY event_date
"""

# Sessions open at each start of a session and at each midnight; the count can only be highest there.
PEAK_CONCURRENT_SESSIONS = f"""
WITH s AS ({USER_SESSIONS}),
m AS (
  SELECT session_start AS moment FROM s
  UNION
  SELECT unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) FROM s),
o AS (
  SELECT moment, count(*) AS open FROM m JOIN s ON moment >= session_start AND moment <= session_end GROUP BY moment)
SELECT CAST(moment AS DATE) AS event_date, open AS peak_sessions, moment AS peak_at FROM o
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY open DESC, moment) = 1
"""

# An action counts if it is received within 72 hours.  The stream ends with the last arrival, and what lies
# more than 72.5 hours before that is settled.
IN_TIME = VALID_ACTIONS.replace("event_time IS NOT NULL)", "received_at - event_time <= INTERVAL 72 HOUR)")
SETTLED = "(SELECT max(received_at) - INTERVAL 72 HOUR - INTERVAL 30 MINUTE FROM activity_log)"

STREAM_USER_SESSIONS = f"""
WITH u AS ({USER_SESSIONS.replace(VALID_ACTIONS, IN_TIME)})
SELECT * FROM u WHERE session_end < {SETTLED}
"""

STREAM_VIEW_TO_PURCHASE = rf"""
WITH {IN_TIME},
a AS (SELECT *, lower(regexp_replace(user_activity, '^\s+|\s+$', '', 'g')) AS activity FROM valid)
SELECT v.log_id AS view_id, v.user_id, v.event_time AS viewed_at, p.log_id AS purchase_id, p.event_time AS purchased_at
FROM a v JOIN a p ON v.user_id = p.user_id AND v.activity = 'view' AND p.activity = 'purchase'
  AND (p.event_time > v.event_time OR p.event_time = v.event_time AND p.log_id > v.log_id)
  AND p.event_time <= v.event_time + INTERVAL 30 MINUTE
WHERE v.event_time < {SETTLED}
QUALIFY row_number() OVER (PARTITION BY v.log_id ORDER BY p.event_time, p.log_id) = 1
"""
