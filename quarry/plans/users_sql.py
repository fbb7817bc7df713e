"""Reference SQL (DuckDB) for the user jobs, over the raw tables registered as views by name."""

# Newest value per row key and qualifier, with UTF-8 decoding that gives NULL for invalid bytes.
LATEST_CTE = """
newest AS (
    SELECT row_key,
           arg_max(value, version) FILTER (WHERE family = 'user_info' AND qualifier = 'user_info') AS user_name,
           arg_max(value, version) FILTER (WHERE family = 'activity_log' AND qualifier = 'activity') AS activity,
           arg_max(value, version) FILTER (WHERE family = 'activity_log' AND qualifier = 'activity_log') AS activity_log
    FROM user_cells GROUP BY row_key
),
latest AS (
    SELECT row_key, TRY(decode(user_name)) AS user_name, TRY(decode(activity)) AS activity,
           TRY(decode(activity_log)) AS activity_log
    FROM newest
)"""

ACTIVITY_CELLS_CTE = """
batch AS (
    SELECT row_key, family, qualifier, version, min(value) AS value FROM (
        SELECT user_name AS row_key, 'activity_log' AS family, 'activity' AS qualifier, activity_time AS version,
               encode(activity_type) AS value
        FROM activity_log WHERE activity_time IS NOT NULL AND activity_type IS NOT NULL
        UNION ALL
        SELECT user_name, 'activity_log', 'activity_log', activity_time,
               encode(strftime(activity_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'))
        FROM activity_log WHERE activity_time IS NOT NULL
    ) GROUP BY row_key, family, qualifier, version
)"""

ACTIVITY_TO_CELLS_SQL = "WITH" + ACTIVITY_CELLS_CTE + "\nSELECT * FROM batch"

CELLS_UPSERT_SQL = "WITH" + ACTIVITY_CELLS_CTE + """
SELECT row_key, family, qualifier, version, value FROM batch
UNION ALL
SELECT s.row_key, s.family, s.qualifier, s.version, s.value FROM user_cells s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.row_key = s.row_key AND b.family = s.family
                  AND b.qualifier = s.qualifier AND b.version = s.version)"""

CELL_AT_POSITION_SQL = """
WITH fam AS (SELECT * FROM user_cells WHERE family = 'user_info'),
cols AS (
    SELECT row_key, qualifier, row_number() OVER (PARTITION BY row_key ORDER BY qualifier) AS c
    FROM (SELECT DISTINCT row_key, qualifier FROM fam)
),
versions AS (
    SELECT row_key, qualifier, value, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) AS v
    FROM fam
),
picked AS (
    SELECT c.row_key, v.value FROM cols c JOIN versions v ON c.row_key = v.row_key AND c.qualifier = v.qualifier
    WHERE c.c = 2 AND v.v = 1
)
SELECT k.row_key, p.value FROM (SELECT DISTINCT row_key FROM user_cells) k LEFT JOIN picked p ON k.row_key = p.row_key"""

LATEST_CELL_VALUES_SQL = "WITH" + LATEST_CTE + "\nSELECT row_key, user_name, activity, activity_log FROM latest"

LOGIN_JOIN_SQL = "WITH" + LATEST_CTE + """
SELECT l.row_key AS cell_row_key, l.user_name AS cell_user_name, l.activity AS cell_activity,
       l.activity_log AS cell_activity_log, a.user_name, a.activity_type, a.activity_time, a.location, a.device_type
FROM latest l JOIN activity_log a ON l.user_name = a.user_name
WHERE a.activity_type = 'login'
ORDER BY a.activity_time DESC NULLS LAST"""

LOGIN_PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT user_name, login_at FROM (
        SELECT user_name, TRY_CAST(regexp_replace(activity_log, 'Z$', '') AS TIMESTAMP) AT TIME ZONE 'UTC' AS login_at
        FROM latest WHERE activity = 'login'
        UNION ALL
        SELECT user_name, activity_time FROM activity_log WHERE activity_type = 'login'
    ) WHERE user_name IS NOT NULL AND login_at IS NOT NULL
)"""

LOGIN_LEADERBOARD_SQL = "WITH" + LATEST_CTE + "," + LOGIN_PAIRS_CTE + """
SELECT user_name, login_time, rank() OVER (ORDER BY login_time DESC) AS rank FROM (
    SELECT user_name, count(*) AS login_time FROM pairs GROUP BY user_name
    ORDER BY login_time DESC, user_name ASC LIMIT 2
)"""

USER_ACTIONS_CTE = """
names AS (
    SELECT row_key, TRY(decode(newest_name)) AS user_name FROM (
        SELECT row_key, arg_max(value, version) FILTER (WHERE family = 'user_info' AND qualifier = 'user_info') AS newest_name
        FROM user_cells GROUP BY row_key)
),
triples AS (
    SELECT DISTINCT user_name, activity_type, action_time FROM (
        SELECT n.user_name, TRY(decode(c.value)) AS activity_type, c.version AS action_time
        FROM user_cells c JOIN names n ON c.row_key = n.row_key
        WHERE c.family = 'activity_log' AND c.qualifier = 'activity'
        UNION ALL
        SELECT user_name, activity_type, activity_time FROM activity_log
    ) WHERE user_name IS NOT NULL AND activity_type IS NOT NULL AND action_time IS NOT NULL
)"""

USER_ACTIVITY_SUMMARY_SQL = "WITH" + USER_ACTIONS_CTE + """
SELECT user_name, activity_type, count(*) AS actions FROM triples GROUP BY ALL"""

PURCHASE_LOGIN_PATHS_SQL = "WITH" + USER_ACTIONS_CTE + """,
paths AS (
    SELECT p.user_name, p.action_time AS purchase_time, max(l.action_time) AS last_login
    FROM triples p LEFT JOIN triples l ON l.user_name = p.user_name AND l.activity_type = 'login' AND l.action_time <= p.action_time
    WHERE p.activity_type = 'purchase' GROUP BY ALL
)
SELECT p.user_name, purchase_time, last_login, count(v.user_name) AS views
FROM paths p LEFT JOIN triples v ON v.user_name = p.user_name AND v.activity_type = 'view' AND v.action_time <= purchase_time
    AND (last_login IS NULL OR v.action_time >= last_login)
GROUP BY ALL"""

USER_RENAMES_SQL = """
WITH names AS (
    SELECT row_key, TRY(decode(value)) AS name, row_number() OVER (PARTITION BY row_key ORDER BY version DESC) AS place
    FROM user_cells WHERE family = 'user_info' AND qualifier = 'user_info'
)
SELECT a.row_key, a.name AS user_name, b.name AS previous_name FROM names a JOIN names b ON a.row_key = b.row_key
WHERE a.place = 1 AND b.place = 2 AND b.name IS NOT NULL AND a.name IS DISTINCT FROM b.name"""

ACTIVITY_STREAM_LOGIN_COUNTS_SQL = """
SELECT user_name, count(*) AS logins FROM (SELECT DISTINCT * FROM activity_log WHERE activity_type = 'login')
GROUP BY user_name"""
