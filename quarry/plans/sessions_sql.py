"""Reference SQL (DuckDB) for the session jobs, over the raw tables registered as views by name."""

SESSIONS_FLAT_LOAD_SQL = """
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, date, totals.visits AS visits, totals.hits AS hits,
       totals.pageviews AS pageviews, trafficSource.medium AS medium, device.deviceCategory AS device_category,
       geoNetwork.country AS country
FROM web_sessions"""

COUNTRY_SESSIONS_SUMMARY_SQL = """
SELECT geoNetwork.country AS country, count(*) AS session_count
FROM web_sessions GROUP BY geoNetwork.country HAVING count(*) > 10 ORDER BY session_count DESC"""

SESSIONS_MASKED_METRICS_SQL = """
SELECT fullVisitorId, geoNetwork.country AS country, NULL::BIGINT AS pageviews, NULL::BIGINT AS hits
FROM web_sessions WHERE geoNetwork.country = 'United States'"""

SESSIONS_MASKED_IDS_SQL = """
SELECT fullVisitorId,
       CASE WHEN fullVisitorId IS NOT NULL THEN
         '***' || substring(fullVisitorId, 4, greatest(length(fullVisitorId) - 6, 0)) || '***' END AS masked_fullVisitorID,
       visitId, date
FROM web_sessions"""

COUNTRY_TRAFFIC_SQL = """
SELECT geoNetwork.country AS country, sum(totals.pageviews)::BIGINT AS pageviews,
       coalesce(sum(totals.transactions), 0)::BIGINT AS transactions
FROM web_sessions GROUP BY geoNetwork.country"""

VISITOR_SESSION_STATS_SQL = """
SELECT fullVisitorId, count(*) AS sessions, min(visitStartTime) AS first_start, max(visitStartTime) AS last_start,
       coalesce(sum(totals.pageviews), 0)::BIGINT AS pageviews, coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
       max(visitNumber) AS max_visit_number
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY fullVisitorId"""

SESSIONS_DEDUP_SQL = "SELECT DISTINCT * FROM web_sessions"

SESSION_SHARE_BY_MEDIUM_SQL = """
WITH groups AS (SELECT trafficSource.medium AS medium, count(*) AS session_count FROM web_sessions GROUP BY 1),
     total AS (SELECT count(*) AS n FROM web_sessions)
SELECT medium, false AS is_total, session_count, round((100.0 * session_count / n)::DECIMAL(38, 12), 1)::DOUBLE AS share_pct
FROM groups CROSS JOIN total
UNION ALL SELECT NULL, true, n, 100.0 FROM total"""

SESSION_PAIRWISE_CORR_SQL = """
WITH m AS (
    SELECT totals.hits::DOUBLE AS v1, totals.pageviews::DOUBLE AS v2, totals.transactions::DOUBLE AS v3,
           visitNumber::DOUBLE AS v4 FROM web_sessions
),
pairs AS (
    SELECT 'hits' AS var1, 'pageviews' AS var2, regr_sxy(v2, v1) AS sxy, regr_sxx(v2, v1) AS sxx, regr_syy(v2, v1) AS syy, 1 AS o FROM m
    UNION ALL SELECT 'hits', 'transactions', regr_sxy(v3, v1), regr_sxx(v3, v1), regr_syy(v3, v1), 2 FROM m
    UNION ALL SELECT 'hits', 'visitNumber', regr_sxy(v4, v1), regr_sxx(v4, v1), regr_syy(v4, v1), 3 FROM m
    UNION ALL SELECT 'pageviews', 'transactions', regr_sxy(v3, v2), regr_sxx(v3, v2), regr_syy(v3, v2), 4 FROM m
    UNION ALL SELECT 'pageviews', 'visitNumber', regr_sxy(v4, v2), regr_sxx(v4, v2), regr_syy(v4, v2), 5 FROM m
    UNION ALL SELECT 'transactions', 'visitNumber', regr_sxy(v4, v3), regr_sxx(v4, v3), regr_syy(v4, v3), 6 FROM m
)
SELECT var1, var2,
       coalesce(CASE WHEN sxx * syy > 0 THEN round((sxy / sqrt(sxx * syy))::DECIMAL(38, 12), 4)::DOUBLE END, 0.0) AS corr
FROM pairs ORDER BY o"""

COUNTRY_SUMMARY_REFRESH_SQL = """
SELECT geoNetwork.country AS country, count(*) AS session_count FROM web_sessions GROUP BY geoNetwork.country"""

SESSIONS_STREAM_COUNTRY_COUNTS_SQL = """
SELECT geoNetwork.country AS country, count(*) AS sessions
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY geoNetwork.country"""


SESSION_OUTCOMES_BY_DEVICE_SQL = """
SELECT device.deviceCategory AS device_category, trafficSource.medium AS medium, count(*) AS sessions,
       coalesce(sum(totals.pageviews), 0)::BIGINT AS pageviews, coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
       (count(*) FILTER (WHERE totals.transactions > 0))::DOUBLE / count(*) AS converting_share
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY ALL"""

VISITOR_WEEKLY_RETENTION_SQL = """
WITH visits AS (
    SELECT DISTINCT fullVisitorId, day - dayofweek(day)::INTEGER AS week
    FROM (SELECT fullVisitorId, (to_timestamp(visitStartTime) AT TIME ZONE 'UTC')::DATE AS day FROM web_sessions)
),
cohorts AS (SELECT fullVisitorId, min(week) AS cohort_week FROM visits GROUP BY fullVisitorId),
sizes AS (SELECT cohort_week, count(*) AS cohort_visitors FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::BIGINT AS weeks_since, cohort_visitors,
       count(*) AS visitors, count(*) / cohort_visitors::DOUBLE AS retained_share
FROM visits JOIN cohorts USING (fullVisitorId) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_visitors"""
