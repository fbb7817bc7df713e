"""Reference SQL (DuckDB) for the country and week analyses, over the raw tables registered as views by name."""

from quarry.plans.ads_sql import AD_FUNNEL_CTE, DISTINCT_LOGS, PARSED_REPORTS, TRAFFIC_CTE

# The Sunday on or before a date.
WEEK_MACRO = "(({0})::DATE - (dayofweek(({0})::DATE))::INTEGER)"
EVENT_WEEK = WEEK_MACRO.format("event_time AT TIME ZONE 'UTC'")
VISIT_WEEK = WEEK_MACRO.format("to_timestamp(visitStartTime) AT TIME ZONE 'UTC'")

TREND_TERM_RUNS_SQL = """
WITH weeks AS (SELECT country_code, term, week, max(score) AS score FROM search_trends GROUP BY ALL),
firsts AS (
    SELECT a.* FROM weeks a WHERE NOT EXISTS (
        SELECT 1 FROM weeks b WHERE b.country_code = a.country_code AND b.term = a.term AND b.week < a.week AND a.week - b.week <= 7)
),
runs AS (
    SELECT w.*, (SELECT max(f.week) FROM firsts f WHERE f.country_code = w.country_code AND f.term = w.term AND f.week <= w.week) AS first_week
    FROM weeks w
)
SELECT country_code, term, first_week, max(week) AS last_week, count(*) AS weeks, max(score) AS peak_score,
       min(week) FILTER (WHERE score = peak) AS peak_week
FROM (SELECT *, max(score) OVER (PARTITION BY country_code, term, first_week) AS peak FROM runs)
GROUP BY country_code, term, first_week"""

WEEKLY_COUNTRY_PANEL_SQL = f"""
WITH t AS (
    SELECT country_name AS country, {WEEK_MACRO.format("week")} AS week, count(DISTINCT term) AS terms, avg(score) AS mean_score
    FROM (SELECT DISTINCT term, country_code, country_name, week, score, rank, percent_gain FROM search_trends)
    WHERE country_name IS NOT NULL GROUP BY 1, 2
),
e AS (
    SELECT country, {EVENT_WEEK} AS week, count(*) FILTER (WHERE user_action = 'click') AS clicks,
           count(*) FILTER (WHERE user_action = 'view') AS views, count(*) FILTER (WHERE user_action = 'purchase') AS purchases
    FROM (SELECT DISTINCT log_id, country, event_time, user_action FROM ad_events) WHERE country IS NOT NULL GROUP BY 1, 2
),
s AS (
    SELECT geoNetwork.country AS country, {VISIT_WEEK} AS week, count(*) AS sessions,
           sum(totals.pageviews) AS pageviews, sum(totals.transactions) AS transactions
    FROM (SELECT DISTINCT * FROM web_sessions) WHERE geoNetwork.country IS NOT NULL GROUP BY 1, 2
)
SELECT country, week, coalesce(terms, 0) AS terms, mean_score, coalesce(clicks, 0) AS clicks, coalesce(views, 0) AS views,
       coalesce(purchases, 0) AS purchases, coalesce(sessions, 0) AS sessions, coalesce(pageviews, 0)::BIGINT AS pageviews,
       coalesce(transactions, 0)::BIGINT AS transactions
FROM t FULL JOIN e USING (country, week) FULL JOIN s USING (country, week)"""

COUNTRY_AD_COVERAGE_SQL = "WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + "," + AD_FUNNEL_CTE + "," + TRAFFIC_CTE + """,
a AS (SELECT country, count(*) AS ads, sum(ad_performance.impressions) AS impressions FROM funnel GROUP BY country),
t AS (SELECT country_name AS country, count(DISTINCT term) AS terms FROM search_trends GROUP BY country_name),
aligned AS (
    SELECT country, coalesce(ads, 0) AS ads, coalesce(impressions, 0)::BIGINT AS impressions, coalesce(pageviews, 0) AS pageviews,
           coalesce(transactions, 0) AS transactions, coalesce(terms, 0) AS terms
    FROM a FULL JOIN traffic USING (country) FULL JOIN t USING (country) WHERE country <> '(not set)'
)
SELECT *, impressions / nullif(sum(impressions) OVER (), 0)::DOUBLE AS impression_share,
       pageviews / nullif(sum(pageviews) OVER (), 0)::DOUBLE AS pageview_share
FROM aligned"""

# Exact counts, which the estimates are held against.
AD_WEEKLY_REACH_SQL = f"""
WITH seen AS (SELECT DISTINCT ad_id, {EVENT_WEEK} AS week, country FROM ad_events WHERE ad_id IS NOT NULL),
visits AS (SELECT DISTINCT geoNetwork.country AS country, {VISIT_WEEK} AS week, fullVisitorId || ':' || visitId AS visit FROM web_sessions)
SELECT ad_id, week, count(DISTINCT country) AS countries, count(DISTINCT visit) AS sessions
FROM seen LEFT JOIN visits USING (country, week) GROUP BY ad_id, week"""
