"""Reference SQL (DuckDB) for the ad jobs, over the raw tables registered as views by name.

Each constant states what its job returns in plain SQL; tests run both and compare.
Timestamps are read in UTC; ratios are rounded on decimals, half away from zero.
"""

# Each report parsed: valid when strict JSON holding an object; counts from JSON integers or
# digit-only strings.
PARSED_REPORTS = """
parsed AS (
    SELECT ad_id, report_date, ad_performance AS raw,
           coalesce(json_valid(ad_performance), false)
             AND CASE WHEN json_valid(ad_performance) THEN json_type(ad_performance::JSON) = 'OBJECT' END
             AS valid
    FROM ad_performance
),
reports AS (
    SELECT ad_id, report_date, raw,
           struct_pack(
             region_id := json_extract_string(raw, '$.region_id'),
             impressions := CASE
                 WHEN json_type(raw, '$.impressions') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(raw, '$.impressions') AS BIGINT)
                 WHEN json_type(raw, '$.impressions') = 'VARCHAR' AND regexp_full_match(json_extract_string(raw, '$.impressions'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(raw, '$.impressions') AS BIGINT) END,
             clicks := CASE
                 WHEN json_type(raw, '$.clicks') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(raw, '$.clicks') AS BIGINT)
                 WHEN json_type(raw, '$.clicks') = 'VARCHAR' AND regexp_full_match(json_extract_string(raw, '$.clicks'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(raw, '$.clicks') AS BIGINT) END,
             conversions := CASE
                 WHEN json_type(raw, '$.conversions') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(raw, '$.conversions') AS BIGINT)
                 WHEN json_type(raw, '$.conversions') = 'VARCHAR' AND regexp_full_match(json_extract_string(raw, '$.conversions'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(raw, '$.conversions') AS BIGINT) END,
             country := json_extract_string(raw, '$.country')
           ) AS ad_performance
    FROM parsed WHERE valid
),
latest AS (
    SELECT ad_id, max(report_date) AS report_date, arg_max(ad_performance, report_date) AS ad_performance
    FROM reports GROUP BY ad_id
)"""

DISTINCT_LOGS = """
logs AS (
    SELECT DISTINCT ON (log_id) log_id, event_time, ad_id, user_action, country, ingest_time
    FROM ad_events
)"""

AD_FUNNEL_CTE = """
funnel_counts AS (
    SELECT ad_id, country,
           count(*) FILTER (WHERE user_action = 'click') AS click_num,
           count(*) FILTER (WHERE user_action = 'view') AS view_num,
           count(*) FILTER (WHERE user_action = 'purchase') AS purchase_num
    FROM logs GROUP BY ad_id, country
),
funnel AS (
    SELECT l.ad_id, l.ad_performance,
           CASE WHEN l.ad_performance.impressions <> 0
                THEN l.ad_performance.clicks::DOUBLE / l.ad_performance.impressions END AS CTR,
           c.country, c.click_num, c.view_num, c.purchase_num
    FROM latest l JOIN funnel_counts c
      ON l.ad_id = c.ad_id AND l.ad_performance.country = c.country
)"""

TRENDS_CLEAN_CTE = """
trend_stats AS (
    SELECT min(score)::DOUBLE AS lo, max(score)::DOUBLE AS hi,
           round(avg(score)::DECIMAL(38, 12), 1)::DOUBLE AS m
    FROM search_trends
),
trends AS (
    SELECT t.country_code, t.country_name, t.term, t.week,
           CASE WHEN s.hi <> s.lo THEN
             round(((coalesce(t.score::DOUBLE, s.m) - s.lo) / (s.hi - s.lo))::DECIMAL(38, 12), 3)::DOUBLE
           END AS score,
           (CASE WHEN t.score IS NULL THEN 1 ELSE 0 END)::BIGINT AS score_null
    FROM search_trends t CROSS JOIN trend_stats s
)"""

GEO_COVERAGE_CTE = """
targets AS (
    SELECT CASE WHEN regexp_full_match(criteria_id, '[+-]?[0-9]+') THEN TRY_CAST(criteria_id AS DECIMAL(38, 0)) END AS id,
           country_code
    FROM geo_targets
),
mapping AS (
    SELECT CASE WHEN regexp_full_match(ads_criteria_id, '[+-]?[0-9]+') THEN TRY_CAST(ads_criteria_id AS DECIMAL(38, 0)) END AS id,
           target_country_region AS country_name, target_city, target_region
    FROM geo_mapping
),
coverage AS (
    SELECT t.country_code, m.country_name,
           count(DISTINCT m.target_city)::BIGINT AS target_city_num,
           count(DISTINCT m.target_region)::BIGINT AS target_region_num
    FROM mapping m LEFT JOIN targets t ON m.id = t.id
    GROUP BY t.country_code, m.country_name
)"""

TRAFFIC_CTE = """
traffic AS (
    SELECT geoNetwork.country AS country, sum(totals.pageviews)::BIGINT AS pageviews,
           coalesce(sum(totals.transactions), 0)::BIGINT AS transactions
    FROM web_sessions GROUP BY geoNetwork.country
)"""

INTEGRATED_CTE = """
integrated AS (
    SELECT a.country_code, a.term, a.week, a.score, a.score_null, b.target_city_num, b.target_region_num,
           c.ad_id, c.ad_performance, c.CTR, c.country, c.click_num, c.view_num, c.purchase_num,
           d.pageviews, d.transactions
    FROM trends a
    LEFT JOIN coverage b ON a.country_code = b.country_code
    LEFT JOIN funnel c ON a.country_name = c.country
    LEFT JOIN traffic d ON a.country_name = d.country
)"""

WITH_INTEGRATED = ("WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + "," + AD_FUNNEL_CTE + "," + TRENDS_CLEAN_CTE
                   + "," + GEO_COVERAGE_CTE + "," + TRAFFIC_CTE + "," + INTEGRATED_CTE)

AD_FUNNEL_SQL = "WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + "," + AD_FUNNEL_CTE + "\nSELECT * FROM funnel"

AD_ACTIONS_LONG_SQL = "WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + """
SELECT l.ad_id, l.ad_performance,
       CASE WHEN l.ad_performance.impressions <> 0 THEN l.ad_performance.clicks::DOUBLE / l.ad_performance.impressions END AS CTR,
       c.country, c.action_num, c.user_action
FROM latest l JOIN (
    SELECT ad_id, user_action, country, count(*) AS action_num FROM logs GROUP BY ad_id, user_action, country
) c ON l.ad_id = c.ad_id AND l.ad_performance.country = c.country"""

TOP_ADS_BY_CLICKS_SQL = "WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + "," + AD_FUNNEL_CTE + """
SELECT row_number() OVER (ORDER BY click_num DESC, ad_id ASC) AS position, ad_id, click_num
FROM funnel ORDER BY click_num DESC, ad_id ASC LIMIT 10"""

AD_PERFORMANCE_PARSE_SQL = "WITH" + PARSED_REPORTS + "\nSELECT ad_id, report_date, ad_performance FROM reports"

AD_PERFORMANCE_LATEST_SQL = "WITH" + PARSED_REPORTS + "\nSELECT ad_id, report_date, ad_performance FROM latest"

TRENDS_CLEAN_SQL = "WITH" + TRENDS_CLEAN_CTE + "\nSELECT * FROM trends"

GEO_COVERAGE_SQL = "WITH" + GEO_COVERAGE_CTE + "\nSELECT * FROM coverage"

AD_INTEGRATED_SQL = WITH_INTEGRATED + "\nSELECT * FROM integrated"

AD_INTEGRATED_LONG_SQL = ("WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + "," + TRENDS_CLEAN_CTE + ","
                          + GEO_COVERAGE_CTE + "," + TRAFFIC_CTE + """,
actions AS (
    SELECT l.ad_id, l.ad_performance,
           CASE WHEN l.ad_performance.impressions <> 0 THEN l.ad_performance.clicks::DOUBLE / l.ad_performance.impressions END AS CTR,
           c.country, c.action_num, c.user_action
    FROM latest l JOIN (
        SELECT ad_id, user_action, country, count(*) AS action_num FROM logs GROUP BY ad_id, user_action, country
    ) c ON l.ad_id = c.ad_id AND l.ad_performance.country = c.country
)
SELECT a.country_code, a.term, a.week, a.score, a.score_null, b.target_city_num, b.target_region_num,
       c.ad_id, c.ad_performance, c.CTR, c.country, c.action_num, c.user_action, d.pageviews, d.transactions
FROM trends a
LEFT JOIN coverage b ON a.country_name = b.country_name
LEFT JOIN actions c ON a.country_name = c.country
LEFT JOIN traffic d ON a.country_name = d.country""")

REGIONAL_TOP_TERMS_SQL = WITH_INTEGRATED + """
SELECT term, country, score FROM (
    SELECT term, country, score, rank() OVER (PARTITION BY country ORDER BY score DESC NULLS LAST) AS r
    FROM integrated WHERE week = DATE '2024-12-01' AND country IS NOT NULL
) WHERE r <= 5"""

AD_CORRELATIONS_SQL = WITH_INTEGRATED + """,
measures AS (
    SELECT score::DOUBLE AS v1, ad_performance.conversions::DOUBLE AS v2, pageviews::DOUBLE AS v3,
           transactions::DOUBLE AS v4 FROM integrated
),
pairs AS (
    SELECT 'score' AS var1, 'ad_performance.conversions' AS var2, regr_sxy(v2, v1) AS sxy, regr_sxx(v2, v1) AS sxx, regr_syy(v2, v1) AS syy, 1 AS o FROM measures
    UNION ALL SELECT 'score', 'pageviews', regr_sxy(v3, v1), regr_sxx(v3, v1), regr_syy(v3, v1), 2 FROM measures
    UNION ALL SELECT 'score', 'transactions', regr_sxy(v4, v1), regr_sxx(v4, v1), regr_syy(v4, v1), 3 FROM measures
    UNION ALL SELECT 'ad_performance.conversions', 'pageviews', regr_sxy(v3, v2), regr_sxx(v3, v2), regr_syy(v3, v2), 4 FROM measures
    UNION ALL SELECT 'ad_performance.conversions', 'transactions', regr_sxy(v4, v2), regr_sxx(v4, v2), regr_syy(v4, v2), 5 FROM measures
    UNION ALL SELECT 'pageviews', 'transactions', regr_sxy(v4, v3), regr_sxx(v4, v3), regr_syy(v4, v3), 6 FROM measures
)
SELECT var1, var2,
       coalesce(CASE WHEN sxx * syy > 0 THEN round((sxy / sqrt(sxx * syy))::DECIMAL(38, 12), 4)::DOUBLE END, 0.0) AS corr
FROM pairs ORDER BY o"""

CTR_BY_COUNTRY_SQL = WITH_INTEGRATED + """
SELECT country, round(avg(CTR)::DECIMAL(38, 12), 2)::DOUBLE AS CTR
FROM integrated WHERE CTR IS NOT NULL GROUP BY country ORDER BY avg(CTR) DESC"""

CTR_BY_AD_SQL = WITH_INTEGRATED + """
SELECT ad_id, avg(CTR) AS CTR FROM integrated WHERE CTR IS NOT NULL GROUP BY ad_id ORDER BY CTR DESC"""

SCORE_MISSING_SHARE_SQL = WITH_INTEGRATED + """,
groups AS (SELECT score_null, count(*) AS row_count FROM integrated GROUP BY score_null),
total AS (SELECT count(*) AS n FROM integrated)
SELECT score_null, false AS is_total, row_count,
       round((100.0 * row_count / n)::DECIMAL(38, 12), 1)::DOUBLE AS share_pct
FROM groups CROSS JOIN total
UNION ALL SELECT NULL, true, n, 100.0 FROM total"""

DASHBOARD_TOP_TERMS_SQL = WITH_INTEGRATED + """
SELECT country, week, term, mean_score, r AS rank FROM (
    SELECT country, NULL::DATE AS week, term, avg(score::DECIMAL(18, 3))::DOUBLE AS mean_score,
           rank() OVER (PARTITION BY country ORDER BY avg(score::DECIMAL(18, 3)) DESC NULLS LAST) AS r
    FROM integrated WHERE country IS NOT NULL GROUP BY country, term
) WHERE r <= 10"""

DASHBOARD_CTR_SQL = WITH_INTEGRATED + """
SELECT 'region' AS dimension, ad_performance.region_id AS value, avg(CTR) AS mean_ctr, count(*) AS row_count
FROM integrated WHERE CTR IS NOT NULL GROUP BY ad_performance.region_id
UNION ALL
SELECT 'week', strftime(week, '%Y-%m-%d'), avg(CTR), count(*)
FROM integrated WHERE CTR IS NOT NULL GROUP BY week"""

AD_EVENTS_DEDUP_SQL = "WITH" + DISTINCT_LOGS + "\nSELECT * FROM logs"

AD_DAILY_ACTIONS_SQL = "WITH" + DISTINCT_LOGS + """
SELECT ad_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE user_action = 'click') AS clicks,
       count(*) FILTER (WHERE user_action = 'view') AS views,
       count(*) FILTER (WHERE user_action = 'purchase') AS purchases,
       count(*) FILTER (WHERE user_action IS NULL OR user_action NOT IN ('click', 'view', 'purchase')) AS other_actions
FROM logs WHERE ad_id IS NOT NULL GROUP BY ALL"""

AD_EVENTS_LATE_ROWS_SQL = "WITH" + DISTINCT_LOGS + """
SELECT log_id, ad_id, event_time, ingest_time,
       CAST(trunc((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM logs WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000::BIGINT"""

AD_EVENTS_VALIDATE_SQL = "WITH" + DISTINCT_LOGS + """,
known AS (SELECT DISTINCT ad_id FROM ad_performance WHERE ad_id IS NOT NULL),
checked AS (
    SELECT l.log_id, l.ad_id, l.user_action, l.country,
           CASE WHEN l.ad_id IS NULL THEN 'null_ad_id'
                WHEN k.ad_id IS NULL THEN 'unknown_ad'
                WHEN l.user_action IS NULL OR l.user_action NOT IN ('click', 'view', 'purchase') THEN 'unlisted_action'
                WHEN l.country IS NULL THEN 'null_country' END AS reason
    FROM logs l LEFT JOIN known k ON l.ad_id = k.ad_id
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

AD_COUNTRY_MISMATCH_AUDIT_SQL = "WITH" + PARSED_REPORTS + "," + DISTINCT_LOGS + """
SELECT l.ad_id, l.ad_performance.country AS ad_country,
       count(*) FILTER (WHERE g.country = l.ad_performance.country) AS matched_logs,
       count(*) FILTER (WHERE g.country IS NOT NULL AND (l.ad_performance.country IS NULL OR g.country <> l.ad_performance.country)) AS other_country_logs,
       count(*) FILTER (WHERE g.country IS NULL) AS null_country_logs
FROM latest l JOIN logs g ON l.ad_id = g.ad_id
GROUP BY l.ad_id, l.ad_performance.country"""

AD_LOGS_LOAD_SQL = """
SELECT log_id, event_time AS timestamp, ad_id, user_action, country FROM ad_events"""

TRENDS_GLOBAL_STATS_SQL = """
SELECT avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       count(*) AS total_rows, count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM search_trends"""

TRENDS_LATEST_REFRESH_SQL = """
SELECT term, country_code, country_name, week, score, rank, percent_gain, max(refresh_date) AS refresh_date
FROM search_trends GROUP BY term, country_code, country_name, week, score, rank, percent_gain"""

GEO_UNMATCHED_CRITERIA_SQL = """
WITH targets AS (
    SELECT DISTINCT TRY_CAST(criteria_id AS DECIMAL(38, 0)) AS id FROM geo_targets
    WHERE regexp_full_match(criteria_id, '[+-]?[0-9]+')
)
SELECT m.ads_criteria_id, m.target_country_region, m.target_region, m.target_city,
       CASE WHEN NOT coalesce(regexp_full_match(m.ads_criteria_id, '[+-]?[0-9]+'), false) THEN 'not_integer'
            ELSE 'no_target' END AS reason
FROM geo_mapping m
WHERE NOT coalesce(regexp_full_match(m.ads_criteria_id, '[+-]?[0-9]+'), false)
   OR TRY_CAST(m.ads_criteria_id AS DECIMAL(38, 0)) NOT IN (SELECT id FROM targets WHERE id IS NOT NULL)"""

AD_EVENTS_STREAM_FUNNEL_SQL = "WITH" + DISTINCT_LOGS + """
SELECT ad_id, country,
       count(*) FILTER (WHERE user_action = 'click') AS click_num,
       count(*) FILTER (WHERE user_action = 'view') AS view_num,
       count(*) FILTER (WHERE user_action = 'purchase') AS purchase_num
FROM logs WHERE ad_id IS NOT NULL AND country IS NOT NULL GROUP BY ad_id, country"""

AD_EVENTS_WINDOWED_COUNTS_SQL = "WITH" + DISTINCT_LOGS + """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start, ad_id, count(*) AS events
FROM logs WHERE ad_id IS NOT NULL GROUP BY ALL"""


AD_HOURLY_CLICK_RATE_SQL = "WITH" + DISTINCT_LOGS + """
SELECT ad_id, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour,
       count(*) FILTER (WHERE user_action = 'click') AS clicks,
       count(*) FILTER (WHERE user_action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE user_action = 'view') > 0
            THEN (count(*) FILTER (WHERE user_action = 'click'))::DOUBLE / count(*) FILTER (WHERE user_action = 'view') END AS click_rate
FROM logs WHERE ad_id IS NOT NULL GROUP BY ALL"""
