"""Web session jobs: flattening, per-country summaries, masking and session statistics.

Input: ``web_sessions``, one nested row per visit (``totals``, ``trafficSource``, ``device`` and
``geoNetwork`` structs). Countries and media are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import mask_edges, mask_where
from quarry.functions.time import week_start
from quarry.operators.aggregate import pairwise_corr, with_total_share
from quarry.plans.common import lasting_store, source_scope
from quarry.sources.store import Store
from quarry.sources.tables import load

NAMESPACE = "sessions"


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "web_sessions")


def _store(spark: SparkSession, data_dir: str, store_root: str | None) -> Store:
    return Store(spark, store_root, NAMESPACE, source_scope(spark, NAMESPACE, data_dir))


# -- transformations ------------------------------------------------------------------------

def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """One flat row per session with the nested fields lifted to columns."""
    return sessions.select(
        "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date",
        F.col("totals.visits").alias("visits"),
        F.col("totals.hits").alias("hits"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("trafficSource.medium").alias("medium"),
        F.col("device.deviceCategory").alias("device_category"),
        F.col("geoNetwork.country").alias("country"),
    )


def country_traffic(sessions: DataFrame) -> DataFrame:
    """Page views (NULL when all are NULL) and transactions (0 when all are NULL) per country."""
    return sessions.groupBy(F.col("geoNetwork.country").alias("country")).agg(
        F.sum("totals.pageviews").cast("long").alias("pageviews"),
        F.coalesce(F.sum("totals.transactions"), F.lit(0)).cast("long").alias("transactions"),
    )


def country_session_counts(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(F.col("geoNetwork.country").alias("country")).agg(
        F.count(F.lit(1)).cast("long").alias("session_count")
    )


def masked_metrics(sessions: DataFrame, country: str) -> DataFrame:
    """The sessions of one country with page views and hits hidden."""
    rows = sessions.where(F.col("geoNetwork.country") == F.lit(country))
    hidden = F.col("geoNetwork.country") == F.lit(country)
    return rows.select(
        "fullVisitorId",
        F.col("geoNetwork.country").alias("country"),
        mask_where(hidden, F.col("totals.pageviews")).cast("long").alias("pageviews"),
        mask_where(hidden, F.col("totals.hits")).cast("long").alias("hits"),
    )


def masked_ids(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "fullVisitorId",
        mask_edges(F.col("fullVisitorId")).alias("masked_fullVisitorID"),
        "visitId",
        "date",
    )


def visitor_stats(sessions: DataFrame) -> DataFrame:
    """Per visitor over distinct session rows: count, first/last start, totals, top visit number."""
    distinct = sessions.distinct()
    return distinct.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.min("visitStartTime").alias("first_start"),
        F.max("visitStartTime").alias("last_start"),
        F.coalesce(F.sum("totals.pageviews"), F.lit(0)).cast("long").alias("pageviews"),
        F.coalesce(F.sum("totals.transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.max("visitNumber").alias("max_visit_number"),
    )


def share_by_medium(sessions: DataFrame) -> DataFrame:
    media = sessions.select(F.col("trafficSource.medium").alias("medium"))
    return with_total_share(media, "medium", "session_count")


SESSION_MEASURES = (
    ("hits", "totals.hits"),
    ("pageviews", "totals.pageviews"),
    ("transactions", "totals.transactions"),
    ("visitNumber", "visitNumber"),
)


def session_correlations(sessions: DataFrame) -> DataFrame:
    return pairwise_corr(sessions, SESSION_MEASURES)


def visitor_reach(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and approximately distinct visitors per country (HyperLogLog++)."""
    return sessions.groupBy(F.col("geoNetwork.country").alias("country")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.approx_count_distinct("fullVisitorId", rsd).cast("long").alias("visitors"),
    )


def outcomes_by_device(sessions: DataFrame) -> DataFrame:
    """Per device category and medium over distinct sessions: sessions, page views, transactions
    and the share of sessions with at least one transaction."""
    distinct = sessions.distinct()
    return distinct.groupBy(
        F.col("device.deviceCategory").alias("device_category"), F.col("trafficSource.medium").alias("medium")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.coalesce(F.sum("totals.pageviews"), F.lit(0)).cast("long").alias("pageviews"),
        F.coalesce(F.sum("totals.transactions"), F.lit(0)).cast("long").alias("transactions"),
        (F.count_if(F.col("totals.transactions") > 0) / F.count(F.lit(1))).alias("converting_share"),
    )


def session_week() -> Column:
    """The week, from Sunday, in which a session started (UTC)."""
    return week_start(F.timestamp_seconds("visitStartTime"))


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """For visitors who first came in one week, how many came back how many weeks later.

    A visitor's weeks are gathered as a set, which has one entry per week of the table at most, so only
    these sets are shuffled and not the sessions.
    """
    visitors = sessions.select("fullVisitorId", session_week().alias("week")).groupBy("fullVisitorId").agg(F.collect_set("week").alias("weeks"))
    visits = visitors.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = visits.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("long").alias("weeks_since")).agg(
        F.count(F.lit(1)).cast("long").alias("visitors"))
    # All visitors of a cohort are there in its first week.
    whole = F.max(F.when(F.col("weeks_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_since", whole.alias("cohort_visitors"), "visitors",
                         (F.col("visitors") / whole).alias("retained_share"))


def session_day(sessions: DataFrame) -> DataFrame:
    """Sessions with ``batch_day``: the UTC day of the visit start, the unit of incremental loads."""
    return sessions.withColumn("batch_day", F.to_date(F.timestamp_seconds("visitStartTime")))


# -- jobs -----------------------------------------------------------------------------------

def sessions_flat_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Flatten every session and store the flat table, replacing an earlier copy."""
    store = _store(spark, data_dir, store_root)
    return store.save(flatten_sessions(_sessions(spark, data_dir)), "sessions_flat")


def country_sessions_summary(spark: SparkSession, data_dir: str, store_root: str | None = None,
                             min_count: int = 10) -> DataFrame:
    """Store session counts per country, then read back those above ``min_count``, largest first."""
    store = _store(spark, data_dir, store_root)
    summary = store.save(country_session_counts(_sessions(spark, data_dir)), "country_sessions")
    return summary.where(F.col("session_count") > min_count).orderBy(F.desc("session_count"))


def sessions_masked_metrics(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    return masked_metrics(_sessions(spark, data_dir), country)


def sessions_masked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_ids(_sessions(spark, data_dir))


def country_traffic_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Page views and transactions per country, written as a table."""
    store = _store(spark, data_dir, store_root)
    return store.save(country_traffic(_sessions(spark, data_dir)), "country_traffic")


def visitor_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_stats(_sessions(spark, data_dir))


def sessions_dedup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Each distinct session row once (all nested fields compared), written as a table."""
    store = _store(spark, data_dir, store_root)
    return store.save(_sessions(spark, data_dir).distinct(), "sessions_dedup")


def session_share_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_medium(_sessions(spark, data_dir))


def session_pairwise_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_correlations(_sessions(spark, data_dir))


def visitor_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_reach(_sessions(spark, data_dir))


def visitor_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(_sessions(spark, data_dir))


def session_outcomes_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes_by_device(_sessions(spark, data_dir))


def refresh_country_summary(store: Store, sessions: DataFrame, days: list | None = None) -> DataFrame:
    """Merge daily batches of sessions into the stored summary.

    A batch is the set of sessions starting on one UTC day. Counts are kept per day and country, and
    a day that arrives again is replaced whole, so neither a rerun nor late sessions of a known day
    count twice or get lost. ``days`` limits the run to some batches.
    """
    dated = session_day(sessions)
    if days is not None:
        dated = dated.where(F.col("batch_day").isin([F.lit(str(d)).cast("date") for d in days]))
    batch = dated.groupBy("batch_day", F.col("geoNetwork.country").alias("country")).agg(
        F.count(F.lit(1)).cast("long").alias("session_count"))

    def combine(current: DataFrame | None) -> DataFrame:
        if current is None:
            return batch
        fresh = batch.select(F.col("batch_day").alias("_day")).distinct()
        return current.join(fresh, F.col("batch_day").eqNullSafe(F.col("_day")), "left_anti").unionByName(batch)

    merged = store.merge("country_days", combine)
    summary = merged.groupBy("country").agg(F.sum("session_count").cast("long").alias("session_count"))
    return store.save(summary, "country_summary")


def country_summary_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None,
                            days: list | None = None, target: str | None = None) -> DataFrame:
    """Keep the per-country session summary current by merging daily batches."""
    store = lasting_store(spark, store_root, NAMESPACE, data_dir, target)
    return refresh_country_summary(store, _sessions(spark, data_dir), days)
