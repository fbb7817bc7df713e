"""User activity jobs over a wide-column cell store and an activity log.

Inputs: ``user_cells`` (one row per cell version: row key, family, qualifier, version, bytes)
and ``activity_log`` (CSV export of user actions). Family ``user_info`` holds the user name,
family ``activity_log`` holds an action (``activity``) and its time as text (``activity_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import parse_iso_utc
from quarry.functions.text import utf8_text
from quarry.functions.time import iso_utc_text
from quarry.operators.cells import (
    CELL_COLUMNS, cell_at, cells_from_columns, collapse_coordinates, latest_values, nest_cells, upsert_cells,
)
from quarry.operators.ranking import top_k
from quarry.plans.common import lasting_store
from quarry.sources.tables import load

NAMESPACE = "users"
FAMILIES = ("user_info", "activity_log")

# Output column -> (family, qualifier) of the newest-value view.
LATEST_COLUMNS = {
    "user_name": ("user_info", "user_info"),
    "activity": ("activity_log", "activity"),
    "activity_log": ("activity_log", "activity_log"),
}


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "user_cells")


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "activity_log")


# -- transformations ------------------------------------------------------------------------

def activity_cells(activity: DataFrame) -> DataFrame:
    """Activity rows as cells keyed by user name, one per coordinate (least value wins)."""
    timed = activity.where(F.col("activity_time").isNotNull())
    values = {"activity": F.col("activity_type"), "activity_log": iso_utc_text(F.col("activity_time"))}
    cells = cells_from_columns(timed, row_key=F.col("user_name"), family="activity_log", version=F.col("activity_time"), values=values)
    return collapse_coordinates(cells, activity.count() * len(values))


def cell_at_position(cells: DataFrame, family: str = "user_info", column_pos: int = 1,
                     cell_pos: int = 0) -> DataFrame:
    """Per row key, the value at column ``column_pos`` (qualifiers in byte order) and version
    ``cell_pos`` (newest first) of ``family``; NULL when out of range.

    The qualifier list and the version list are ranked with windows limited to the wanted
    position, so a row with very many versions is never gathered into one array.
    """
    fam = cells.where(F.col("family") == F.lit(family))
    qualifiers = fam.select("row_key", "qualifier").distinct()
    column = (
        qualifiers.withColumn("_c", F.row_number().over(Window.partitionBy("row_key").orderBy("qualifier")))
        .where(F.col("_c") == column_pos + 1).drop("_c")
    )
    versions = (
        fam.withColumn("_v", F.row_number().over(
            Window.partitionBy("row_key", "qualifier").orderBy(F.desc("version"))))
        .where(F.col("_v") == cell_pos + 1).select("row_key", "qualifier", "value")
    )
    picked = column.join(versions, ["row_key", "qualifier"]).select("row_key", "value")
    keys = cells.select("row_key").distinct()
    return keys.join(picked, "row_key", "left")


def latest_cell_values(cells: DataFrame) -> DataFrame:
    return latest_values(cells, LATEST_COLUMNS).select("row_key", *LATEST_COLUMNS)


def login_join(cells: DataFrame, activity: DataFrame) -> DataFrame:
    """Each user's newest cells (prefixed ``cell_``) beside their login rows, newest first."""
    latest = latest_cell_values(cells).select(
        F.col("row_key").alias("cell_row_key"),
        F.col("user_name").alias("cell_user_name"),
        F.col("activity").alias("cell_activity"),
        F.col("activity_log").alias("cell_activity_log"),
    )
    logins = activity.where(F.col("activity_type") == F.lit("login"))
    joined = latest.join(logins, latest["cell_user_name"] == logins["user_name"])
    return joined.select(
        "cell_row_key", "cell_user_name", "cell_activity", "cell_activity_log",
        "user_name", "activity_type", "activity_time", "location", "device_type",
    ).orderBy(F.desc_nulls_last("activity_time"))


def login_pairs(cells: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct (user_name, login time) pairs from both sources."""
    latest = latest_cell_values(cells)
    from_cells = latest.where(F.col("activity") == F.lit("login")).select(
        F.col("user_name"), parse_iso_utc(F.col("activity_log")).alias("login_at"))
    from_log = activity.where(F.col("activity_type") == F.lit("login")).select(
        "user_name", F.col("activity_time").alias("login_at"))
    both = from_cells.unionByName(from_log)
    return both.where(F.col("user_name").isNotNull() & F.col("login_at").isNotNull()).distinct()


def login_leaderboard(cells: DataFrame, activity: DataFrame, k: int = 2) -> DataFrame:
    """The first ``k`` users by distinct logins (then name); rank counts users with more logins.

    Only the top ``k`` rows are ranked: every user with more logins than one of them is among
    them, so their ranks equal ranks over all users, and no window spans the whole table.
    """
    counts = login_pairs(cells, activity).groupBy("user_name").agg(
        F.count(F.lit(1)).cast("long").alias("login_time"))
    head = top_k(counts, [F.desc("login_time"), F.asc("user_name")], k, position="_pos")
    ranked = head.withColumn("rank", F.rank().over(Window.orderBy(F.desc("login_time"))).cast("long"))
    return ranked.select("user_name", "login_time", "rank")


def user_actions(cells: DataFrame, activity: DataFrame) -> DataFrame:
    """``user_name``, ``activity_type`` and time ``at`` of the actions in both sources; one in both comes twice."""
    names = latest_values(cells, {"user_name": ("user_info", "user_info")})
    actions = cells.where((F.col("family") == "activity_log") & (F.col("qualifier") == "activity")).select(
        "row_key", utf8_text(F.col("value")).alias("activity_type"), F.col("version").alias("at"))
    from_cells = actions.join(names, "row_key").select("user_name", "activity_type", "at")
    from_log = activity.select("user_name", "activity_type", F.col("activity_time").alias("at"))
    return from_cells.unionByName(from_log).where("user_name IS NOT NULL AND activity_type IS NOT NULL AND at IS NOT NULL")


def login_paths(actions: DataFrame) -> DataFrame:
    """Each purchase with the user's latest login at or before it and the views from then on.

    Actions at one moment are merged first, which also drops repeated ones. Running totals over a
    user's moments then give the views up to the purchase less those before the login, so nothing is joined.
    """
    moments = actions.where(F.col("activity_type").isin("login", "view", "purchase")).groupBy("user_name", "at").agg(
        *(F.max((F.col("activity_type") == kind).cast("int")).alias(kind) for kind in ("login", "view", "purchase")))
    so_far = Window.partitionBy("user_name").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("_views", F.sum("view").over(so_far))
    login = F.max(F.when(F.col("login") == 1, F.struct("at", (F.col("_views") - F.col("view")).alias("before")))).over(so_far)
    return counted.withColumn("_login", login).where("purchase = 1").select(
        "user_name", F.col("at").alias("purchase_time"), F.col("_login.at").alias("last_login"),
        (F.col("_views") - F.coalesce("_login.before", F.lit(0))).cast("long").alias("views"))


def renamed_users(cells: DataFrame) -> DataFrame:
    """Users whose name has changed: the current name and the one before it, by their places in the nested view."""
    nested = nest_cells(cells.where("family = 'user_info' AND qualifier = 'user_info'"), ["user_info"])
    current, previous = (utf8_text(cell_at(F.col("user_info"), 0, version)) for version in (0, 1))
    names = nested.select("row_key", current.alias("user_name"), previous.alias("previous_name"))
    return names.where("previous_name IS NOT NULL AND NOT user_name <=> previous_name")


def user_activity_summary(cells: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct actions per (user, type) from both sources; an action in both counts once."""
    return user_actions(cells, activity).distinct().groupBy("user_name", "activity_type").agg(F.count(F.lit(1)).cast("long").alias("actions"))


# -- jobs -----------------------------------------------------------------------------------

def activity_to_cells(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      target: str | None = None) -> DataFrame:
    """Turn the activity log into cells and append them to the cell log, partitioned by family and batch.

    A batch is known by its content: a rerun writes its partitions again, and other rows make a new batch.
    """
    store = lasting_store(spark, store_root, NAMESPACE, data_dir, target)
    batch = activity_cells(_activity(spark, data_dir))
    rows, content = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
    if rows:
        store.replace_partitions(batch.withColumn("batch", F.lit(f"{rows}_{content}")), "cell_log", ["family", "batch"])
    return batch


def cells_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None, target: str | None = None) -> DataFrame:
    """Merge the activity-log cells into the stored cell table; written as a new complete version.

    Cells that reached ``user_cells`` since the last run are taken in; where the stored table holds a
    coordinate, its value stays, unless the batch has a newer one.
    """
    batch = activity_cells(_activity(spark, data_dir))
    store = lasting_store(spark, store_root, NAMESPACE, data_dir, target)

    def combine(current: DataFrame | None) -> DataFrame:
        cells = _cells(spark, data_dir)
        return upsert_cells(cells if current is None else upsert_cells(cells, current), batch)

    return store.merge("user_cells", combine).select(*CELL_COLUMNS)


def cells_nested_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest_cells(_cells(spark, data_dir), FAMILIES)


def cell_at_position_job(spark: SparkSession, data_dir: str, family: str = "user_info",
                         column_pos: int = 1, cell_pos: int = 0) -> DataFrame:
    return cell_at_position(_cells(spark, data_dir), family, column_pos, cell_pos)


def latest_cell_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_cell_values(_cells(spark, data_dir))


def login_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_join(_cells(spark, data_dir), _activity(spark, data_dir))


def login_leaderboard_job(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return login_leaderboard(_cells(spark, data_dir), _activity(spark, data_dir), k)


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_summary(_cells(spark, data_dir), _activity(spark, data_dir))


def purchase_login_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_paths(user_actions(_cells(spark, data_dir), _activity(spark, data_dir)))


def user_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return renamed_users(_cells(spark, data_dir))
