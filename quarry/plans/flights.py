"""Flight jobs: normalise per-airport departure and arrival files, match routes, report delays.

Raw rows (``departures``, ``arrivals``) carry text dates (``M/D/YYYY``) and clock times
(``H:MM``, ``HH:MM``, midnight as ``24:00``), the reporting ``airport`` (its folder) and the
``source_file`` they were read from. Ingestion turns them into the declared 18-column tables,
keeping the declared (partly misspelt) column names that downstream queries rely on: in the
departure table ``Wheels_on_Time`` holds the wheels-off time and ``Taxi_in_mins`` the taxi-out
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from quarry.functions.numeric import ratio
from quarry.functions.time import parse_clock_time, parse_us_date
from quarry.plans.common import lasting_store, source_scope
from quarry.sources.files import MULTILINE_CSV_OPTIONS, read_csv_folders, write_csv
from quarry.sources.store import Store, lasting_scope
from quarry.sources.tables import load

NAMESPACE = "flights"

# Raw file columns, in file order, for each kind ('destination' or 'origin' at position 5).
RAW_COLUMNS = {
    "departures": ("carrier_code", "flight_date", "flight_no", "tail_no", "destination", "scheduled_time",
                   "actual_time", "scheduled_elapsed_mins", "actual_elapsed_mins", "delay_mins",
                   "wheels_time", "taxi_mins", "delay_carrier_mins", "delay_weather_mins",
                   "delay_nas_mins", "delay_security_mins", "delay_late_aircraft_mins"),
    "arrivals": ("carrier_code", "flight_date", "flight_no", "tail_no", "origin", "scheduled_time",
                 "actual_time", "scheduled_elapsed_mins", "actual_elapsed_mins", "delay_mins",
                 "wheels_time", "taxi_mins", "delay_carrier_mins", "delay_weather_mins",
                 "delay_nas_mins", "delay_security_mins", "delay_late_aircraft_mins"),
}

# Declared table columns, in order, matching RAW_COLUMNS position by position (names as declared).
DECLARED_COLUMNS = {
    "departures": ("Carrier_code", "Date", "Flight_no", "Tail_no", "Destination", "Scheduled_depature",
                   "Actual_depature", "Scheduled_elasped", "Actual_elasped", "Delay_mins",
                   "Wheels_on_Time", "Taxi_in_mins", "Delay_Carrier_mins", "Delay_Weather_mins",
                   "Delay_National_Aviation_mins", "Delay_Security", "Delay_Late_Aircraft_Arrival"),
    "arrivals": ("Carrier_code", "Date", "Flight_no", "Tail_no", "Origin", "Scheduled_arrival",
                 "Actual_arrival", "Scheduled_elasped", "Actual_elasped", "Delay_mins",
                 "Wheels_on_Time", "Taxi_in_mins", "Delay_Carrier_mins", "Delay_Weather_mins",
                 "Delay_National_Aviation_mins", "Delay_Security", "Delay_Late_Aircraft_Arrival"),
}

_CLOCK_POSITIONS = (5, 6, 10)
_DATE_POSITION = 1
_TEXT_POSITIONS = (0, 2, 3, 4)

DELAY_CAUSES = ("Delay_Carrier_mins", "Delay_Weather_mins", "Delay_National_Aviation_mins",
                "Delay_Security", "Delay_Late_Aircraft_Arrival")
RAW_CAUSES = ("delay_carrier_mins", "delay_weather_mins", "delay_nas_mins", "delay_security_mins",
              "delay_late_aircraft_mins")


def declared_schema(kind: str) -> StructType:
    fields = []
    for i, name in enumerate(DECLARED_COLUMNS[kind]):
        if i == _DATE_POSITION:
            dtype = DateType()
        elif i in _CLOCK_POSITIONS or i in _TEXT_POSITIONS:
            dtype = StringType()
        else:
            dtype = LongType()
        fields.append(StructField(name, dtype))
    return StructType(fields + [StructField("airport", StringType())])


def raw_schema(kind: str) -> StructType:
    """Schema of one raw file: text columns, then minute counts, as laid out in the files."""
    fields = []
    for i, name in enumerate(RAW_COLUMNS[kind]):
        text = i in _CLOCK_POSITIONS or i in _TEXT_POSITIONS or i == _DATE_POSITION
        fields.append(StructField(name, StringType() if text else LongType()))
    return StructType(fields)


def read_flight_folders(spark: SparkSession, root: str, kind: str, pattern: str | None = None) -> DataFrame:
    """Raw rows of every ``root/<AIRPORT>/<kind>_*.csv`` file (or another ``pattern``), in the as-read layout.

    Each file's header must name the expected raw columns; a file with another layout fails
    the read instead of being bound by position.
    """
    rows = read_csv_folders(spark, root, pattern or f"{kind}_*.csv", raw_schema(kind))
    return rows.select("airport", *RAW_COLUMNS[kind], "source_file")


def check_layout(raw: DataFrame, kind: str) -> None:
    """Fail unless the raw columns are the expected layout (plus ``airport`` and ``source_file``)."""
    present = [c for c in raw.columns if c not in ("airport", "source_file")]
    expected = list(RAW_COLUMNS[kind])
    if present != expected:
        raise ValueError(f"{kind} layout mismatch: expected columns {expected}, found {present}")


def normalise(raw: DataFrame, kind: str) -> DataFrame:
    """Declared columns from raw ones: parsed dates, canonical clock times, minute counts."""
    check_layout(raw, kind)
    out = []
    for i, (src, dst) in enumerate(zip(RAW_COLUMNS[kind], DECLARED_COLUMNS[kind])):
        column = F.col(src)
        if i == _DATE_POSITION:
            column = parse_us_date(column)
        elif i in _CLOCK_POSITIONS:
            column = parse_clock_time(column)
        elif i in _TEXT_POSITIONS:
            column = column.cast("string")
        else:
            column = column.cast("long")
        out.append(column.alias(dst))
    return raw.select(*out, F.col("airport"))


def file_row_counts(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Rows per (kind, source file) plus one total row per kind (source_file NULL)."""
    tagged = departures.select(F.lit("departures").alias("kind"), "source_file").unionByName(
        arrivals.select(F.lit("arrivals").alias("kind"), "source_file"))
    rolled = tagged.rollup("kind", "source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 3).select("kind", "source_file", "rows")


def route_delays(departures: DataFrame, arrivals: DataFrame, origin: str = "ATL", dest: str = "LAX",
                 match_carrier: bool = False) -> DataFrame:
    """Every departure on a route with its causes and the matching arrival's delay.

    Both sides are filtered to the route before the join (pushed into the scans); unmatched
    departures keep NULL arrival columns.
    """
    d = departures.where((F.col("airport") == origin) & (F.col("Destination") == dest)).alias("d")
    a = arrivals.where((F.col("airport") == dest) & (F.col("Origin") == origin)).alias("a")
    cond = (F.col("d.Flight_no") == F.col("a.Flight_no")) & (F.col("d.Date") == F.col("a.Date"))
    if match_carrier:
        cond = cond & (F.col("d.Carrier_code") == F.col("a.Carrier_code"))
    joined = d.join(a, cond, "left")
    return joined.select(
        F.col("d.Carrier_code"), F.col("d.Date"), F.col("a.Origin"), F.col("d.Destination"),
        F.col("d.Flight_no"), F.col("d.Delay_mins").alias("Delay_mins_departure"), F.col("d.Taxi_in_mins"),
        *[F.col(f"d.{c}") for c in DELAY_CAUSES],
        F.col("a.Delay_mins").alias("Delay_mins_arrival"),
    )


def route_delay_summary(departures_raw: DataFrame) -> DataFrame:
    rows = departures_raw.distinct()
    has_delay = F.col("delay_mins").isNotNull()
    return rows.groupBy(F.col("airport").alias("origin"), "destination").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.count_if(F.col("actual_time").isNull()).cast("long").alias("cancelled"),
        F.avg("delay_mins").alias("avg_delay_mins"),
        ratio(F.count_if(has_delay & (F.col("delay_mins") >= 15)), F.count_if(has_delay)).alias("delayed_share"),
    )


def airport_delay_causes(departures_raw: DataFrame) -> DataFrame:
    rows = departures_raw.distinct().withColumn("_date", parse_us_date(F.col("flight_date")))
    rows = rows.where(F.col("_date").isNotNull())
    names = ("carrier_mins", "weather_mins", "nas_mins", "security_mins", "late_aircraft_mins")
    return rows.groupBy("airport", F.trunc("_date", "month").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in zip(RAW_CAUSES, names)],
        F.count_if(F.col("delay_mins") >= 15).cast("long").alias("delayed_flights"),
    )


def carrier_delay_attribution(departures_raw: DataFrame) -> DataFrame:
    """Per carrier and month: minutes of each delay cause and each cause's share of all cause
    minutes (NULL when there are none). Repeated rows count once; invalid dates are left out."""
    rows = departures_raw.distinct().withColumn("_date", parse_us_date(F.col("flight_date")))
    names = ("carrier_mins", "weather_mins", "nas_mins", "security_mins", "late_aircraft_mins")
    sums = rows.where(F.col("_date").isNotNull()).groupBy(
        "carrier_code", F.trunc("_date", "month").alias("month")
    ).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in zip(RAW_CAUSES, names)])
    total = sum((F.col(n) for n in names), F.lit(0))
    return sums.select(
        "carrier_code", "month", *names,
        *[ratio(F.col(n), F.when(total > 0, total)).alias(n.replace("_mins", "_share")) for n in names],
    )


def carrier_on_time_rate(arrivals_raw: DataFrame) -> DataFrame:
    counts = arrivals_raw.distinct().groupBy("carrier_code").agg(
        F.count_if(F.col("delay_mins").isNotNull()).cast("long").alias("arrivals"),
        F.count_if(F.col("delay_mins") < 15).cast("long").alias("_on_time"),
    )
    return counts.select("carrier_code", "arrivals", ratio(F.col("_on_time"), F.col("arrivals")).alias("on_time_share"))


def route_on_time_by_hour(departures_raw: DataFrame) -> DataFrame:
    """Per route and scheduled departure hour: flights, cancellations and the share of flown
    departures (non-NULL delay) that left less than 15 minutes late. Repeated rows count once."""
    rows = departures_raw.distinct().withColumn("_clock", parse_clock_time(F.col("scheduled_time")))
    has_delay = F.col("delay_mins").isNotNull()
    return rows.groupBy(
        F.col("airport").alias("origin"), "destination",
        F.substring("_clock", 1, 2).cast("long").alias("scheduled_hour"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.count_if(F.col("actual_time").isNull()).cast("long").alias("cancelled"),
        ratio(F.count_if(has_delay & (F.col("delay_mins") < 15)), F.count_if(has_delay)).alias("on_time_share"),
    )


def delay_percentiles(arrivals_raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = arrivals_raw.where(F.col("delay_mins").isNotNull())
    q = F.percentile_approx("delay_mins", [0.5, 0.9], accuracy)
    return rows.groupBy("airport").agg(F.count(F.lit(1)).cast("long").alias("flights"), q.alias("_q")).select(
        "airport", "flights", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def tail_rotations(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each aircraft's legs through a day with the arrival delay it carried into each departure.

    A leg is a departure matched to its arrival on (carrier, flight number, date, tail number,
    route). Legs of one tail number and date are ordered by scheduled departure. The inbound
    delay of a leg is the previous leg's (positive) arrival delay when that leg landed where
    this one departs; the propagated delay is the part of this leg's departure delay that the
    inbound delay explains, ``least(inbound, departure delay)``.
    """
    d = departures.where(F.col("Tail_no").isNotNull() & F.col("Date").isNotNull()).distinct().alias("d")
    a = arrivals.select("Carrier_code", "Flight_no", "Date", "Tail_no", "Origin", "airport", "Delay_mins",
                        "Actual_arrival").distinct().alias("a")
    legs = d.join(
        a,
        (F.col("d.Carrier_code") == F.col("a.Carrier_code")) & (F.col("d.Flight_no") == F.col("a.Flight_no"))
        & (F.col("d.Date") == F.col("a.Date")) & (F.col("d.Tail_no") == F.col("a.Tail_no"))
        & (F.col("d.airport") == F.col("a.Origin")) & (F.col("d.Destination") == F.col("a.airport")),
        "left",
    ).select(
        F.col("d.Tail_no").alias("tail_no"), F.col("d.Date").alias("date"),
        F.col("d.Carrier_code").alias("carrier_code"), F.col("d.Flight_no").alias("flight_no"),
        F.col("d.airport").alias("origin"), F.col("d.Destination").alias("destination"),
        F.col("d.Scheduled_depature").alias("scheduled_departure"),
        F.col("d.Delay_mins").alias("departure_delay"),
        F.col("a.Delay_mins").alias("arrival_delay"),
        F.col("d.Delay_Late_Aircraft_Arrival").alias("reported_late_aircraft_mins"),
    )
    order = Window.partitionBy("tail_no", "date").orderBy(
        F.asc_nulls_last("scheduled_departure"), "carrier_code", "flight_no", "destination")
    chained = (
        legs.withColumn("leg", F.row_number().over(order).cast("long"))
        .withColumn("_prev_dest", F.lag("destination").over(order))
        .withColumn("_prev_arrival_delay", F.lag("arrival_delay").over(order))
    )
    # Unknown delays stay unknown: greatest and least alone would skip them.
    inbound = F.when((F.col("_prev_dest") == F.col("origin")) & F.col("_prev_arrival_delay").isNotNull(),
                     F.greatest(F.col("_prev_arrival_delay"), F.lit(0)))
    propagated = F.when(F.col("inbound_delay").isNotNull() & F.col("departure_delay").isNotNull(),
                        F.least(F.col("inbound_delay"), F.greatest(F.col("departure_delay"), F.lit(0))))
    return (
        chained.withColumn("inbound_delay", inbound.cast("long"))
        .withColumn("propagated_delay", propagated.cast("long"))
        .select("tail_no", "date", "leg", "carrier_code", "flight_no", "origin", "destination",
                "scheduled_departure", "departure_delay", "arrival_delay", "inbound_delay",
                "propagated_delay", "reported_late_aircraft_mins")
    )


LEG_KEY = ("Carrier_code", "Flight_no", "Origin", "Destination")


def flight_legs(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Both ends of every flight, from normalised departures and arrivals; repeated rows count once.

    An arrival belongs to the departure of the same day. Where neither has a partner on its own day, it
    belongs to the departure of the day before. Ends without a partner keep NULLs for the other side.
    """
    left = departures.withColumnRenamed("airport", "Origin").distinct()
    landed = arrivals.withColumnRenamed("airport", "Destination").distinct()
    ends = left.select(*LEG_KEY, "Date", F.lit(True).alias("left"), F.lit(False).alias("landed")).unionByName(
        landed.select(*LEG_KEY, "Date", F.lit(False).alias("left"), F.lit(True).alias("landed")))
    days = ends.dropna(subset=[*LEG_KEY, "Date"]).groupBy(*LEG_KEY, "Date").agg(
        F.bool_or("left").alias("left"), F.bool_or("landed").alias("landed"))
    flight = Window.partitionBy(*LEG_KEY).orderBy("Date")
    overnight = days.where("left <> landed").withColumn(
        "overnight", F.col("landed") & F.lag("left").over(flight) & (F.lag("Date").over(flight) == F.date_sub("Date", 1))
    ).where("overnight").select(*LEG_KEY, "Date", F.lit(1).alias("nights"))
    landed = landed.join(overnight, [*LEG_KEY, "Date"], "left").withColumn(
        "left_on", F.date_sub("Date", F.coalesce("nights", F.lit(0))))

    d, a = left.withColumn("known", F.lit(True)).alias("d"), landed.withColumn("known", F.lit(True)).alias("a")
    same = [F.col(f"d.{c}") == F.col(f"a.{c}") for c in LEG_KEY]
    both = d.join(a, [*same, F.col("d.Date") == F.col("a.left_on")], "full")
    departed, arrived = F.col("d.known").isNotNull(), F.col("a.known").isNotNull()
    status = F.when(departed & arrived, "landed").when(arrived, "arrival_only").when(
        F.col("d.Actual_depature").isNull(), "cancelled").otherwise("no_arrival")

    def own(name: str):
        return F.when(departed, F.col(f"d.{name}")).otherwise(F.col(f"a.{name}")).alias(name)

    return both.select(
        status.alias("status"), own("Carrier_code"), own("Date"), own("Flight_no"), own("Tail_no"), own("Origin"),
        own("Destination"), "d.Actual_depature", "a.Actual_arrival",
        F.col("d.Delay_mins").alias("Delay_mins_departure"), F.col("a.Delay_mins").alias("Delay_mins_arrival"))


# -- jobs -----------------------------------------------------------------------------------

def _store(spark: SparkSession, data_dir: str, store_root: str | None) -> Store:
    return Store(spark, store_root, NAMESPACE, source_scope(spark, NAMESPACE, data_dir))


def ingest(spark: SparkSession, raw: DataFrame, kind: str, store: Store) -> DataFrame:
    """Normalise raw rows, write them as CSV with a header partitioned by airport, register the
    table ``flights.<kind>`` and store the per-file row counts as ``flights.<kind>_file_counts``."""
    clean = normalise(raw, kind)
    path = store.new_folder(kind)
    write_csv(clean, path, partition_by=["airport"])
    store.register(kind, path, fmt="csv", options=MULTILINE_CSV_OPTIONS, schema=declared_schema(kind))
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    total = raw.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(None).cast("string").alias("source_file"), "rows")
    store.save(counts.unionByName(total), f"{kind}_file_counts")
    return spark.table(store.table_name(kind))


def ingest_departures(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, data_dir, store_root)
    return ingest(spark, load(spark, data_dir, "departures"), "departures", store)


def ingest_arrivals(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, data_dir, store_root)
    return ingest(spark, load(spark, data_dir, "arrivals"), "arrivals", store)


def ingest_by_airport(raw: DataFrame, kind: str, store: Store, name: str,
                      airports_per_job: int | None = None) -> DataFrame:
    """Write each airport's normalised rows as one partition, skipping airports already done.

    Pending airports are written in groups of ``airports_per_job`` (all in one job by default):
    one scan of the source per group, with dynamic partition overwrite, so each airport's
    partition is replaced whole and the group becomes visible only when its job commits. The
    group is then recorded, so a restarted run skips recorded airports and redoes a partly
    written one.
    """
    path = store.path(name)
    done = store.recorded(f"{name}_airport")
    # One row per airport: the number of airports bounds what reaches the driver. An airport is
    # done only as long as its rows are those that were ingested.
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    now = {r[0]: f"{r[1]}_{r[2]}" for r in raw.groupBy("airport").agg(F.count(F.lit(1)), content).collect()}
    airports = sorted(now)
    pending = [a for a in airports if done.get(a) != now[a]]
    size = airports_per_job or max(len(pending), 1)
    for start in range(0, len(pending), size):
        group = pending[start:start + size]
        part = normalise(raw.where(F.col("airport").isin(group)), kind)
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("airport").parquet(path))
        store.record_rows([(f"{name}_airport", a, now[a]) for a in group])
    schema = declared_schema(kind)
    if not airports:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(path).where(F.col("airport").isin(airports))


def flight_ingest_resume(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = lasting_store(spark, store_root, NAMESPACE, data_dir)
    return ingest_by_airport(load(spark, data_dir, "departures"), "departures", store, "departures_by_airport")


def flight_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_row_counts(load(spark, data_dir, "departures"), load(spark, data_dir, "arrivals"))


def flights_dedup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, data_dir, store_root)
    return store.save(load(spark, data_dir, "departures").distinct(), "departures_dedup")


def flight_legs_from_csv(spark: SparkSession, departures_root: str, arrivals_root: str,
                         store_root: str | None = None, pattern: str | None = None) -> DataFrame:
    """Read every airport's raw CSV files and store both ends of every flight as ``flights.flight_legs``.

    A file with another header fails the job. Empty text counts as missing. Rows per file and in
    total are stored as ``flights.flight_legs_file_counts``.
    """
    store = Store(spark, store_root, NAMESPACE, lasting_scope(NAMESPACE, departures_root, arrivals_root))
    raw = {}
    for kind, root in (("departures", departures_root), ("arrivals", arrivals_root)):
        rows = read_flight_folders(spark, root, kind, pattern)
        raw[kind] = rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name, type_ in rows.dtypes if type_ == "string"})
    store.save(file_row_counts(raw["departures"], raw["arrivals"]), "flight_legs_file_counts")
    return store.save(flight_legs(*(normalise(rows, kind) for kind, rows in raw.items())), "flight_legs")


def route_delays_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                     origin: str = "ATL", dest: str = "LAX", match_carrier: bool = False) -> DataFrame:
    """Route delays from the normalised departures and arrivals, written as a named table."""
    d = normalise(load(spark, data_dir, "departures"), "departures")
    a = normalise(load(spark, data_dir, "arrivals"), "arrivals")
    store = _store(spark, data_dir, store_root)
    name = f"route_{origin}_{dest}" + ("_carrier" if match_carrier else "")
    return store.save(route_delays(d, a, origin, dest, match_carrier), name)


def route_delays_carrier_matched(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                 origin: str = "ATL", dest: str = "LAX") -> DataFrame:
    return route_delays_job(spark, data_dir, store_root, origin, dest, match_carrier=True)


def route_delay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_summary(load(spark, data_dir, "departures"))


def airport_delay_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_delay_causes(load(spark, data_dir, "departures"))


def carrier_on_time_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_on_time_rate(load(spark, data_dir, "arrivals"))


def carrier_delay_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_delay_attribution(load(spark, data_dir, "departures"))


def flight_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_percentiles(load(spark, data_dir, "arrivals"))


def route_on_time_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_on_time_by_hour(load(spark, data_dir, "departures"))


def tail_rotation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    d = normalise(load(spark, data_dir, "departures"), "departures")
    a = normalise(load(spark, data_dir, "arrivals"), "arrivals")
    return tail_rotations(d, a)
