"""Forecast tables: landed lead files to clean long rows, peaks, hydrographs,
inventories and cycle selection.

All times come from the file path (cycle date and hour, lead hour). NaN and
NULL flows are treated alike as missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmesh.config import CYCLE_LOOKBACK_HOURS, SHORT_RANGE_LEADS
from floodmesh.functions.cells import nan_to_null
from floodmesh.functions.paths import add_hours, parse_forecast_path, utc_format, utc_hour_floor


def _with_valid_time(timed: DataFrame) -> DataFrame:
    return timed.withColumn("valid_time", add_hours(F.col("run_time"), F.col("lead_hour"))).withColumn(
        "discharge", nan_to_null(F.col("streamflow"))
    )


def with_forecast_times(raw: DataFrame) -> DataFrame:
    """Adds run_time, lead_hour, valid_time (NULL when the path does not parse)
    and discharge (streamflow with NaN as NULL)."""
    parsed = parse_forecast_path(F.col("source_file"))
    return _with_valid_time(raw.withColumn("_p", parsed).select("*", "_p.run_time", "_p.lead_hour").drop("_p"))


def _parsed_files(raw: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` (source_file among them) once each, with the run_time and lead_hour of paths that parse.

    The path is made to depend on the row count, because Spark would move a
    condition on a grouping column alone back to the single rows.
    """
    files = raw.groupBy(*keys).agg(F.count("*").alias("n"))
    path = F.when(F.col("n") > 0, F.col("source_file"))
    timed = files.select(*keys, path.alias("path")).select(*keys, parse_forecast_path(F.col("path")).alias("_p"))
    return timed.select(*keys, "_p.run_time", "_p.lead_hour").filter(F.col("run_time").isNotNull())


def forecast_rows(raw: DataFrame) -> DataFrame:
    """Rows of lead files whose path parses: run_time, lead_hour, valid_time,
    feature_id, discharge, ingested_at, source_file.

    A file has a row per reach, so its path is parsed once and looked up by the rows.
    """
    timed = _with_valid_time(raw.join(F.broadcast(_parsed_files(raw, ["source_file"])), "source_file"))
    return timed.select("run_time", "lead_hour", "valid_time", "feature_id", "discharge", "ingested_at", "source_file")


def arrivals(raw: DataFrame) -> DataFrame:
    """When each lead file landed: run_time, lead_hour and ingested_at, once per file and instant."""
    return _parsed_files(raw, ["source_file", "ingested_at"]).select("run_time", "lead_hour", "ingested_at")


def split_forecast(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined rows with a reason)."""
    timed = with_forecast_times(raw)
    good = timed.filter(F.col("run_time").isNotNull())
    bad = timed.filter(F.col("run_time").isNull()).select(
        "source_file", "feature_id", "streamflow", "ingested_at",
        F.lit("path does not name a short-range channel lead file").alias("reason"),
    )
    return good, bad


def clean_forecast(rows: DataFrame) -> DataFrame:
    """One row per (run_time, lead_hour, feature_id), merging redelivered files.

    discharge comes from the earliest-ingested row (among rows ingested at the
    same instant, the largest non-NULL value); deliveries counts the distinct
    ingested_at values of the whole file.
    """
    per_key = rows.groupBy("run_time", "lead_hour", "feature_id").agg(
        F.min_by(
            "discharge",
            F.struct(F.col("ingested_at"), F.col("discharge").isNull(), -F.col("discharge")),
        ).alias("discharge"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    # One row per lead file: small (cycles x leads), so adaptive execution broadcasts it.
    per_file = rows.groupBy("run_time", "lead_hour").agg(
        F.countDistinct("ingested_at").cast("int").alias("deliveries")
    )
    return per_key.join(per_file, ["run_time", "lead_hour"]).select(
        "run_time",
        "lead_hour",
        add_hours(F.col("run_time"), F.col("lead_hour")).alias("valid_time"),
        "feature_id",
        "discharge",
        "first_ingested_at",
        "deliveries",
    )


def lead_flows(rows: DataFrame) -> DataFrame:
    """Flow per lead file and reach: the maximum valid value of its rows (NULL if none).

    Repeated rows and redelivered files carry the same values, so the maximum
    is unaffected by them.
    """
    return rows.groupBy("run_time", "lead_hour", "feature_id").agg(F.max("discharge").alias("discharge"))


def peak_discharge(rows: DataFrame) -> DataFrame:
    """Maximum valid flow per (run_time, feature_id); NULL when none is valid."""
    return rows.groupBy("run_time", "feature_id").agg(F.max("discharge").alias("discharge"))


def hydrograph_wide(rows: DataFrame, n_leads: int = SHORT_RANGE_LEADS) -> DataFrame:
    """discharge_1..discharge_n per (run_time, feature_id), NULL for absent leads.

    A pivot with known lead values, written as conditional maxima so it runs
    as one partially-aggregated hash aggregate with no discovery pass.
    """
    cols = [
        F.max(F.when(F.col("lead_hour") == k, F.col("discharge"))).alias(f"discharge_{k}")
        for k in range(1, n_leads + 1)
    ]
    return rows.groupBy("run_time", "feature_id").agg(*cols)


def hydrograph_series(rows: DataFrame) -> DataFrame:
    """Ordered (lead_hour, discharge) pairs per (run_time, feature_id)."""
    per_lead = lead_flows(rows.repartition("run_time", "feature_id"))
    return per_lead.groupBy("run_time", "feature_id").agg(
        F.sort_array(F.collect_list(F.struct("lead_hour", "discharge"))).alias("series")
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Inverse of hydrograph_series: back to long rows."""
    return series.select("run_time", "feature_id", F.inline("series"))


def peak_timing(rows: DataFrame) -> DataFrame:
    """Lead and valid time of the highest flow per (run_time, feature_id)."""
    valid = lead_flows(rows.filter(F.col("discharge").isNotNull()).repartition("run_time", "feature_id"))
    agg = valid.groupBy("run_time", "feature_id").agg(
        F.min_by("lead_hour", F.struct(-F.col("discharge"), F.col("lead_hour"))).alias("peak_lead"),
        F.max("discharge").alias("discharge"),
        F.max("lead_hour").alias("last_lead"),
    )
    return agg.select(
        "run_time",
        "feature_id",
        F.col("peak_lead").cast("int").alias("peak_lead"),
        add_hours(F.col("run_time"), F.col("peak_lead")).alias("valid_time"),
        "discharge",
        F.when(F.col("peak_lead") == F.col("last_lead"), 1).otherwise(0).alias("rising"),
    )


def forecast_spread(rows: DataFrame) -> DataFrame:
    """Per (feature_id, valid_time): spread of the flows of all runs covering that hour."""
    flows = lead_flows(rows.filter(F.col("discharge").isNotNull())).withColumn(
        "valid_time", add_hours(F.col("run_time"), F.col("lead_hour"))
    )
    return flows.groupBy("feature_id", "valid_time").agg(
        F.count("*").cast("int").alias("runs"),
        F.min("discharge").alias("min_flow"),
        F.max("discharge").alias("max_flow"),
        F.avg("discharge").alias("mean_flow"),
        F.max_by("discharge", "run_time").alias("latest"),
        F.max("run_time").alias("latest_run_time"),
    )


def file_inventory(raw: DataFrame, session_tz: str) -> DataFrame:
    """One row per landed file: times, stamps, deliveries, reaches, invalid rows, delay."""
    timed = with_forecast_times(raw)
    agg = timed.groupBy("source_file").agg(
        F.first("run_time").alias("run_time"),
        F.first("lead_hour").alias("lead_hour"),
        F.countDistinct("ingested_at").cast("int").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.countDistinct("feature_id").alias("n_reaches"),
        F.sum(F.when(F.col("discharge").isNull(), 1).otherwise(0)).cast("long").alias("n_invalid"),
    )
    valid_time = add_hours(F.col("run_time"), F.col("lead_hour"))
    delay_us = F.unix_micros("first_ingested_at") - F.unix_micros("run_time")
    return agg.select(
        "source_file",
        "run_time",
        "lead_hour",
        valid_time.alias("valid_time"),
        utc_format(F.col("run_time"), "yyyyMMdd_HHmmss", session_tz).alias("stamp"),
        utc_format(valid_time, "yyyy-MM-dd HH:mm", session_tz).alias("valid_label"),
        "deliveries",
        "first_ingested_at",
        "n_reaches",
        "n_invalid",
        F.floor(delay_us / F.lit(60_000_000)).cast("long").alias("delay_minutes"),
    )


def lead_files(rows: DataFrame) -> DataFrame:
    """One row per lead file: (run_time, lead_hour, first_ingested_at)."""
    return rows.groupBy("run_time", "lead_hour").agg(F.min("ingested_at").alias("first_ingested_at"))


def cycle_completeness(rows: DataFrame, n_leads: int = SHORT_RANGE_LEADS) -> DataFrame:
    """Per cycle: leads present, leads missing from 1..n, completeness, last first-arrival."""
    files = lead_files(rows)
    agg = files.groupBy("run_time").agg(
        F.countDistinct("lead_hour").cast("int").alias("n_leads"),
        F.collect_set("lead_hour").alias("_leads"),
        F.max("first_ingested_at").alias("last_ingested_at"),
    )
    return agg.select(
        "run_time",
        "n_leads",
        F.sort_array(F.array_except(F.sequence(F.lit(1), F.lit(n_leads)), F.col("_leads"))).alias("missing"),
        (F.col("n_leads") == n_leads).alias("complete"),
        "last_ingested_at",
    )


def default_as_of(rows: DataFrame) -> dt.datetime | None:
    """The latest arrival that came within the lookback after its own cycle: one scalar to the driver.

    A file that lands later than that says nothing about the newest cycle.
    """
    landed, run = F.col("ingested_at"), F.col("run_time")
    timely = rows.filter((landed >= run) & (landed < add_hours(run, F.lit(CYCLE_LOOKBACK_HOURS))))
    return timely.agg(F.max("ingested_at").alias("m")).first()["m"]


def cycle_candidates(
    rows: DataFrame,
    as_of: dt.datetime,
    min_leads: int = 1,
    lookback_hours: int = CYCLE_LOOKBACK_HOURS,
) -> DataFrame:
    """Cycles inside the lookback window with at least ``min_leads`` available leads.

    A lead file is available when some row of it was ingested at or before
    ``as_of``; the window runs from as_of's hour minus (lookback - 1) hours to
    that hour, inclusive.
    """
    hour = utc_hour_floor(F.lit(as_of).cast("timestamp"))
    lo = F.timestamp_add("HOUR", F.lit(-(lookback_hours - 1)), hour)
    avail = rows.filter(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
    return (
        avail.filter((F.col("run_time") >= lo) & (F.col("run_time") <= hour))
        .groupBy("run_time")
        .agg(F.countDistinct("lead_hour").cast("int").alias("n_leads"))
        .filter(F.col("n_leads") >= min_leads)
    )


def latest_cycle(rows: DataFrame, as_of: dt.datetime, min_leads: int = 1) -> DataFrame:
    """The newest candidate cycle as one row (run_time, n_leads), or no rows."""
    return cycle_candidates(rows, as_of, min_leads).orderBy(F.col("run_time").desc()).limit(1)


def pick_latest_cycle(rows: DataFrame, as_of: dt.datetime, min_leads: int = 1) -> dt.datetime | None:
    """The newest candidate run_time as a scalar, so later scans can filter on it."""
    got = cycle_candidates(rows, as_of, min_leads).agg(F.max("run_time").alias("m")).first()
    return got["m"] if got else None


def approx_flow_quantiles(peaks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of non-NULL peaks per cycle (rank error <= n/accuracy)."""
    valid = peaks.filter(F.col("discharge").isNotNull())
    q = F.percentile_approx("discharge", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("run_time").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "run_time", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_reach_counts(rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct reaches per lead file and per cycle."""
    per_lead = rows.groupBy("run_time", "lead_hour").agg(
        F.approx_count_distinct("feature_id", rsd).alias("reaches")
    )
    per_cycle = rows.groupBy("run_time").agg(F.approx_count_distinct("feature_id", rsd).alias("cycle_reaches"))
    return per_lead.join(per_cycle, "run_time").select("run_time", "lead_hour", "reaches", "cycle_reaches")


def number_reaches(rating: DataFrame) -> DataFrame:
    """Reach list per watershed: distinct (huc, feature_id) with a 0-based index by feature_id."""
    reaches = rating.select("huc", "feature_id").distinct()
    w = Window.partitionBy("huc").orderBy("feature_id")
    return reaches.select("huc", (F.row_number().over(w) - 1).cast("int").alias("idx"), "feature_id")


def watershed_flows(rows: DataFrame, rating: DataFrame) -> DataFrame:
    """Flows of each watershed's reaches per lead file (inner join: no flow, no row)."""
    reaches = rating.select("huc", "feature_id").distinct()
    flows = lead_flows(rows)
    return flows.join(reaches, "feature_id").select("huc", "run_time", "lead_hour", "feature_id", "discharge")


def lead_skill(flows: DataFrame) -> DataFrame:
    """Error of every longer lead against the one-hour forecast of the same reach and valid hour, per watershed.

    ``flows`` comes from watershed_flows. Flows without a one-hour forecast are
    left out. Both come to a reach and hour by one shuffle, without a self-join.
    """
    timed = flows.filter(F.col("discharge").isNotNull()).select(
        "huc", "feature_id", "lead_hour", "discharge", add_hours(F.col("run_time"), F.col("lead_hour")).alias("valid_time")
    )
    truth = F.max(F.when(F.col("lead_hour") == 1, F.col("discharge")))
    hours = timed.groupBy("huc", "feature_id", "valid_time").agg(truth.alias("truth"), F.collect_list(F.struct("lead_hour", "discharge")).alias("f"))
    pairs = hours.filter(F.col("truth").isNotNull()).select("huc", "truth", F.inline("f")).filter(F.col("lead_hour") > 1)
    error = F.col("discharge") - F.col("truth")
    return pairs.groupBy("huc", "lead_hour").agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
