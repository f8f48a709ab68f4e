"""The daily run: its cost follows what is new, not what is stored.

Each step reads the rows that this run brought, and of the history only the recordings, months and KPI rows that they
touch. The tables are those of ``RunTables``; the run becomes visible as a whole, and a run that finds nothing new writes
nothing.

- ``recordings``: one row for each upload seen, with the reason if it was rejected, and another one when it is removed.
- ``points``: track samples as read, by recording. Points of removed recordings stay until maintenance; readers skip them.
- ``weather``: hourly weather as fetched; the newest fetch counts.
- ``clean``: activities with metrics and start weather; a row with a later run replaces an earlier one.
- ``kpis``: the weekly and monthly KPI rows that a run touched, with their new values.
- ``reports``: what each run did.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.paths import base_name
from pacewise.functions.weather import WEATHER_MEASURES
from pacewise.operators.kpis import GRAINS, all_period_kpis, kpi_sport
from pacewise.operators.weather import CELL_HOUR, attach_weather, backfill_weather, hourly_weather
from pacewise.plans.enrich import activity_rows, header_fields
from pacewise.plans.ingest import (
    decoded_gpx,
    fit_file_status,
    fit_messages_of,
    fit_samples,
    gpx_samples,
    reject_reasons,
    with_decoded,
)
from pacewise.plans.tables import RunTables, Table, latest
from pacewise.schemas import ACTIVITIES_CLEAN, KPIS, TRACK_SAMPLES, WEATHER_HOURLY
from pacewise.session import shared_dir
from pacewise.sources import fit as fit_source
from pacewise.sources.recordings import file_format
from pacewise.sources.weather import read_weather_cache, weather_hourly_rows

DESCRIBED = "source_file string, name string, sport_type string, reason string"
TABLES = {
    "points": Table(TRACK_SAMPLES, key="source_file", order=("point_seq",)),
    "recordings": Table(
        f"{DESCRIBED}, modified timestamp, digest string, loaded_at timestamp, point_rows long, start_month string, "
        "present boolean",
        key="source_file",
    ),
    "weather": Table(f"{WEATHER_HOURLY}, requested_at timestamp, month string", partition="month"),
    # change: "new", "weather" (filled in later) or "removed"
    "clean": Table(f"{ACTIVITIES_CLEAN}, change string, start_month string", partition="start_month"),
    "kpis": Table(f"{KPIS}, added long, removed long"),
    "reports": Table("counter string, value long"),
}
CHANGES = ["recordings_loaded", "files_rejected", "recordings_removed", "activities_enriched", "activities_weather_updated"]
# Points that one task sorts into a bucket, or takes from it, at most.
BUCKET_POINTS = 1_000_000
KPI_KEY = ["grain", "year", "period", "sport_type"]


@dataclass
class Arrivals:
    """What a run is given; rows that are stored already don't matter.

    ``samples`` and ``headers`` are recordings parsed elsewhere, ``listed`` the upload listing, ``messages`` decoded FIT
    messages, ``cache`` keyed hourly weather that the first run starts from, ``responses`` fetched weather.
    """

    samples: DataFrame | None = None
    headers: DataFrame | None = None
    listed: DataFrame | None = None
    messages: DataFrame | None = None
    cache: DataFrame | None = None
    responses: DataFrame | None = None


def _month(ts: str | Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def months_of(rows: DataFrame, *columns: Column | str) -> list[str]:
    """Distinct months of some rows: at most twelve a year."""
    found = rows.select(F.explode(F.array(*columns)).alias("month")).distinct()
    return sorted(r.month for r in found.collect() if r.month is not None)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def stored_points(tables: RunTables, as_of: int | None = None) -> DataFrame:
    """Track samples of all recordings that are there (after the run ``as_of``), bucketed by ``source_file``."""
    newest = F.max("run").over(Window.partitionBy("source_file"))
    known = tables.read("recordings", as_of=as_of).withColumn("newest", newest)
    replaced = known.where("run < newest or not present").select("source_file", "run")
    return tables.read("points", as_of=as_of).join(replaced, ["source_file", "run"], "left_anti").drop("run")


def recordings(tables: RunTables, as_of: int | None = None) -> DataFrame:
    """One row per upload that is there (after the run ``as_of``), rejected ones included."""
    return latest(tables.read("recordings", as_of=as_of), ["source_file"]).where("present")


def clean_activities(
    tables: RunTables, months: list[str] | None = None, written: bool = False, as_of: int | None = None
) -> DataFrame:
    """The clean activities, of all months or the given ones; ``written`` includes those of the unfinished run."""
    rows = tables.read("clean", months, as_of)
    rows = rows.unionByName(tables.written("clean")) if written else rows
    return latest(rows, ["source_file"]).where("change != 'removed'")


def kpis(tables: RunTables, as_of: int | None = None) -> DataFrame:
    """Weekly and monthly KPI rows as they are now, or were after the run ``as_of``."""
    return latest(tables.read("kpis", as_of=as_of), KPI_KEY).where("activity_count > 0")


def hourly(rows: DataFrame) -> DataFrame:
    """One row per cell and hour of ``weather`` rows, from the newest fetch."""
    newest = F.max_by(F.struct(*WEATHER_MEASURES), F.struct("requested_at", "run"))
    return rows.groupBy(*CELL_HOUR).agg(newest.alias("w")).select(*CELL_HOUR, "w.*")


def add_weather(tables: RunTables, new: Arrivals) -> int:
    """Store weather hours that are new or were fetched again later; returns how many."""
    rows = []
    if new.cache is not None and not tables.finished:
        rows.append(hourly_weather(read_weather_cache(new.cache)).withColumn("requested_at", F.lit(None).cast("timestamp")))
    if new.responses is not None:
        fetched = weather_hourly_rows(new.responses)
        fetched = fetched.groupBy(*CELL_HOUR).agg(
            F.max_by(F.struct("requested_at", *WEATHER_MEASURES), "requested_at").alias("w")
        ).select(*CELL_HOUR, "w.*")
        known = tables.read("weather").where("requested_at is not null").select(*CELL_HOUR, F.col("requested_at").alias("at"))
        same = reduce(Column.__and__, [fetched[c] == known[c] for c in CELL_HOUR])
        rows.append(fetched.join(known, same & (known.at >= fetched.requested_at), "left_anti"))
    if not rows:
        return 0
    return tables.write("weather", _union(rows).withColumn("month", _month("hour")))["rows"]


def add_recordings(
    tables: RunTables, new: Arrivals, known: DataFrame, listed: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame | None, int, dict[str, int]]:
    """Decode uploads that aren't ``known`` and store their points. Recordings parsed elsewhere must be ``listed``.

    Returns one row for each of them (see ``DESCRIBED``) with the file's time and digest, the number of points stored, and
    the counts of listed files.
    """
    points, described, counts = [], [], {"files_listed": 0, "files_duplicate": 0}
    if new.samples is not None:
        with_points = known.where("point_rows > 0").select("source_file")
        samples = new.samples.join(with_points, "source_file", "left_anti")
        if not samples.select("source_file").isEmpty():
            headers = header_fields(new.headers).toDF("source_file", "name", "sport_type").withColumn("reason", F.lit(None))
            points.append(listed(samples))
            described.append(headers.join(with_points, "source_file", "left_anti"))
    if new.listed is not None:  # a rejected upload that was saved again gets another try
        saved = new.listed.select("source_file", "modification_time").checkpoint()
        again = known.where("reason is not null").join(saved, "source_file").where("modified < modification_time")
        known = known.join(again, "source_file", "left_anti")
    known = known.select("source_file")
    messages, files = new.messages, None
    if new.listed is not None:
        seen = saved.select("source_file").join(known.withColumn("known", F.lit(1)), "source_file", "left")
        counts["files_listed"], counts["files_duplicate"] = seen.agg(F.count("*"), F.count("known")).first()
        if counts["files_duplicate"] < counts["files_listed"]:
            # The listing has the bytes of all uploads, so it is read once for those of the new ones.
            fresh = new.listed.join(known, "source_file", "left_anti").checkpoint()
            files = fresh.select(
                "source_file", F.col("modification_time").alias("modified"), F.sha2("content", 256).alias("digest")
            ).checkpoint()
            decoded_fit = fit_messages_of(fresh, messages)
            if decoded_fit is not None:
                messages = with_decoded(messages, decoded_fit.checkpoint())
            gpx = decoded_gpx(fresh).checkpoint()
            points.append(gpx_samples(gpx))
            described.append(gpx.where("reason is null").select("source_file", "name", "sport_type", "reason"))
            # FIT files with messages are described below.
            rejects = reject_reasons(files, gpx, messages)
            if messages is not None:
                rejects = rejects.join(messages.select("source_file").distinct(), "source_file", "left_anti")
            described.append(rejects.selectExpr("source_file", "null AS name", "null AS sport_type", "reason"))
    if messages is not None:
        fresh = messages
        if new.messages is not None:  # those decoded above are of new FIT files only
            fresh = fresh.join(known, "source_file", "left_anti")
        if new.messages is not None and new.listed is not None:
            fresh = fresh.join(new.listed.where(file_format() == "gpx").select("source_file"), "source_file", "left_anti")
        if not fresh.select("source_file").isEmpty():
            points.append(fit_samples(fresh))
            about = fit_file_status(fresh).join(fit_source.file_metadata(fresh), "source_file", "left")
            described.append(about.select("source_file", "name", "sport_type", "reason"))
    if not points:
        return None, 0, counts
    columns = TABLES["points"].names()
    rows = _union([p.select(*columns) for p in points])
    n_points = rows.count()
    tables.write("points", rows, pieces=max(1, math.ceil(n_points / (tables.buckets * BUCKET_POINTS))))
    about = _union(described)
    if files is None:
        return about.withColumns({"modified": F.lit(None), "digest": F.lit(None)}).checkpoint(), n_points, counts
    return about.join(files, "source_file", "left").checkpoint(), n_points, counts


def file_name(exact: bool) -> Column:
    """What tells whether a file is still there: its path, or only its base name, so that it can move to another folder."""
    return (F.col("source_file") if exact else base_name()).alias("file_name")


def listed_in(rows: DataFrame, names: DataFrame, exact: bool, how: str = "left_semi") -> DataFrame:
    """Rows whose file is among the ``names``, or with ``left_anti`` those whose file isn't."""
    return rows.withColumn("file_name", file_name(exact)).join(names, "file_name", how).drop("file_name")


def _kpi_keys(changed: DataFrame) -> DataFrame:
    """KPI rows that changed activities belong to, with how many of these were added and removed."""
    start = F.col("start_time")
    grains = F.array(*[
        F.struct(F.lit(grain).alias("grain"), year(start).alias("year"), period(start).alias("period"))
        for grain, (year, period, _) in GRAINS.items()
    ])
    rows = changed.select(F.inline(grains), kpi_sport("sport_type").alias("sport_type"), "change")
    return rows.groupBy(*KPI_KEY).agg(
        F.count_if(F.col("change") == "new").alias("added"), F.count_if(F.col("change") == "removed").alias("removed")
    )


def refresh_kpis(tables: RunTables) -> dict[str, int]:
    """Compute the KPI rows anew that the clean rows of this run touch, from the months that these periods lie in.

    Returns how many of each grain.
    """
    changed = tables.written("clean")
    monday = F.date_trunc("week", F.col("start_time"))
    months = months_of(changed, "start_month", _month(monday), _month(F.date_add(monday, 6)))
    now = all_period_kpis(clean_activities(tables, months, written=True))
    rows = _kpi_keys(changed).join(now, KPI_KEY, "left")
    rows = rows.fillna(0, ["activity_count", "total_distance_m", "total_duration_s"])
    return tables.write("kpis", rows, weekly_kpi_rows=F.col("grain") == "week", monthly_kpi_rows=F.col("grain") == "month")


def daily_run(
    tables: RunTables,
    new: Arrivals,
    present: list[DataFrame] | None = None,
    exact: bool = False,
    again: DataFrame | None = None,
    at: Column | None = None,
) -> dict[str, int]:
    """Take in what is new, remove recordings that none of the listings ``present`` has (see ``file_name``), update all tables.

    Returns the run's counters. Without any change, no table is written. Activities that are stored stay as they are, but
    for missing weather that has come in, and those of the recordings ``again``: these are replaced by what is given.
    A run that was due ``at`` a time is recorded even if it changes nothing.
    """
    shared_dir(tables.spark)
    known = everything = recordings(tables)
    if again is not None:
        known = everything.join(again, "source_file", "left_anti")
    names = _union([p.select(file_name(exact)) for p in present]).distinct() if present else None
    n_weather = add_weather(tables, new)
    described, n_points, counts = add_recordings(
        tables, new, known, lambda rows: rows if names is None else listed_in(rows, names, exact)
    )
    counts |= dict.fromkeys(["rows", *CHANGES, "weekly_kpi_rows", "monthly_kpi_rows"], 0)
    changes, rows = [], []
    if described is not None:
        points = tables.written("points")
        clustered = n_points <= tables.buckets * BUCKET_POINTS  # larger buckets are dealt out again
        fresh = activity_rows(points, described, clustered=clustered).withColumn("start_month", _month("start_time")).checkpoint()
        months = months_of(fresh, "start_month")
        weather = tables.read("weather", months).unionByName(tables.written("weather").where(F.col("month").isin(months)))
        changes.append(attach_weather(fresh, hourly(weather)).withColumn("change", F.lit("new")))
        stored = points.groupBy("source_file").agg(F.count("*").alias("point_rows"))
        rows.append(
            stored.join(described, "source_file", "full").join(fresh.select("source_file", "start_month"), "source_file", "left")
            .withColumns({"present": F.lit(True), "loaded_at": F.lit(None) if at is None else at}).fillna(0, ["point_rows"])
        )
    if again is not None:
        replaced = everything.join(again, "source_file", "left_semi")
        old = clean_activities(tables, months_of(replaced, "start_month")).join(again, "source_file", "left_semi")
        changes.append(old.withColumn("change", F.lit("removed")))
    gone = None
    if names is not None and tables.finished:
        gone = listed_in(known, names, exact, "left_anti").checkpoint()
        if not gone.isEmpty():
            rows.append(gone.withColumn("present", F.lit(False)))
            old = clean_activities(tables, months_of(gone, "start_month")).join(gone, "source_file", "left_semi")
            changes.append(old.withColumn("change", F.lit("removed")))
    if n_weather and tables.finished:
        weather = tables.written("weather")
        lacking = clean_activities(tables, months_of(weather, "month")).where("temperature_c is null")
        if gone is not None:
            lacking = lacking.join(gone, "source_file", "left_anti")
        filled = backfill_weather(lacking, hourly(weather)).where("updated")
        changes.append(filled.withColumn("change", F.lit("weather")))
    if rows:
        counts |= tables.write(
            "recordings",
            _union([r.select(*TABLES["recordings"].names()) for r in rows]),
            recordings_loaded=F.expr("present and reason is null"),
            files_rejected=F.expr("present and reason is not null"),
            recordings_removed=F.expr("not present"),
        )
    if changes:
        counts |= tables.write(
            "clean",
            _union([c.select(*TABLES["clean"].names()) for c in changes]),
            activities_enriched=F.col("change") == "new",
            activities_weather_updated=F.col("change") == "weather",
            activities_removed=F.col("change") == "removed",
        )
        if counts["rows"]:
            counts |= refresh_kpis(tables)
    stored = everything.where("start_month is not null").count() if tables.finished else 0
    counts["activities_unchanged"] = stored - counts["activities_weather_updated"] - counts.pop("activities_removed", 0)
    del counts["rows"]
    if n_weather or at is not None or any(counts[c] for c in CHANGES):
        report = tables.spark.createDataFrame(list(counts.items()), TABLES["reports"].columns)
        tables.write("reports", report)
        tables.finish(at=at)
    return counts
