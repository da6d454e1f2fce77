"""Observation sites: regular hourly series, comparison with nearby sites, and the configured place of each.

A site is an exact pair of longitude and latitude.
"""

from __future__ import annotations

from itertools import product
from math import pi, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import epoch_hour

SITE = ["longitude", "latitude"]
EARTH_RADIUS_KM = 6371.0
MILLIMETRE_KM = 1e-6


def hourly_series(facts: DataFrame, longest_gap: int = 6) -> DataFrame:
    """Each site's mean temperature by hour, with gaps of up to ``longest_gap`` hours filled.

    Facts equal in site, time and temperature are one reading. Filled hours have 0
    ``readings`` and lie on the straight line between the hours around the gap.
    """
    readings = facts.select(*SITE, "time_calculation", "temperature").distinct()
    hours = readings.groupBy(*SITE, epoch_hour(F.col("time_calculation")).alias("hour")).agg(
        F.avg("temperature").alias("mean"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy(*SITE).orderBy("hour")
    ahead = hours.select("*", F.lead("hour").over(order).alias("next_hour"), F.lead("mean").over(order).alias("next_mean"))
    width = F.col("next_hour") - F.col("hour")
    steps = F.when(width.between(2, longest_gap + 1), F.sequence(F.lit(0), width - 1)).otherwise(F.array(F.lit(0).cast("bigint")))
    step = F.col("step")
    filled = F.col("mean") + (F.col("next_mean") - F.col("mean")) * step / width
    return ahead.select("*", F.explode(steps).alias("step")).select(
        *SITE, (F.col("hour") + step).alias("epoch_hour"),
        F.when(step == 0, F.col("mean")).otherwise(filled).alias("temperature"),
        F.when(step == 0, F.col("n")).otherwise(0).alias("readings"),
    )


def _possible() -> Column:
    """Whether a row's coordinates lie on the globe."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def pairs_within(sites: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """Each row of ``sites`` with every row of ``others`` at most ``radius_km`` away.

    The columns of ``others`` are named ``near_*``; ``distance_km`` is along the surface.
    Places are points on a ball in space, where poles and the 180th meridian are nothing
    special. Space is cut into cubes as wide as the longest straight line between
    neighbours, so a site's neighbours lie in its own or an adjoining cube.
    """
    line = 2 * sin(min(radius_km / EARTH_RADIUS_KM, pi) / 2)
    lon, lat = F.radians("longitude"), F.radians("latitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    width = max(line, 1e-7)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[v.alias(a) for a, v in axes.items()]).select("*", *[F.floor(F.col(a) / width).alias(f"c{a}") for a in axes])

    around = F.array(*[F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip(axes, step, strict=True)]) for step in product((-1, 0, 1), repeat=3)])
    near = placed(others).select(
        *[F.col(c).alias(f"near_{c}") for c in (*others.columns, *axes)], "cx", "cy", "cz", F.explode(around).alias("step")
    ).select(*[f"near_{c}" for c in (*others.columns, *axes)], *[(F.col(f"c{a}") + F.col(f"step.d{a}")).alias(f"c{a}") for a in axes])
    apart = sum(((F.col(a) - F.col(f"near_{a}")) ** 2 for a in axes), F.lit(0.0))
    distance = F.asin(F.least(F.sqrt(apart) / 2, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
    return placed(sites).join(near, ["cx", "cy", "cz"]).where(apart <= line * line).select(
        *sites.columns, *[f"near_{c}" for c in others.columns], distance.alias("distance_km")
    )


def neighbouring_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """All ordered pairs of different sites at most ``radius_km`` apart: ``SITE`` and ``near_*``."""
    other = (F.col("longitude") != F.col("near_longitude")) | (F.col("latitude") != F.col("near_latitude"))
    return pairs_within(sites.select(*SITE), sites.select(*SITE), radius_km).where(other).drop("distance_km")


def configured_places(facts: DataFrame, locations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """The configured place that each site of ``facts`` was fetched for: the nearest within ``radius_km``.

    Of places whose distances differ by less than a millimetre, the one with the smallest
    id is taken. Disabled places count; those without possible coordinates don't. A site
    without a place keeps its row. ``observations`` counts the site's facts, and
    ``last_dt`` is the time of the latest.
    """
    sites = facts.groupBy(*SITE).agg(F.count(F.lit(1)).alias("observations"), F.max("time_calculation").alias("last_dt")).checkpoint()  # read twice
    points = locations.select(F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), F.struct("location_id", "label", "enabled").alias("place"))
    points = points.where(_possible()).groupBy(*SITE).agg(F.min("place").alias("place"))
    near = pairs_within(sites.select(*SITE).where(_possible()), points, radius_km)
    nearest = F.min("distance_km").over(Window.partitionBy(*SITE))
    chosen = near.withColumn("nearest", nearest).where(F.col("distance_km") - F.col("nearest") < MILLIMETRE_KM)
    matched = chosen.groupBy(*SITE).agg(F.min("near_place").alias("place"))
    return sites.join(matched, SITE, "left").select(*SITE, "place.location_id", "place.label", "place.enabled", "observations", "last_dt")


def neighbour_check(observations: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Each site's hourly mean temperature beside that of its neighbours with a message in the hour.

    ``observations`` has ``SITE``, ``dt`` and ``temperature``. Impossible coordinates are
    left out. Neighbours are found among the sites, of which there are few, and only then
    joined with the hours.
    """
    hours = observations.where(_possible()).groupBy(*SITE, epoch_hour(F.col("dt")).alias("epoch_hour")).agg(F.avg("temperature").alias("temperature"))
    hours = hours.checkpoint()  # read three times
    pairs = neighbouring_sites(hours.select(*SITE).distinct(), radius_km)
    near = hours.select(F.col("longitude").alias("near_longitude"), F.col("latitude").alias("near_latitude"), "epoch_hour", F.col("temperature").alias("near"))
    around = pairs.join(near, ["near_longitude", "near_latitude"]).groupBy(*SITE, "epoch_hour").agg(
        F.count(F.lit(1)).alias("neighbours"), F.avg("near").alias("neighbour_temperature")
    )
    return hours.join(around, [*SITE, "epoch_hour"]).select(*SITE, "epoch_hour", "temperature", "neighbours", "neighbour_temperature")

