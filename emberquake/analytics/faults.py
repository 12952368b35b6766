"""Historical quakes in relation to mapped faults. Distances are planar, in degrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.catalogue import deduplicate_quakes, filter_valid_quakes
from emberquake.functions.geo import (
    COORDINATE_COLUMNS,
    has_valid_coordinates,
    segment_distance,
)
from emberquake.hazards import is_quake_alert
from emberquake.operators.nearest import SiteIndex
from emberquake.operators.radius import lines_within_degrees

BAND_STARTS = (0.0, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0)
CORRIDOR_DEGREES = 0.5

# Fault distances that differ by at most this tolerance are treated as ties.
TIE_TOLERANCE_DEGREES = 1e-9


def fault_segments(faults: DataFrame) -> DataFrame:
    """Explode each fault trace into one row per line segment.

    Invalid vertices are skipped. A single-vertex trace becomes a zero-length segment.
    """

    def is_valid_vertex(vertex: Column) -> Column:
        return F.abs(vertex["lat"]) + F.abs(vertex["lon"]) < float("inf")

    trace = F.col("trace")
    segments = F.transform(
        F.slice(trace, 1, F.greatest(F.size(trace) - 1, F.lit(1))),
        lambda start, i: F.struct(
            start.alias("start"), F.coalesce(F.get(trace, i + 1), start).alias("end")
        ),
    )
    return (
        faults.select("fault_id", F.filter(trace, is_valid_vertex).alias("trace"))
        .select("fault_id", F.inline(segments))
        .select(
            "fault_id",
            "start.lat",
            "start.lon",
            F.col("end.lat").alias("end_lat"),
            F.col("end.lon").alias("end_lon"),
        )
    )


def _fault_distances(quakes: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute the distance from each distinct quake to each of its nearest-fault candidates.

    Quakes are shuffled once, by id; all later aggregations reuse that partitioning.
    """
    index = SiteIndex.build(fault_segments(faults))
    return (
        index.candidates(quakes.dropDuplicates(["id"]))
        .withColumn("segment", F.explode_outer("sites"))
        .groupBy(*quakes.columns, F.col("segment.fault_id").alias("fault_id"))
        .agg(F.min(segment_distance(F.col("segment"))).alias("distance_deg"))
    )


def nearest_fault(history: DataFrame, faults: DataFrame) -> DataFrame:
    """Return each quake's nearest fault and its distance. Ties go to the lowest fault id."""
    distances = _fault_distances(
        history.filter(has_valid_coordinates()).select("id", *COORDINATE_COLUMNS),
        faults,
    )
    min_distance = F.min("distance_deg").over(Window.partitionBy("id"))
    return (
        distances.withColumn(
            "tied", F.col("distance_deg") <= min_distance + TIE_TOLERANCE_DEGREES
        )
        .groupBy("id")
        .agg(
            F.min(F.when(F.col("tied"), F.col("fault_id"))).alias("fault_id"),
            F.min("distance_deg").alias("distance_deg"),
        )
    )


def distance_profile(
    history: DataFrame, faults: DataFrame, band_starts: Sequence[float] = BAND_STARTS
) -> DataFrame:
    """Aggregate quake counts and magnitudes by distance band from the nearest fault.

    The last band has no upper bound and contains all quakes if there are no faults.
    """
    distances = _fault_distances(
        filter_valid_quakes(history).select("id", *COORDINATE_COLUMNS, "magnitude"),
        faults,
    )
    distance = F.coalesce(F.min("distance_deg"), F.lit(band_starts[-1]))
    band = sum((distance >= start).cast("int") for start in band_starts)
    quakes = distances.groupBy("id", "magnitude").agg(band.alias("band"))

    def summarize_band(band_no: int, start: float) -> Column:
        in_band = F.col("band") == band_no
        return F.struct(
            F.lit(band_no).alias("band_no"),
            F.lit(float(start)).alias("from_deg"),
            F.count_if(in_band).alias("quake_count"),
            F.count_if(in_band & is_quake_alert()).alias("strong_count"),
            F.avg(F.when(in_band, F.col("magnitude"))).alias("mean_magnitude"),
            F.avg((F.col("band") <= band_no).cast("int")).alias("cumulative_share"),
        )

    bands = F.array(
        *(
            summarize_band(band_no, start)
            for band_no, start in enumerate(band_starts, 1)
        )
    )
    return quakes.agg(bands.alias("bands")).select(F.inline("bands"))


def fault_activity(
    history: DataFrame, faults: DataFrame, corridor_deg: float = CORRIDOR_DEGREES
) -> DataFrame:
    """Return each fault's length and statistics for quakes within ``corridor_deg`` of its trace."""
    segments = fault_segments(faults)
    length = F.hypot(F.col("end_lat") - F.col("lat"), F.col("end_lon") - F.col("lon"))
    lengths = segments.groupBy("fault_id").agg(F.sum(length).alias("length_deg"))
    quakes = deduplicate_quakes(
        filter_valid_quakes(history), *COORDINATE_COLUMNS, "magnitude", "event_time"
    )
    activity = (
        lines_within_degrees(quakes, segments, "fault_id", corridor_deg)
        .groupBy("fault_id")
        .agg(
            F.count("*").alias("quake_count"),
            F.count_if(is_quake_alert()).alias("strong_count"),
            F.max("magnitude").alias("max_magnitude"),
            F.max("event_time").alias("last_quake_at"),
        )
    )
    return (
        faults.select("fault_id")
        .join(lengths, "fault_id", "left")
        .join(activity, "fault_id", "left")
        .fillna(0, ["length_deg", "quake_count", "strong_count"])
    )
