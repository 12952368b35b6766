"""Analyses of the historical catalogue: risk, faults, trends, aftershocks and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberquake.analytics import aftershocks, duplicates, faults, regions, seismicity
from emberquake.plans.recording import CATALOGUE_YEARS, load_geocoder
from emberquake.sources.tables import load_table


def seismic_risk_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their number of strong quakes."""
    return seismicity.risk_by_country(
        _load_quake_history(spark, data_dir), load_geocoder(spark, data_dir)
    )


def seismic_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude-frequency slope and M6 return period in years per grid cell."""
    return seismicity.return_periods(
        _load_quake_history(spark, data_dir), CATALOGUE_YEARS
    )


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify seismic zones as connected areas of recurring activity."""
    return seismicity.find_seismic_zones(_load_quake_history(spark, data_dir))


def hotspot_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster epicentres into twelve hotspots and return their centres."""
    return seismicity.hotspot_centers(_load_quake_history(spark, data_dir))


def cell_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strong quakes per cell and month, with lagged cell and neighbour activity."""
    return seismicity.cell_month_activity(
        _load_quake_history(spark, data_dir), CATALOGUE_YEARS
    )


def nearest_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest mapped fault and its distance for each quake."""
    return faults.nearest_fault(
        _load_quake_history(spark, data_dir), _load_fault_lines(spark, data_dir)
    )


def fault_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quake counts and magnitudes by distance from the nearest fault."""
    return faults.distance_profile(
        _load_quake_history(spark, data_dir), _load_fault_lines(spark, data_dir)
    )


def fault_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quakes within half a degree of each fault trace."""
    return faults.fault_activity(
        _load_quake_history(spark, data_dir), _load_fault_lines(spark, data_dir)
    )


def region_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quakes per region and month, with a moving average and year-over-year change."""
    return regions.monthly_trend(_load_quake_history(spark, data_dir), CATALOGUE_YEARS)


def strongest_quakes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest quakes per region and year."""
    return regions.strongest_quakes(_load_quake_history(spark, data_dir))


def magnitude_depth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope between magnitude and depth per region."""
    return regions.magnitude_depth_fit(_load_quake_history(spark, data_dir))


def approx_quake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of magnitude and depth per region."""
    return regions.approximate_percentiles(_load_quake_history(spark, data_dir))


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weaker quakes within 50 km and one week after each quake of magnitude 5 or more."""
    return aftershocks.aftershock_counts(_load_quake_history(spark, data_dir))


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every quake back through stronger, earlier shocks to its main shock."""
    return aftershocks.aftershock_sequences(_load_quake_history(spark, data_dir))


def duplicate_catalogue_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quakes catalogued under multiple ids, along with their canonical id."""
    return duplicates.duplicate_quakes(_load_quake_history(spark, data_dir))


def _load_quake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "quake_history")


def _load_fault_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fault_lines")
