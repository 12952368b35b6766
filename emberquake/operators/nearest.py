"""Exact nearest-site search as an equi-join.

A site is a point (``lat``, ``lon``) or a segment (also ``end_lat``, ``end_lon``), in planar
degrees. A quadtree subdivides the globe into square cells, finer where sites are dense, until each
cell has only a few candidate nearest sites. A query point is then joined to the cell that contains
it and compared with only those candidates, however remote it is. The cells depend on the sites
alone, so the query points may be a stream, and are never shuffled if the cells can be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from emberquake.functions.geo import has_valid_coordinates
from emberquake.operators import joins
from emberquake.operators.joins import lookup_join, size_aware_join, union_all
from emberquake.operators.quadtree import (
    CELL_KEY_COLUMNS,
    FINEST_LEVEL,
    ROOT_DEGREES,
    split_cell,
)
from emberquake.session import run_concurrently
from emberquake.sources.folders import staged
from emberquake.sources.tables import materialize, create_local_table

# A cell is split while it has more candidates than this.
SITES_PER_CELL = 12

# Maximum number of sites refined by one task; larger cells are first split across several tasks.
SITES_PER_TASK = 200_000

_OUT_OF_RANGE_CELL = "-1L"


@dataclass(frozen=True)
class SiteIndex:
    """Spatial index of cells and their candidate sites. Build it once and reuse it across tables.

    ``size`` is a measured upper bound on the total number of candidates across all cells, and
    determines whether the index is broadcast.
    """

    cells: DataFrame
    levels: list[int]
    size: int

    @classmethod
    def build(cls, sites: DataFrame, task_sites: int = SITES_PER_TASK) -> SiteIndex:
        """Build an index from sites with finite coordinates.

        Sites with identical geometry are deduplicated, keeping the lowest by the first column.
        """
        count = sites.count()
        cells = _refine(sites, count, task_sites).checkpoint()
        (levels, num_candidates), out_of_range_cell = run_concurrently(
            sites.sparkSession,
            cells.agg(F.collect_set("level"), F.sum(F.size("sites"))).first,
            lambda: _out_of_range_cell(sites, cells).checkpoint(),
        )
        keyed_cells = cells.withColumn("_cell", F.expr(_key(*CELL_KEY_COLUMNS)))
        keyed_cells = keyed_cells.unionByName(
            out_of_range_cell, allowMissingColumns=True
        )
        return cls(keyed_cells, sorted(levels), size=(num_candidates or 0) + count)

    def save(self, path: str) -> None:
        """Write the index to a new directory so later jobs can reuse it."""
        spark = self.cells.sparkSession
        summary = create_local_table(
            spark, [(self.levels, self.size)], "levels ARRAY<LONG>, size LONG"
        )
        with staged(spark, path) as staging_dir:
            self.cells.write.parquet(f"{staging_dir}/cells")
            summary.write.parquet(f"{staging_dir}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SiteIndex:
        """Load an index written by :meth:`save`."""
        levels, size = spark.read.parquet(f"{path}/summary").first()
        return cls(spark.read.parquet(f"{path}/cells"), levels, size)

    def candidates(self, points: DataFrame) -> DataFrame:
        """Add ``sites``, a short array of candidates that includes each point's nearest sites.

        Each point probes the broadcast index with its cell key at every level, and exactly one
        key matches. If the index is too large for that, only the keys are broadcast, and one row
        per point is shuffled to its cell.
        """
        cell_sizes = {level: ROOT_DEGREES / 2**level for level in self.levels}
        keys_sql = ", ".join(
            _key(
                level,
                f"floor(latitude / {cell_size}D)",
                f"floor(longitude / {cell_size}D)",
            )
            for level, cell_size in cell_sizes.items()
        )
        fallback_keys = F.expr(f"array({_OUT_OF_RANGE_CELL})")
        cell_keys = F.when(
            has_valid_coordinates(), F.expr(f"array({keys_sql or _OUT_OF_RANGE_CELL})")
        ).otherwise(fallback_keys)
        if self.size <= joins.BROADCAST_ROWS:
            cells = self.cells.select("_cell", "sites").hint("broadcast")
            return (
                points.withColumn("_cell", F.explode(cell_keys))
                .join(cells, "_cell")
                .drop("_cell")
            )

        cells, routes, num_routes = self._routes
        probes = points.withColumn("_route", F.explode(cell_keys))
        routed_points = size_aware_join(
            probes, routes, ["_route"], num_routes, "left_semi"
        )
        joined = lookup_join(routed_points, cells, ["_route"])
        return joined.filter(F.array_contains(cell_keys, F.col("_cell"))).drop(
            "_route", "_cell"
        )

    @cached_property
    def _routes(self) -> tuple[DataFrame, DataFrame, int]:
        """The cells with their ``_route`` join key, the distinct routes, and the route count.

        A cell's route is its own key or, if there are too many keys to broadcast, the key of its
        ancestor at the finest level that has few enough.
        """
        for max_level in reversed(self.levels or [0]):
            level = f"least(level, {max_level})"
            row, col = (
                f"shiftright({axis}, int(level - {level}))" for axis in ("row", "col")
            )
            route = F.coalesce(F.expr(_key(level, row, col)), "_cell").alias("_route")
            routes = self.cells.select(route).distinct().checkpoint()
            if (num_routes := routes.count()) <= joins.BROADCAST_ROWS:
                break
        return self.cells.select(route, "_cell", "sites"), routes, num_routes


def nearest_point(points: DataFrame, index: SiteIndex) -> DataFrame:
    """Add ``site``, the nearest point site, and ``distance_deg``; both are null if there is none.

    Ties are broken by the lowest value in the site's first column.
    """
    squared_distance_sql = (
        "pow(latitude - {0}.lat, 2) + pow(longitude - {0}.lon, 2)".format
    )
    # SQL lambdas are interpreted, so unroll the common short-array case to benefit from codegen.
    unrolled_sql = ", ".join(
        squared_distance_sql(f"get(sites, {i})") for i in range(SITES_PER_CELL)
    )
    squared_distances = F.when(
        F.size("sites") <= SITES_PER_CELL, F.expr(f"array({unrolled_sql})")
    ).otherwise(F.expr(f"transform(sites, site -> {squared_distance_sql('site')})"))
    min_squared_distance = F.nanvl(F.array_min("_distances"), F.lit(None))
    nearest_site = F.get(
        "sites", (F.array_position("_distances", min_squared_distance) - 1).cast("int")
    )
    return (
        index.candidates(points)
        .withColumn("_distances", squared_distances)
        .withColumns(
            {"site": nearest_site, "distance_deg": F.sqrt(min_squared_distance)}
        )
        .drop("sites", "_distances")
    )


def _key(level: int | str, row: str, col: str) -> str:
    """Return SQL that encodes a cell's level, row and column as one positive integer."""
    stride = 2 << FINEST_LEVEL
    return f"(({level} + 1L) * {stride} + {row}) * {stride} + {col}"


def _out_of_range_cell(sites: DataFrame, cells: DataFrame) -> DataFrame:
    """Build the fallback cell with the candidates for points whose coordinates are out of range.

    The straight line from such a point to its nearest site crosses the boundary of the valid range
    at a point with the same nearest site, unless the site is itself out of range. At infinite
    distance all sites tie, so the first site is included as well.
    """
    cell_size = ROOT_DEGREES / F.pow(F.lit(2), "level")
    max_abs_lat, max_abs_lon = (
        cell_size * F.greatest(-F.col(axis), F.col(axis) + 1) for axis in ("row", "col")
    )
    boundary_sites = cells.filter((max_abs_lat >= 90) | (max_abs_lon >= 180)).select(
        F.inline("sites")
    )
    is_in_range = has_valid_coordinates("lat", "lon")
    if "end_lat" in sites.columns:
        is_in_range &= has_valid_coordinates("end_lat", "end_lon")
    first_site = sites.orderBy(sites.columns[0]).limit(1)
    return union_all([boundary_sites, sites.filter(~is_in_range), first_site]).agg(
        F.expr(_OUT_OF_RANGE_CELL).alias("_cell"),
        F.sort_array(F.collect_set(F.struct("*"))).alias("sites"),
    )


def _refine(sites: DataFrame, count: int, task_sites: int) -> DataFrame:
    """Build the quadtree's leaf cells, with columns ``level``, ``row``, ``col`` and ``sites``."""
    schema = StructType.fromDDL("level LONG, row LONG, col LONG")
    schema = schema.add("sites", ArrayType(sites.schema.toNullable()))
    candidates = (
        sites.select(F.lit(0).alias("level"), F.struct("*").alias("site"))
        .withColumn("row", F.explode(F.lit([-1, 0])))
        .withColumn("col", F.explode(F.lit([-1, 0])))
    )
    if count > task_sites:
        candidates = _split_oversized_cells(candidates, task_sites, schema)
    return candidates.groupBy(*CELL_KEY_COLUMNS).applyInArrow(
        lambda cell: split_cell(cell, SITES_PER_CELL), schema
    )


def _split_oversized_cells(
    candidates: DataFrame, task_sites: int, schema: StructType
) -> DataFrame:
    """Split cells until each fits in one task.

    A site pruned within any shard of a cell's sites would also be pruned against the full set, so
    each shard can be split independently.
    """
    shard = F.pmod(F.xxhash64("site"), F.ceil(F.col("count") / task_sites))
    for _ in range(FINEST_LEVEL):
        oversized_cells = (
            candidates.groupBy(*CELL_KEY_COLUMNS)
            .count()
            .filter(F.col("count") > task_sites)
        )
        if oversized_cells.isEmpty():
            break
        child_candidates = (
            lookup_join(candidates, oversized_cells, CELL_KEY_COLUMNS)
            .withColumn("share", shard)
            .groupBy(*CELL_KEY_COLUMNS, "share")
            .applyInArrow(lambda cell: split_cell(cell, cell_sites=0, depth=1), schema)
            .select(*CELL_KEY_COLUMNS, F.explode("sites").alias("site"))
        )
        unsplit_candidates = lookup_join(
            candidates, oversized_cells, CELL_KEY_COLUMNS, "left_anti"
        )
        candidates = materialize(unsplit_candidates.unionByName(child_candidates))
    return candidates
