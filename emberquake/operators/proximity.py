"""Search events by great-circle distance, time and strength, without a cross join.

An *event* has ``latitude``, ``longitude``, ``time_us`` (epoch microseconds) and ``strength``.
A *search* has a ``search_id``, ``latitude``, ``longitude``, an inclusive time range from
``from_us`` to ``to_us``, and exclusive bounds ``above`` and ``below`` on the strength.

Both are assigned to spatiotemporal blocks and equi-joined on the block key. Each block's workload
is measured up front. Skewed blocks are split across tasks, and swarms are searched without
materializing most of their candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.functions.geo import (
    COORDINATE_COLUMNS,
    km_to_chord_length,
    great_circle_km,
    unit_vector,
)
from emberquake.functions.times import to_microseconds
from emberquake.operators.blocks import BlockedInputs, WorkLimits
from emberquake.operators.joins import lookup_join, union_all
from emberquake.operators.latest import latest_matches
from emberquake.operators.swarms import TOTALS_SCHEMA, swarm_totals
from emberquake.sources.tables import materialize

_SPATIAL_DIMENSIONS = ("x", "y", "z")
_DIMENSIONS = (*_SPATIAL_DIMENSIONS, "time_us", "strength")

# Each refinement halves a block in space and strength, and splits it into this many time ranges.
_TIME_PARTS = 8

# At this depth a block spans under a millisecond; remaining skew is only split across tasks.
_MAX_REFINEMENTS = 10

# Coarse blocks are this many times a search's width and duration, so few rows cross a boundary.
_HEADROOM_FACTOR = 4

# Sentinel event number used where duplicates are impossible, so matches aggregate map-side.
_ANY_EVENT = -1

_MAX_TIME_US = 2**63 - 1


@dataclass(frozen=True)
class Neighbourhood:
    """Proximity search with a fixed radius and a maximum time range."""

    radius_km: float
    longest_period: timedelta
    limits: WorkLimits = WorkLimits()

    def summarize(
        self, searches: DataFrame, events: DataFrame, nearest: bool = False
    ) -> DataFrame:
        """Aggregate matches per ``search_id`` into ``event_count``, ``first_us`` and ``strongest``.

        Each event contributes its ``weight`` once per id, even if several searches with that id
        match it. With ``nearest``, the result also has ``nearest_km``. If the searches have an
        ``early_us`` cutoff (constant per id), ``early_count`` counts the matches at or before it.

        Dense blocks are aggregated with matrix operations. Blocks too large for that are split
        into sub-blocks with bounding boxes: a box fully contained in a search is counted from its
        aggregates, and only boxes on the search boundary are scanned further.
        """
        count_columns = {"event_count": "weight"}
        if "early_us" in searches.columns:
            count_columns["early_count"] = "early_weight"
        else:
            searches = searches.withColumn("early_us", F.lit(_MAX_TIME_US))
        search_ids = searches.groupBy("search_id").agg(F.count("*").alias("versions"))
        search_ids = _with_ordered_id(search_ids, "search_no")
        # A search already ``counted`` in a block only looks for an event nearer than ``closest``.
        searches = lookup_join(searches, search_ids, ["search_id"]).drop("search_id")
        searches = searches.withColumns(
            {"counted": F.lit(False), "closest": F.lit(self._reach if nearest else 0.0)}
        )
        blocks = self._place(searches, _with_ordered_id(events, "event_no"))
        partial_totals, limits = [], self.limits
        if blocks.busy_count and search_ids.filter(self._is_hot_id()).isEmpty():
            limits = limits.for_matrices()
        for level in range(1, _MAX_REFINEMENTS + 1):
            dense_blocks = blocks.crowded(limits.pass_pairs, limits.box_events)
            if dense_blocks is None:
                break
            sparse_searches = blocks.look_up(blocks.searches, dense_blocks, "left_anti")
            sparse_events = blocks.look_up(blocks.events, dense_blocks, "left_anti")
            partial_totals.append(
                self._found(
                    replace(blocks, searches=sparse_searches, events=sparse_events),
                    nearest,
                )
            )
            contained_totals, blocks = self._refine(blocks, dense_blocks, level)
            partial_totals.append(contained_totals)
        partial_totals.append(self._found(blocks, nearest))

        weight_sums = [F.sum(name).alias(name) for name in count_columns.values()]
        totals = (
            union_all(partial_totals)
            .groupBy("search_no")
            .agg(*weight_sums, *_min_max_aggregates())
        )
        return search_ids.join(totals, "search_no", "left").select(
            "search_id",
            *(
                F.coalesce(weight, F.lit(0)).alias(name)
                for name, weight in count_columns.items()
            ),
            F.col("time_us").alias("first_us"),
            F.col("strength").alias("strongest"),
            *(
                [great_circle_km(F.col("distance")).alias("nearest_km")]
                if nearest
                else []
            ),
        )

    def latest(self, searches: DataFrame, events: DataFrame) -> DataFrame:
        """Return the ``label`` of the latest match for each search that has one.

        Ties are broken by highest strength, then lowest label. Each search is shuffled once, to
        the block containing its end time, and all events in range are replicated to that block.
        The number of passes is independent of event density.
        """
        block_sizes = self._sides(_HEADROOM_FACTOR)
        start = F.greatest("from_us", F.col("to_us") - self._period_us).alias("from_us")
        searches = searches.select(
            "search_id", *COORDINATE_COLUMNS, start, "to_us", "above", "below"
        )
        searches = searches.dropna(subset=searches.columns[1:])
        end_coords = (*unit_vector().values(), F.col("to_us"))
        block_key = F.xxhash64(
            *(F.floor(coord / size) for coord, size in zip(end_coords, block_sizes))
        )

        events = events.select("label", *COORDINATE_COLUMNS, "time_us", "strength")
        events = events.dropna(subset=events.columns[1:])
        search_end_range = F.col("time_us"), F.col("time_us") + self._period_us
        events = self._overlaps(
            events, unit_vector().values(), search_end_range, block_sizes, F.xxhash64
        )
        searches = searches.withColumn("block", block_key)
        return latest_matches(searches, events, self._reach, self.limits.task_rows)

    def labels(self, searches: DataFrame, events: DataFrame) -> DataFrame:
        """Return the distinct (``search_id``, ``label``) pairs across all matches.

        Uses coarse blocks to limit search replication, falling back to fine blocks if any is dense.
        """
        blocks = self._place(searches, events, _HEADROOM_FACTOR)
        if blocks.crowded(self.limits.pass_pairs) is not None:
            blocks = self._place(searches, events)
        return self._matches(blocks).select("search_id", "label").distinct()

    @property
    def _period_us(self) -> int:
        return to_microseconds(self.longest_period)

    @property
    def _chord(self) -> float:
        return km_to_chord_length(self.radius_km)

    @property
    def _reach(self) -> float:
        """The maximum squared distance between the unit vectors of a search and its match."""
        return self._chord**2

    def _sides(self, scale: int) -> list[float]:
        """Return the block size on each space and time axis: ``scale`` times a search's extent."""
        return [
            *[2 * self._chord * scale] * len(_SPATIAL_DIMENSIONS),
            float(self._period_us * scale),
        ]

    def _overlaps(
        self,
        df: DataFrame,
        centre: Iterable[Column],
        time_range: tuple[Column, Column],
        block_sizes: list[float],
        key_func: Callable[..., Column],
    ) -> DataFrame:
        """Replicate each row to every ``block`` that its time range and search radius overlap."""
        # On the sphere, a search has little extent along an axis nearly parallel to its unit vector.
        axis_factors = [
            (coord, F.sqrt(F.abs(1 - coord * coord)) + self._chord) for coord in centre
        ]
        extents = [
            (coord - self._chord * factor, coord + self._chord * factor)
            for coord, factor in axis_factors
        ]
        index_columns = [f"_step_{i}" for i in range(len(block_sizes))]
        for name, size, (low, high) in zip(
            index_columns, block_sizes, [*extents, time_range]
        ):
            indices = F.sequence(F.floor(low / size), F.floor(high / size))
            df = df.withColumn(name, F.explode(indices))
        return df.withColumn("block", key_func(*map(F.col, index_columns))).drop(
            *index_columns
        )

    def _place(
        self, searches: DataFrame, events: DataFrame, scale: int = 1
    ) -> BlockedInputs:
        """Assign each event to one block and replicate each search to every block it overlaps.

        At scale 1 a block is the size of a search, which keeps most candidate pairs near a match.
        """
        block_sizes = self._sides(scale)
        block_key = _block_key(
            *(
                F.floor(F.col(name) / size)
                for name, size in zip(_DIMENSIONS, block_sizes)
            )
        )
        events = events.withColumns(unit_vector()).withColumn("block", block_key)

        searches = searches.withColumns(
            {f"at_{axis}": coord for axis, coord in unit_vector().items()}
        )
        time_range = F.col("from_us"), F.col("to_us")
        searches = self._overlaps(
            searches,
            _search_unit_vector().values(),
            time_range,
            block_sizes,
            _block_key,
        )
        return BlockedInputs.weigh(
            searches.drop(*COORDINATE_COLUMNS),
            events.drop(*COORDINATE_COLUMNS),
            self.limits,
        )

    def _matches(self, blocks: BlockedInputs) -> DataFrame:
        distance_sq = _squared_length(
            centre - F.col(axis) for axis, centre in _search_unit_vector().items()
        )
        pairs = blocks.pairs().withColumn("distance", distance_sq)
        return pairs.filter(_within_bounds("", "") & (F.col("distance") <= self._reach))

    def _is_hot_id(self) -> Column:
        """Return a predicate for ids with too many searches to process in one task."""
        return F.col("versions") > self.limits.crowd

    def _found(self, blocks: BlockedInputs, nearest: bool) -> DataFrame:
        """Aggregate matches with matrix operations for dense blocks and a join for the rest."""
        dense_blocks = blocks.crowded(self.limits.task_pairs)
        if dense_blocks is None:
            return self._found_by_join(blocks)
        tagged = blocks.look_up(
            blocks.searches, dense_blocks.select("block", "events"), "left"
        )
        use_matrix = F.col("events").isNotNull() & ~self._is_hot_id()
        matrix_searches, join_searches = (
            tagged.filter(cond).drop("events") for cond in (use_matrix, ~use_matrix)
        )
        matrix_events = blocks.look_up(blocks.events, dense_blocks, "left_semi")
        matrix_inputs = replace(
            blocks,
            searches=matrix_searches,
            events=matrix_events,
            limits=self.limits.for_matrices(),
        )
        matrix_searches, matrix_events, keys = matrix_inputs.shares(
            together=["search_no"]
        )
        aggregate = partial(swarm_totals, reach=self._reach, nearest=nearest)
        cogrouped = matrix_searches.groupBy(keys).cogroup(matrix_events.groupBy(keys))
        matrix_totals = cogrouped.applyInArrow(
            lambda a, b: aggregate(a.drop("block"), b.drop("block")), TOTALS_SCHEMA
        )
        join_totals = self._found_by_join(
            BlockedInputs.weigh(join_searches, blocks.events, self.limits)
        )
        return join_totals.unionByName(matrix_totals, allowMissingColumns=True)

    def _found_by_join(self, blocks: BlockedInputs) -> DataFrame:
        is_uncounted_or_closer = ~F.col("counted") | (
            F.col("distance") < F.col("closest")
        )
        return _aggregate_matches(self._matches(blocks).filter(is_uncounted_or_closer))

    def _refine(
        self, blocks: BlockedInputs, dense_blocks: DataFrame, level: int
    ) -> tuple[DataFrame, BlockedInputs]:
        """Split dense blocks; return totals for fully contained boxes and the sub-blocks to scan."""
        events = blocks.look_up(
            blocks.events, dense_blocks.select("block", "lowest_bound")
        )
        events = materialize(
            events.withColumn("part", self._part(level)).drop("lowest_bound")
        )
        boxes = events.groupBy("block", "part").agg(
            *(F.min(name).alias(f"low_{name}") for name in _DIMENSIONS),
            *(F.max(name).alias(f"high_{name}") for name in _DIMENSIONS),
            F.sum("weight").alias("weight"),
            F.min("event_no").alias("event_no"),
        )
        gaps = [
            (F.col(f"low_{axis}") - centre, centre - F.col(f"high_{axis}"))
            for axis, centre in _search_unit_vector().items()
        ]
        min_dist_sq = _squared_length(F.greatest(*gap, F.lit(0.0)) for gap in gaps)
        max_dist_sq = _squared_length(F.least(*gap) for gap in gaps)
        intersects = _within_bounds("high_", "low_") & (min_dist_sq <= self._reach)
        spans_cutoff = F.col("early_us").between(
            F.col("low_time_us"), F.col("high_time_us") - 1
        )
        is_contained = (
            _within_bounds("low_", "high_")
            & (max_dist_sq <= self._reach)
            & ~spans_cutoff
        )

        dense_searches = blocks.look_up(blocks.searches, dense_blocks, "left_semi")
        # An estimated box count per block is enough to split the search-box pairs across tasks.
        box_estimates = dense_blocks.withColumn("events", F.lit(self.limits.box_events))
        pairs = replace(
            blocks, searches=dense_searches, events=boxes, busy=box_estimates
        ).pairs()
        event_columns = {
            "time_us": F.col("low_time_us"),
            "strength": F.col("high_strength"),
        }
        totals = _aggregate_matches(
            pairs.filter(is_contained).withColumns(
                {**event_columns, "distance": max_dist_sq}
            )
        )
        totals = totals.checkpoint()

        # A box fully contained in one search is marked counted for all searches with the same id.
        counted_boxes = totals.filter(F.col("event_no") != _ANY_EVENT)
        counted_boxes = counted_boxes.select(
            "search_no", "event_no", F.lit(True).alias("_done")
        )
        distance_bounds = totals.groupBy("search_no").agg(
            F.min("distance").alias("_bound")
        )
        needs_scan = ~F.col("counted") | (min_dist_sq < F.col("closest"))
        pending = pairs.filter(intersects).withColumn(
            "counted", F.col("counted") | is_contained
        )
        pending = lookup_join(
            pending.filter(needs_scan), counted_boxes, ["search_no", "event_no"], "left"
        )
        pending = lookup_join(
            pending, distance_bounds, ["search_no"], "left"
        ).withColumns(
            {
                "counted": F.col("counted") | F.col("_done").isNotNull(),
                "closest": F.least("closest", "_bound"),
                "block": F.col("part"),
            }
        )
        searches = materialize(
            pending.filter(needs_scan).select(*blocks.searches.columns)
        )
        events = events.withColumn("block", F.col("part")).drop("part")
        return totals, BlockedInputs.weigh(searches, events, self.limits)

    def _part(self, level: int) -> Column:
        """Return an event's block key at the given refinement level."""
        scale = 2.0 ** (1 - level)
        # Events weaker than every search bound can share a single strength bucket.
        meets_lowest_bound = F.col("strength") >= F.col("lowest_bound")
        return _block_key(
            *(
                F.floor(F.col(axis) / (self._chord * scale))
                for axis in _SPATIAL_DIMENSIONS
            ),
            F.floor(F.col("time_us") / (self._period_us / _TIME_PARTS**level)),
            F.xxhash64(
                "block.strength",
                F.when(meets_lowest_bound, F.floor(F.col("strength") / scale)),
            ),
        )


def _with_ordered_id(df: DataFrame, name: str) -> DataFrame:
    """Add a monotonically increasing id, checkpointed to keep it stable across recomputation."""
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint()


def _block_key(*steps: Column) -> Column:
    """Build a block key from the grid index on each dimension; strength defaults to 0."""
    padded = zip([*steps, F.lit(0)], _DIMENSIONS)
    return F.struct(*(index.cast("long").alias(name) for index, name in padded))


def _squared_length(components: Iterable[Column]) -> Column:
    return reduce(add, (component * component for component in components))


def _within_bounds(low_prefix: str, high_prefix: str) -> Column:
    """Check a box against a search's time and strength bounds, given its corners' column prefixes.

    Tests for full containment; with the prefixes swapped, tests for overlap.
    """
    return (
        (F.col(f"{low_prefix}time_us") >= F.col("from_us"))
        & (F.col(f"{high_prefix}time_us") <= F.col("to_us"))
        & (F.col(f"{low_prefix}strength") > F.col("above"))
        & (F.col(f"{high_prefix}strength") < F.col("below"))
    )


def _search_unit_vector() -> dict[str, Column]:
    """Return the unit vector columns of a search that has been assigned to blocks."""
    return {axis: F.col(f"at_{axis}") for axis in _SPATIAL_DIMENSIONS}


def _min_max_aggregates() -> list[Column]:
    agg_funcs = {"time_us": F.min, "strength": F.max, "distance": F.min}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate each id's matches, deduplicating events across searches that share an id."""
    event_no = F.when(F.col("versions") > 1, F.col("event_no")).otherwise(_ANY_EVENT)
    weight = F.when(~F.col("counted"), F.col("weight"))
    early_weight = F.when(F.col("time_us") <= F.col("early_us"), weight)

    def aggregate_weight(column: Column) -> Column:
        return F.when(F.col("event_no") == _ANY_EVENT, F.sum(column)).otherwise(
            F.max(column)
        )

    totals = aggregate_weight(weight).alias("weight"), aggregate_weight(
        early_weight
    ).alias("early_weight")
    by_event = matches.withColumn("event_no", event_no).groupBy("search_no", "event_no")
    return by_event.agg(*totals, *_min_max_aggregates())
