"""Separate the tracks of vehicles that concurrently share a default or cloned id.

An observation is an id at a given time and location. A window function first groups consecutive
observations into fragments, which is sufficient for a vehicle with a unique id. Fragment endpoints
are then matched, and each chain of fragments becomes a track. Both steps are partitioned into tiles
by time and position, so no task receives more than one tile of an id's data per group.

Reports are shuffled twice: by tile, then by fragment to join their track id. For a hot key (a
heavily duplicated observation), only the first report is shuffled; the rest look up its track id.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.catalog import query
from milepost.functions.predicates import eastbound, in_valid_range, present
from milepost.operators.components import connected_components, with_component
from milepost.operators.dealing import repartition_by_keys
from milepost.operators.joins import look_up
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

# Maximum time gap and forward distance between an observation and its predecessor.
MAX_FOLLOW_SECONDS = 90
MAX_FOLLOW_SEGMENTS = 3

# Among candidate predecessors, prefer the one whose time gap is closest to this interval.
TYPICAL_INTERVAL_SECONDS = 30

_CARRIAGEWAY_KEYS = ("vid", "xway", "dir")
_OBSERVATION_KEYS = (*_CARRIAGEWAY_KEYS, "time_s", "seg")
_TILE_KEYS = (*_CARRIAGEWAY_KEYS, "period", "stretch")

# Tiles span three steps per axis, and the three grids are offset by one step. A link can cross a
# time boundary on one grid and a position boundary on another, but then fits a tile of the third.
_NUM_GRIDS = 3
_STEP_BITS = {"time_s": 11, "position": 7}

_ENDPOINTS_PER_BATCH = 10_000

# An observation is a hot key if it occurs at least this often in a sample of this fraction.
# Sampling only affects a report's execution path, never the track it is assigned to.
_HOT_KEY_MIN_SAMPLES = 5
_SAMPLE_FRACTION = 0.002


def assign_track_ids(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and assign each the ``track_id`` of a plausible single-vehicle track.

    Each observation in a track is a valid successor of the previous one, and no two tracks can be
    linked further. A track's id is its minimum ``report_id``. Reports without a time, id, location
    or valid direction are dropped.
    """
    valid_reports = reports.where(in_valid_range("dir") & present(*_OBSERVATION_KEYS))
    valid_reports = valid_reports.select("report_id", *_OBSERVATION_KEYS)
    hot_keys = _find_hot_keys(valid_reports)
    if hot_keys.isEmpty():
        return _with_track_id(*_build_fragment_chains(valid_reports))
    hot_reports, other_reports = _split_by_hot_keys(valid_reports, hot_keys)
    first_reports = hot_reports.groupBy(*_OBSERVATION_KEYS).agg(
        F.min("report_id").alias("report_id")
    )
    fragment_reports, chains = _build_fragment_chains(
        other_reports.unionByName(first_reports)
    )
    first_reports, other_reports = _split_by_hot_keys(fragment_reports, hot_keys)
    hot_key_tracks = with_component(
        first_reports, "fragment", chains, "track_id"
    ).select(*_OBSERVATION_KEYS, "track_id")
    assigned_hot_reports = look_up(
        hot_reports.distinct(), materialize(hot_key_tracks, "tracks"), _OBSERVATION_KEYS
    )
    return _with_track_id(other_reports, chains).unionByName(assigned_hot_reports)


def _find_hot_keys(reports: DataFrame) -> DataFrame:
    """Sample the reports to find observation keys duplicated or resent thousands of times."""
    sample_counts = (
        reports.sample(_SAMPLE_FRACTION, seed=0).groupBy(*_OBSERVATION_KEYS).count()
    )
    return materialize(
        sample_counts.where(col("count") >= _HOT_KEY_MIN_SAMPLES).drop("count"),
        "floods",
    )


def _split_by_hot_keys(
    reports: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return look_up(reports, hot_keys, _OBSERVATION_KEYS, "semi"), look_up(
        reports, hot_keys, _OBSERVATION_KEYS, "anti"
    )


def _build_fragment_chains(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reports with fragment ids, and the connected components of those fragments."""
    fragment_reports = materialize(_in_fragments(reports), "sightings")
    return fragment_reports, connected_components(_link_fragments(fragment_reports))


def _with_track_id(fragment_reports: DataFrame, chains: DataFrame) -> DataFrame:
    # A shuffle hash join avoids sorting the reports, and each task hashes only its own fragments.
    repartitioned = repartition_by_keys(fragment_reports, "fragment")
    tracks = with_component(
        repartitioned, "fragment", chains.hint("shuffle_hash"), "track_id"
    )
    return tracks.select("report_id", *_OBSERVATION_KEYS, "track_id")


def _tile_columns(grid: int, position: str | Column = "position") -> dict[str, Column]:
    def tile_start(value: str | Column, axis: str) -> Column:
        step = shiftright(value, _STEP_BITS[axis]) + (grid + 1)
        return step - pmod(step, lit(_NUM_GRIDS))

    return {
        "period": tile_start("time_s", "time_s"),
        "stretch": tile_start(position, "position"),
    }


def _with_tile_columns(df: DataFrame, grid: int) -> DataFrame:
    return df.withColumns(_tile_columns(grid))


def _in_fragments(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add a ``fragment`` id with ``begins`` and ``ends`` boundary flags."""
    seg = col("seg").cast("bigint")
    position = when(eastbound(), seg).otherwise(-seg)
    tile_cols = _tile_columns(0, position)
    order_cols = ("time_s", "position", "report_id")
    tile_window = Window.partitionBy(*_TILE_KEYS).orderBy(*order_cols)
    cumulative_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lag_cols = {f"previous_{name}": lag(name).over(tile_window) for name in order_cols}
    time_delta, position_delta = (
        col(name) - col(f"previous_{name}") for name in ("time_s", "position")
    )
    is_successor = time_delta.between(1, MAX_FOLLOW_SECONDS) & position_delta.between(
        0, MAX_FOLLOW_SEGMENTS
    )
    is_same_observation = time_delta.eqNullSafe(0) & position_delta.eqNullSafe(0)
    is_duplicate = is_same_observation & col("report_id").eqNullSafe(
        col("previous_report_id")
    )
    return (
        repartition_by_keys(reports, *_CARRIAGEWAY_KEYS, *tile_cols.values())
        .withColumns({"position": position, **tile_cols})
        .withColumns(lag_cols)
        .where(~is_duplicate)
        .withColumn("begins", ~coalesce(is_same_observation | is_successor, lit(False)))
        .withColumn("run", count_if("begins").over(cumulative_window))
        .withColumn("ends", lead("begins", default=True).over(tile_window))
        .withColumn(
            "fragment", F.min("report_id").over(Window.partitionBy(*_TILE_KEYS, "run"))
        )
        .select(
            "report_id", *_OBSERVATION_KEYS, "position", "fragment", "begins", "ends"
        )
    )


def _link_fragments(observations: DataFrame) -> DataFrame:
    """Build edges by matching fragment ends to starts on each grid, until no matches remain."""
    unmatched = (
        observations.withColumn("is_last", explode(lit([False, True])))
        .where(when(col("is_last"), col("ends")).otherwise(col("begins")))
        .select(*_CARRIAGEWAY_KEYS, "time_s", "position", "fragment", "is_last")
        .withColumn("follows", lit(None).cast("bigint"))
    )
    edges = unmatched.limit(0)
    for grid in range(_NUM_GRIDS):
        endpoints = materialize(
            _pair_within_tiles(_with_tile_columns(unmatched, grid)).select(
                *unmatched.columns
            ),
            "ends",
        )
        edges = edges.union(endpoints.where(present("follows")))
        unmatched = endpoints.where(~present("follows"))
    return edges.select(col("fragment").alias("node"), col("follows").alias("other"))


def _pair_within_tiles(endpoints: DataFrame) -> DataFrame:
    schema = to_arrow_schema(endpoints.schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            _match_tile_endpoints(tile)
            for _, tile in groupby(rows, itemgetter(*_TILE_KEYS))
        )
        while batch_rows := list(islice(results, _ENDPOINTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    tiles = repartition_by_keys(endpoints, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "time_s", "is_last", "position"
    )
    return tiles.mapInArrow(match_partition, endpoints.schema)


def _match_tile_endpoints(endpoints: Iterable[dict]) -> Iterator[dict]:
    """Match a tile's endpoints in time order, yielding all fragment starts and unmatched ends."""
    pending_ends: dict[int, deque[dict]] = defaultdict(deque)
    for endpoint in endpoints:
        if endpoint["is_last"]:
            pending_ends[endpoint["position"]].append(endpoint)
            continue
        candidate_queues = [
            pending_ends[endpoint["position"] - offset]
            for offset in range(MAX_FOLLOW_SEGMENTS + 1)
        ]
        for queue in candidate_queues:
            while (
                queue and endpoint["time_s"] - queue[0]["time_s"] > MAX_FOLLOW_SECONDS
            ):
                yield queue.popleft()
        if any(candidate_queues):
            expected_time = endpoint["time_s"] - TYPICAL_INTERVAL_SECONDS
            predecessor = min(
                chain(*candidate_queues),
                key=lambda candidate: abs(candidate["time_s"] - expected_time),
            )
            pending_ends[predecessor["position"]].remove(predecessor)
            endpoint["follows"] = predecessor["fragment"]
        yield endpoint
    yield from chain(*pending_ends.values())


@query
def separate_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to a plausible single-vehicle track, even when vehicles share an id."""
    return assign_track_ids(position_reports(spark, data_dir))
