"""Estimate vehicle exit probabilities from a Markov chain of observed transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, present
from milepost.operators.tracks import with_previous_report, is_next_step
from milepost.road import require_integer
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

_STATE_KEYS = ("xway", "dir", "seg", "lane")
_NEXT_STATE_KEYS = ("xway", "dir", "next_seg", "next_lane")
_STEPS_PER_PLAN = 10


def count_transitions(reports: DataFrame) -> DataFrame:
    """Count the transitions between (segment, lane) states, per carriageway.

    Every observed state gets a self-transition row, with a count of zero if none occurred.
    """
    is_transition = coalesce(is_next_step(), lit(False))
    origin = struct(
        col("previous_seg").alias("seg"), col("previous_lane").alias("lane")
    )
    arrival_counts = (
        with_previous_report(reports, compare=["dir", "seg", "lane"])
        .rows()
        .groupBy(*_STATE_KEYS, when(is_transition, origin).alias("origin"))
        .count()
    )
    observed = struct("origin", col("count").alias("n_moves"))
    self_transition = struct(
        struct("seg", "lane").alias("origin"), lit(0).alias("n_moves")
    )
    return (
        arrival_counts.select(*_STATE_KEYS, inline(array(observed, self_transition)))
        .toDF(*_NEXT_STATE_KEYS, "origin", "n_moves")
        .filter(present("origin"))
        .groupBy("xway", "dir", "origin.seg", "origin.lane", "next_seg", "next_lane")
        .agg(F.sum("n_moves").alias("n_moves"))
    )


def estimate_exit_probabilities(
    reports: DataFrame, within_reports: int = 10
) -> DataFrame:
    """Estimate the probability of exiting within ``within_reports`` reports, per segment and lane.

    Each iteration joins only the transition counts to the previous iteration's probabilities, so
    its cost scales with the size of the road network rather than the traffic volume.
    """
    require_integer("within_reports", within_reports, minimum=1)
    transitions = materialize(count_transitions(reports), "moves")
    weighted_prob = try_divide(F.sum(col("n_moves") * col("chance")), F.sum("n_moves"))
    step_aggregates = (
        F.sum("n_moves").alias("n_moves"),
        when(in_exit_lane(), 1.0).otherwise(zeroifnull(weighted_prob)).alias("chance"),
    )
    probs = transitions.select(
        *_STATE_KEYS, in_exit_lane().cast("double").alias("chance")
    ).distinct()
    for step in range(within_reports):
        if step > 0 and step % _STEPS_PER_PLAN == 0:
            probs = materialize(probs, "chances")
        target_probs = probs.select(*_STATE_KEYS, "chance").toDF(
            *_NEXT_STATE_KEYS, "chance"
        )
        probs = (
            transitions.join(target_probs, list(_NEXT_STATE_KEYS))
            .groupBy(*_STATE_KEYS)
            .agg(*step_aggregates)
        )
    return probs.withColumnRenamed("chance", "exit_probability")


@query
def exit_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a vehicle exits within ten reports, per segment and lane."""
    return estimate_exit_probabilities(position_reports(spark, data_dir))
