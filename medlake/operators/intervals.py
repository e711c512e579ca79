"""Date-interval operators over per-entity event sequences.

`followed_within` answers "does the same entity have another event starting
1..N days after this one ends?" as a bucketed range semi-join: both sides are
keyed by (entity, N-day bucket), each probe row is checked against the
bucket(s) its window touches, and the right side is first reduced to distinct
(entity, start date). A bucket of one entity therefore holds at most N
distinct dates, whatever the entity's total volume, so a hot entity is spread
over many join keys instead of landing in one task, and no pairs are emitted.

`chain_episodes` groups an entity's intervals into episodes: an interval joins
the running episode when it starts at most `gap_days` after the latest end so
far. It is a gaps-and-islands scan built from two running maxima that are
computed over range-partitioned slices, so one entity never fills one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.sequences import prior_max


def _day(c: str):
    """Days since the epoch."""
    return F.unix_date(F.col(c))


def followed_within(
    probes: DataFrame,
    events: DataFrame,
    entity: str,
    probe_id: str,
    probe_end: str,
    event_start: str,
    min_days: int,
    max_days: int,
) -> DataFrame:
    """Distinct `probe_id`s having an event with start - end in [min_days, max_days]."""
    width = max_days - min_days + 1
    starts = events.select(
        F.col(entity).alias("_se"), _day(event_start).alias("_s")
    ).distinct().withColumn("_sb", F.floor(F.col("_s") / width))
    lo = _day(probe_end) + min_days
    hi = _day(probe_end) + max_days
    p = probes.select(
        F.col(probe_id).alias("_pid"), F.col(entity).alias("_e"),
        lo.alias("_lo"), hi.alias("_hi"),
    ).withColumn(
        "_b", F.explode(F.array_distinct(F.array(F.floor(F.col("_lo") / width), F.floor(F.col("_hi") / width))))
    )
    cond = (
        (F.col("_e") == F.col("_se")) & (F.col("_b") == F.col("_sb"))
        & (F.col("_s") >= F.col("_lo")) & (F.col("_s") <= F.col("_hi"))
    )
    return p.join(starts, cond, "left_semi").select(F.col("_pid").alias(probe_id)).distinct()


def chain_episodes(
    df: DataFrame,
    entity: str,
    start: str,
    end: str,
    order_by: Sequence[str],
    gap_days: int = 1,
    episode_col: str = "episode_id",
) -> DataFrame:
    """Adds `episode_col`, identifying each row's episode within its entity.

    A row opens an episode when it starts more than `gap_days` after the
    latest end among the entity's earlier rows (the latest end so far always
    lies in the running episode). The episode id is the order tuple of its
    opening row, carried forward as a running maximum. Both running maxima use
    `prior_max`, which splits a hot entity over many tasks.
    """
    with_prev = prior_max(df, [entity], order_by, end, "_prev_end")
    opens = F.col("_prev_end").isNull() | (F.datediff(F.col(start), F.col("_prev_end")) > gap_days)
    marked = with_prev.withColumn(
        "_open_at", F.when(opens, F.struct(*[F.col(c) for c in order_by]))
    ).drop("_prev_end")
    return prior_max(marked, [entity], order_by, "_open_at", episode_col, inclusive=True).drop("_open_at")
