"""Skew-tolerant window operations over each key's ordered rows.

A window sends all rows of a key to one task. Here, hot keys are range-partitioned into slices that
are windowed separately, and values needed across slices come from a summary with one row per
slice. Every other key forms a single slice, so its rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castmill.operators.frames import latest, union_all
from castmill.operators.ranking import PRECEDING_ROWS, assign_range_partitions
from castmill.runtime import materialize, materialize_with_count

# Keys with more rows than this are too large for a single window partition.
HOT_KEY_ROWS = 100_000

_SLICE = "_slice"
_UNSLICED = -1


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``previous``, the key's last non-null value before each row.

    ``order_by`` must not produce ties among rows with a non-null value. The input is scanned
    several times, so it should be materialized.
    """
    return _with_previous_across_slices(
        _slice_hot_keys(df, key, order_by, busy_rows), key, order_by, value_col
    ).drop(_SLICE)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each event to the value columns of its key's latest version at or before the event time.

    Timestamp ties are resolved by the highest ``tiebreak_col``. Unmatched events are kept with
    nulls. Both sides are unioned into one sorted timeline, so events never fan out across versions.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, time_col, tiebreak_col)
    ]
    deduplicated_versions = latest(versions, [key, time_col], [tiebreak_col])
    # Events sort after the version with the same timestamp, then by hash so bursts can be sliced.
    timeline = union_all(
        [
            deduplicated_versions.select(
                key, time_col, F.struct(*value_cols).alias("_values")
            ),
            events.withColumn("_event", F.hash(*events.columns)),
        ]
    )
    filled_df = with_previous_value(
        materialize(timeline), key, [time_col, "_event"], "_values", busy_rows
    )
    return filled_df.filter("_event IS NOT NULL").select(*events.columns, "previous.*")


def build_version_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build SCD Type 2 history with ``version_no``, ``valid_from`` and ``valid_to``.

    All columns other than the key, time and tiebreaker are tracked, and consecutive rows with equal
    values form one version. Timestamp ties are resolved by the highest ``tiebreak_col``.
    """
    value_cols = [
        name for name in df.columns if name not in (key, time_col, tiebreak_col)
    ]
    deduplicated_df = latest(df, [key, time_col], [tiebreak_col]).select(
        key, time_col, F.struct(*value_cols).alias("_values")
    )
    sliced_df = _slice_hot_keys(
        materialize(deduplicated_df), key, [time_col], busy_rows
    )
    changes = _with_previous_across_slices(
        sliced_df, key, [time_col], "_values"
    ).filter("NOT (_values <=> previous)")

    cross_slice_window = Window.partitionBy(key).orderBy(_SLICE)
    slice_summaries = (
        changes.filter(F.col(_SLICE) != _UNSLICED)
        .groupBy(key, _SLICE)
        .agg(F.count("*").alias("starts"), F.min(time_col).alias("first_start"))
        .select(
            key,
            _SLICE,
            F.sum("starts")
            .over(cross_slice_window.rowsBetween(*PRECEDING_ROWS))
            .alias("_earlier_starts"),
            F.lead("first_start").over(cross_slice_window).alias("_next_start"),
        )
    )
    slice_window = Window.partitionBy(key, _SLICE).orderBy(time_col)
    version_no = F.zeroifnull("_earlier_starts") + F.row_number().over(slice_window)
    return changes.join(slice_summaries, [key, _SLICE], "left").select(
        key,
        version_no.cast("int").alias("version_no"),
        "_values.*",
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(slice_window), "_next_start").alias(
            "valid_to"
        ),
    )


def _slice_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str], busy_rows: int
) -> DataFrame:
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys, hot_key_count = materialize_with_count(
        key_counts.filter(F.col("_rows") > busy_rows)
    )
    unsliced_df = df.withColumn(_SLICE, F.lit(_UNSLICED))
    if not hot_key_count:
        return unsliced_df
    sliced_df = assign_range_partitions(
        df.join(hot_keys, key, "left_semi"), [key, *order_by], _SLICE
    )
    return (
        unsliced_df.join(hot_keys, key, "left_anti")
        .unionByName(sliced_df)
        .select(*unsliced_df.columns)
    )


def _with_previous_across_slices(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    cross_slice_window = (
        Window.partitionBy(key).orderBy(_SLICE).rowsBetween(*PRECEDING_ROWS)
    )
    initial_values = (
        sliced_df.filter(F.col(_SLICE) != _UNSLICED)
        .groupBy(key, _SLICE)
        .agg(F.max_by(value_col, sort_key).alias("closing"))
        .select(
            key,
            _SLICE,
            F.last("closing", ignorenulls=True)
            .over(cross_slice_window)
            .alias("_opening"),
        )
    )
    slice_window = (
        Window.partitionBy(key, _SLICE).orderBy(*order_by).rowsBetween(*PRECEDING_ROWS)
    )
    previous = F.coalesce(
        F.last(value_col, ignorenulls=True).over(slice_window), "_opening"
    )
    return sliced_df.join(initial_values, [key, _SLICE], "left").select(
        *sliced_df.columns, previous.alias("previous")
    )
