"""Many-to-many joins, salted on both sides into tiles of bounded size.

Adaptive query execution (AQE) sizes tasks by their input, so it cannot anticipate a small group
fanning out into a huge output. Tiling bounds the fan-out, and an explicit partition count prevents
AQE from coalescing the partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.operators.frames import prepare_skew_join
from castmill.session import get_shuffle_partitions

# Target number of rows per tile from each side of the join.
TILE_ROWS = 256

_TILE_COLUMNS = ["_tile_row", "_tile_column"]


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on a key that may be heavily skewed on either or both sides."""

    def count_tiles(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / tile_rows).alias(output_col))

    grid = prepare_skew_join(
        count_tiles(left, "_height").join(count_tiles(right, "_width"), key)
    )
    height, width = F.col("_height"), F.col("_width")
    return _join_tiles(
        _assign_tiles(
            left.join(grid, key),
            left.columns,
            _hash_to_tile(left, height),
            _explode_range(0, width - 1),
        ),
        _assign_tiles(
            right.join(grid, key),
            right.columns,
            _explode_range(0, height - 1),
            _hash_to_tile(right, width),
        ),
        key,
    ).drop(*_TILE_COLUMNS)


def generate_pairs_within_key(
    df: DataFrame,
    key: str,
    member_col: str,
    group_size: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Generate each pair of distinct members once per key, as ``a < b``, with the key's columns.

    ``group_size`` is an upper bound on the key's member count. Only the upper triangle of the tile
    grid is joined.
    """
    num_tiles = F.ceil(group_size / tile_rows)
    tile_index = _hash_to_tile(df.select(member_col), num_tiles)
    left = _assign_tiles(
        df, df.columns, tile_index, _explode_range(tile_index, num_tiles - 1)
    ).withColumnRenamed(member_col, "a")
    right = _assign_tiles(
        df, [key, member_col], _explode_range(0, tile_index), tile_index
    ).withColumnRenamed(member_col, "b")
    return (
        _join_tiles(left, right, key)
        .filter("_tile_row < _tile_column OR a < b")
        .withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
        .drop(*_TILE_COLUMNS)
    )


def _hash_to_tile(df: DataFrame, num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(*df.columns), num_tiles)


def _explode_range(first: Column | int, last: Column) -> Column:
    return F.explode(F.sequence(F.lit(first), last))


def _assign_tiles(
    df: DataFrame, columns: list[str], tile_row: Column, tile_column: Column
) -> DataFrame:
    return df.select(
        *columns, tile_row.alias(_TILE_COLUMNS[0]), tile_column.alias(_TILE_COLUMNS[1])
    )


def _join_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    num_partitions = get_shuffle_partitions(left.sparkSession)
    join_keys = [key, *_TILE_COLUMNS]
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
