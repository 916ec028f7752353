"""A single interface to the five silver tables, whether stored or derived on the fly."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.model import CHARACTER, EPISODE, LOCATION, SILVER_TABLES, Entity, Table
from castmill.operators.bridges import build_bridge
from castmill.operators.dimensions import build_dimension
from castmill.operators.frames import prepare_skew_join
from castmill.operators.views import CHARACTER_EPISODE_LOCATION, View
from castmill.session import get_shuffle_partitions


def silver_rows(bronze: DataFrame, table: Table) -> DataFrame:
    """Build a dimension or bridge table from its entity's bronze rows."""
    return (
        build_bridge(bronze, table)
        if table.is_bridge
        else build_dimension(bronze, table)
    )


class Silver:
    """Silver table access for reports. Use ``Silver(warehouse.read)`` for stored tables.

    Tables are resolved lazily on first use.
    """

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self.table = cache(read_table)

    @classmethod
    def from_bronze(cls, read_table: Callable[[Table], DataFrame]) -> Silver:
        """Derive silver from the bronze tables returned by ``read_table``, without persisting it."""

        def derive_table(table: Table) -> DataFrame:
            df = silver_rows(read_table(SILVER_TABLES[table].bronze), table)
            # Inner joins infer this filter. Adding it here lets all consumers reuse one shuffle.
            return (
                df
                if table.is_bridge
                else prepare_skew_join(df).filter("id IS NOT NULL")
            )

        return cls(derive_table)

    def view(self, view: View) -> DataFrame:
        """Return a gold view over these tables as a DataFrame."""
        table_dfs = {table.name: self.table(table) for table in view.tables}
        spark = self.table(view.tables[0]).sparkSession
        return spark.sql(view.query, tasks=get_shuffle_partitions(spark), **table_dfs)

    def view_size(self, view: View) -> int:
        """Count a view's rows, using per-character counts to avoid building the three-way view."""
        if view != CHARACTER_EPISODE_LOCATION:
            return self.view(view).count()
        character_counts = self.episode_counts.join(self.home_counts, "character_id")
        return (
            character_counts.agg(F.expr("sum(episode_count * home_count)")).first()[0]
            or 0
        )

    def dimension(self, entity: Entity) -> DataFrame:
        """Return an entity's dimension with ``id`` renamed to match the bridge tables' join key."""
        return self.table(entity.dimension).withColumnRenamed("id", f"{entity.name}_id")

    @cached_property
    def characters(self) -> DataFrame:
        return self.dimension(CHARACTER).withColumnRenamed("type", "character_type")

    @cached_property
    def episodes(self) -> DataFrame:
        return self.dimension(EPISODE)

    @cached_property
    def locations(self) -> DataFrame:
        renames = {"type": "location_type", "dimension": "location_dimension"}
        return self.dimension(LOCATION).withColumnsRenamed(renames)

    @cached_property
    def casts(self) -> DataFrame:
        """The episode bridge inner-joined to the character dimension."""
        return self.table(EPISODE.bridge).join(self.characters, "character_id")

    @cached_property
    def residents(self) -> DataFrame:
        """The location bridge inner-joined to the character dimension."""
        return self.table(LOCATION.bridge).join(self.characters, "character_id")

    @cached_property
    def appearances(self) -> DataFrame:
        """`casts` inner-joined to the episode dimension, giving the rows of the episode view."""
        return self.casts.join(self.episodes, "episode_id")

    @cached_property
    def residences(self) -> DataFrame:
        """`residents` inner-joined to the location dimension, giving the location view's rows."""
        return self.residents.join(self.locations, "location_id")

    @cached_property
    def episode_counts(self) -> DataFrame:
        """The ``episode_count`` of each character with at least one appearance."""
        return self.appearances.groupBy("character_id").agg(
            F.count("*").alias("episode_count")
        )

    @cached_property
    def home_counts(self) -> DataFrame:
        """The ``home_count`` of each character with at least one residence."""
        return self.residences.groupBy("character_id").agg(
            F.count("*").alias("home_count")
        )
