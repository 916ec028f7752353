"""Streaming upserts into silver and gold tables.

Spark's state store holds the latest update per id and emits only the ids present in a batch.
There is no watermark, so late updates are never dropped, only superseded by newer ones. State grows
with the number of ids rather than updates, and each batch writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from castmill.functions.ids import linked_ids
from castmill.model import CHARACTER, EPISODE, Entity
from castmill.operators.frames import (
    accepted,
    latest,
    filter_rejected,
    with_tags,
    union_all,
)
from castmill.operators.silver import Silver
from castmill.operators.updates import (
    UPDATE_ORDER,
    extract_link_lists,
    explode_link_lists,
    validate_link_updates,
    validate_updates,
    get_valid_updates,
)
from castmill.operators.views import CHARACTER_EPISODE
from castmill.runtime import run_concurrently, materialize, scratch_scope
from castmill.sources.buckets import BUCKETS, BucketedTable
from castmill.sources.incremental import UpsertTable
from castmill.streaming.job import StreamJob

_APPEARANCE_SCHEMA = (
    "character_id bigint, episode_id bigint, character_name string, episode_name string, "
    "status string, character_type string, gender string, air_date date, episode string"
)


class _UpdateJob(StreamJob):
    def rejects(self, entity: Entity) -> DataFrame:
        """Return the entity's rejected updates so far, with their rejection reasons."""
        return self.spark.read.parquet(self.path("rejects", entity.name))

    def _keep_rejects(
        self, entity: Entity, rejected_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        path = self.path("rejects", entity.name)
        writer = rejected_df.writeStream.format("parquet").option("path", path)
        return {f"{entity.name}_rejects": writer}


class DimensionStream(_UpdateJob):
    """Maintains a dimension with the latest valid update per id, plus its update id and time."""

    def __init__(self, spark: SparkSession, folder: str, entity: Entity):
        super().__init__(spark, folder)
        self.entity = entity
        schema = (
            f"{entity.dimension.schema}, update_id bigint, fetched_at timestamp_ntz"
        )
        self.table = UpsertTable(spark, self.path("table"), schema, ["id"])

    def writers(self, updates_df: DataFrame) -> dict[str, DataStreamWriter]:
        latest_df = latest(
            get_valid_updates(updates_df, self.entity), ["id"], UPDATE_ORDER
        )
        rejected_df = filter_rejected(validate_updates(updates_df, self.entity)).select(
            "raw.*", "reason"
        )
        return {
            "table": latest_df.writeStream.outputMode("update").foreachBatch(
                self._apply
            ),
            **self._keep_rejects(self.entity, rejected_df),
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, latest_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest_df)


class BridgeStream(_UpdateJob):
    """Maintains a bridge table in which a record's latest valid update replaces all its links."""

    def __init__(self, spark: SparkSession, folder: str, entity: Entity):
        super().__init__(spark, folder)
        self.entity = entity
        bridge = entity.bridge
        self.table = UpsertTable(
            spark, self.path("table"), bridge.schema, bridge.key[:1]
        )

    def seed(self, links_df: DataFrame) -> None:
        """Load the initial bridge table, unless the job has run before."""
        if self.table.is_new():
            self.table.replace(links_df)

    def writers(self, updates_df: DataFrame) -> dict[str, DataStreamWriter]:
        latest_df = latest(
            extract_link_lists(updates_df, self.entity), ["id"], UPDATE_ORDER
        )
        return {
            "table": latest_df.writeStream.outputMode("update").foreachBatch(
                self._apply
            ),
            **self._keep_rejects(
                self.entity,
                filter_rejected(validate_link_updates(updates_df, self.entity)),
            ),
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, latest_df: DataFrame, batch_id: int) -> None:
        links_df = latest_df.select("id", F.explode_outer("character_ids")).toDF(
            *self.table.columns
        )
        self.table.upsert(links_df, removal=F.isnull("character_id"))


class AppearanceStream(_UpdateJob):
    """Incrementally materializes the character-episode view from character and episode updates.

    Both streams feed one query, so each batch sees a consistent snapshot of both join sides. Gold
    rows are rewritten only for records that differ from their stored version, since most updates
    to a lead character change nothing. The dimensions are bucketed by id and the links by character
    id, and a batch reads only the buckets it needs. The dimensions are written last, so a replayed
    batch still detects any changes that were not fully applied.
    """

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = BUCKETS):
        super().__init__(spark, folder)

        def create_table(name: str, schema: str, *key_cols: str) -> BucketedTable:
            return BucketedTable(spark, self.path(name), schema, key_cols, num_buckets)

        episode_schema = f"{EPISODE.dimension.schema}, character_ids array<bigint>"
        self.characters = create_table("characters", CHARACTER.dimension.schema, "id")
        self.episodes = create_table("episodes", episode_schema, "id")
        self.links = create_table(
            "links", EPISODE.bridge.schema, "character_id", "episode_id"
        )
        self.table = UpsertTable(
            spark, self.path("table"), _APPEARANCE_SCHEMA, EPISODE.bridge.key
        )

    def writers(
        self, character_updates_df: DataFrame, episode_updates_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        links = F.col("raw")[EPISODE.link_key]
        validated_dfs = {
            CHARACTER: validate_updates(character_updates_df, CHARACTER),
            EPISODE: validate_updates(episode_updates_df, EPISODE).withColumns(
                {
                    "reason": F.coalesce("reason", F.when(links.isNull(), "null_list")),
                    "character_ids": linked_ids(links),
                }
            ),
        }
        combined_df = union_all(
            with_tags(accepted(df).drop("raw", "reason"), entity=entity.name)
            for entity, df in validated_dfs.items()
        )
        latest_df = latest(combined_df, ["entity", "id"], UPDATE_ORDER)
        writers = {
            "table": latest_df.writeStream.outputMode("update").foreachBatch(
                self._apply
            )
        }
        for entity, df in validated_dfs.items():
            writers |= self._keep_rejects(
                entity, filter_rejected(df).select("raw.*", "reason")
            )
        return writers

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, latest_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # The stream runs in its own session, and a view cannot mix DataFrames across sessions.
            batch_df = materialize(latest_df, reader=self.spark)
            characters_df, episodes_df = run_concurrently(
                self.spark,
                lambda: materialize(
                    _get_changed_records(batch_df, CHARACTER, self.characters)
                ),
                lambda: materialize(
                    _get_changed_records(batch_df, EPISODE, self.episodes)
                ),
            )
            links_df = materialize(self._touched_pairs(characters_df, episodes_df))
            is_dropped = F.col("change") == "dropped"
            active_df = links_df.filter(~is_dropped).drop("change")
            tables = {
                CHARACTER.dimension: _get_current_records(
                    self.characters, characters_df, active_df, "character_id"
                ),
                EPISODE.dimension: _get_current_records(
                    self.episodes, episodes_df, active_df, "episode_id"
                ),
                EPISODE.bridge: active_df,
            }
            gold_df = union_all(
                [
                    Silver(tables.get).view(CHARACTER_EPISODE),
                    links_df.filter(is_dropped),
                ]
            )
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(gold_df, F.isnotnull("change")),
                lambda: self.links.upsert(
                    links_df.filter("change != 'kept'"), is_dropped
                ),
            )
            run_concurrently(
                self.spark,
                lambda: self.characters.upsert(characters_df),
                lambda: self.episodes.upsert(episodes_df),
            )

    def _touched_pairs(
        self, characters_df: DataFrame, episodes_df: DataFrame
    ) -> DataFrame:
        """Return the changed records' old and new links as ``added``, ``kept`` or ``dropped``."""
        old_df = explode_link_lists(self.episodes.look_up(episodes_df, "id"), EPISODE)
        new_df = explode_link_lists(episodes_df, EPISODE)
        change = (
            F.when(F.isnull("had"), "added")
            .when(F.isnull("has"), "dropped")
            .otherwise("kept")
        )
        joined_df = with_tags(old_df, had=True).join(
            with_tags(new_df, has=True), self.table.key, "full"
        )
        unchanged_links_df = self.links.look_up(characters_df, "id").join(
            episodes_df.selectExpr("id AS episode_id"), "episode_id", "left_anti"
        )
        changes_df = joined_df.select(*self.table.key, change.alias("change"))
        return changes_df.unionByName(with_tags(unchanged_links_df, change="kept"))


def _get_changed_records(
    batch_df: DataFrame, entity: Entity, table: BucketedTable
) -> DataFrame:
    """Return the entity's incoming records that are new or differ from their stored version."""
    incoming_df = batch_df.filter(F.col("entity") == entity.name).select(*table.columns)
    return incoming_df.subtract(table.look_up(incoming_df, "id"))


def _get_current_records(
    table: BucketedTable, changed_df: DataFrame, links_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the changed records plus any other stored records that the links reference."""
    other_ids_df = links_df.select(F.col(id_col).alias("id")).join(
        changed_df, "id", "left_anti"
    )
    return changed_df.unionByName(table.look_up(other_ids_df, "id"))
