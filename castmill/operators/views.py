"""Gold view definitions.

Each view is one SQL query, usable as a catalog view over stored tables or as a DataFrame over any
other silver data. Consecutive joins never share a potentially hot key, so each gets its own
shuffles and adaptive query execution (AQE) can split skewed characters or locations across tasks.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from castmill.model import CHARACTER, EPISODE, LOCATION, Entity, Table


@dataclass(frozen=True)
class View:
    """A named query over its entities' silver tables, referenced as ``{table_name}`` placeholders.

    ``{tasks}`` is replaced with the session's number of shuffle partitions.
    """

    name: str
    entities: tuple[Entity, ...]
    query: str
    layer: str = "gold"

    @property
    def tables(self) -> list[Table]:
        return [table for entity in self.entities for table in entity.silver_tables]


CHARACTER_EPISODE = View(
    "character_episode_view",
    (CHARACTER, EPISODE),
    """
    SELECT link.character_id, link.episode_id, who.character_name, aired.episode_name, who.status,
           who.type AS character_type, who.gender, aired.air_date, aired.episode
    FROM {bridge_episode_character} AS link
    JOIN {dim_character} AS who ON who.id = link.character_id
    JOIN {dim_episode} AS aired ON aired.id = link.episode_id
    """,
)

CHARACTER_LOCATION = View(
    "character_location_view",
    (CHARACTER, LOCATION),
    """
    SELECT link.location_id, who.character_name, home.location_name, who.gender,
           home.type AS location_type, home.dimension AS location_dimension, who.status,
           who.type AS character_type
    FROM {bridge_location_character} AS link
    JOIN {dim_character} AS who ON who.id = link.character_id
    JOIN {dim_location} AS home ON home.id = link.location_id
    """,
)

# The legacy view joins each location to the character that happens to have the same ID, once per
# link. A refresh doesn't publish it; it is kept for consumers that must reproduce old output. The
# coalesce forces a separate shuffle for the second join, so a skewed location can be split.
LEGACY_CHARACTER_LOCATION = View(
    "character_location_as_written",
    (CHARACTER, LOCATION),
    """
    SELECT paired.*
    FROM (
        SELECT coalesce(home.id, who.id) AS location_id, who.character_name, home.location_name,
               who.gender, home.type AS location_type, home.dimension AS location_dimension,
               who.status, who.type AS character_type
        FROM {dim_location} AS home
        JOIN {dim_character} AS who ON who.id = home.id
    ) AS paired
    JOIN {bridge_location_character} AS link ON link.location_id = paired.location_id
    """,
)

# Only the join of appearances to residences fans out, so it runs last and its output is never
# shuffled. AQE sizes tasks by their input and cannot anticipate the fan-out, so each character's
# cross product is split into tiles of about 250 by 250, spread over an explicit number of
# partitions. Including `owner` in the join key lets a character filter be pushed down into the
# counts, and the coalesce gives the counts a separate shuffle so skewed characters can be split.
CHARACTER_EPISODE_LOCATION = View(
    "character_episode_location_view",
    (CHARACTER, EPISODE, LOCATION),
    """
    WITH grid AS (
        SELECT /*+ COALESCE({tasks}) */ character_id AS owner,
               ceil(sum(episodes) / 250) AS height, ceil(sum(homes) / 250) AS width
        FROM (
            SELECT character_id, 1 AS episodes, 0 AS homes FROM {bridge_episode_character}
            UNION ALL SELECT character_id, 0, 1 FROM {bridge_location_character}
        )
        GROUP BY character_id HAVING height > 0 AND width > 0
    ),
    appearance AS (
        SELECT /*+ REPARTITION({tasks}, character_id, owner, tile_row, tile_column) */
               link.*, aired.episode_name, aired.air_date, aired.episode, owner,
               pmod(hash(link.episode_id), height) AS tile_row,
               explode(sequence(0, width - 1)) AS tile_column
        FROM {bridge_episode_character} AS link
        JOIN grid ON owner = link.character_id
        JOIN {dim_episode} AS aired ON aired.id = link.episode_id
    ),
    residence AS (
        SELECT /*+ REPARTITION({tasks}, character_id, owner, tile_row, tile_column) */
               link.*, who.character_name, who.status AS character_status,
               who.type AS character_type, who.gender, home.location_name,
               home.type AS location_type, home.dimension AS location_dimension, owner,
               explode(sequence(0, height - 1)) AS tile_row,
               pmod(hash(link.location_id), width) AS tile_column
        FROM {bridge_location_character} AS link
        JOIN grid ON owner = link.character_id
        JOIN {dim_location} AS home ON home.id = link.location_id
        JOIN {dim_character} AS who ON who.id = link.character_id
    )
    SELECT character_id, episode_id, location_id, character_name, episode_name, location_name,
           character_status, character_type, gender, air_date, episode, location_type,
           location_dimension
    FROM appearance JOIN residence USING (character_id, owner, tile_row, tile_column)
    """,
)

GOLD_VIEWS = (CHARACTER_EPISODE, CHARACTER_LOCATION, CHARACTER_EPISODE_LOCATION)


def get_views_for_entities(entities: Collection[Entity]) -> list[View]:
    """Return the gold views that depend only on the given entities."""
    return [view for view in GOLD_VIEWS if set(view.entities) <= set(entities)]
