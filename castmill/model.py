"""Definitions of the warehouse tables and their three source entities.

Operators take these definitions as arguments, so adding a column, length limit or default only
requires changing this module.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

Categories = tuple[tuple[str, tuple[str, ...]], ...]


@dataclass(frozen=True)
class Field:
    """A column definition and, for dimension columns, its mapping from bronze.

    Attributes:
        limit: Maximum length in code points.
        source: Name of the bronze source column, if different from ``name``.
        default: Replacement for nulls and for values not in ``categories``.
        categories: Canonical values, each paired with its accepted aliases.
    """

    name: str
    type: str = "string"
    limit: int | None = None
    source: str | None = None
    default: str | None = None
    categories: Categories = ()

    @property
    def raw_name(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Table:
    """A table definition. Column order matters because rows are inserted by position."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @classmethod
    def of_types(
        cls, layer: str, name: str, dtypes: Iterable[tuple[str, str]]
    ) -> Table:
        """Define a table from DataFrame ``dtypes``, with no length limits or key."""
        return cls(layer, name, tuple(Field(*column) for column in dtypes))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def is_bridge(self) -> bool:
        """Whether the table has only key columns."""
        return not self.attributes

    @property
    def limits(self) -> dict[str, int]:
        return {field.name: field.limit for field in self.fields if field.limit}

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The all-string schema used for CSV files."""
        return ", ".join(f"`{name}` string" for name in self.columns)

    @property
    def ddl(self) -> str:
        """The column DDL for the catalog, including length limits."""
        return ", ".join(
            f"`{field.name}` "
            + (f"varchar({field.limit})" if field.limit else field.type)
            for field in self.fields
        )


@dataclass(frozen=True)
class Entity:
    """An API endpoint and the tables built from it.

    Attributes:
        link_key: JSON key of the record's list of character links, if it has one.
    """

    name: str
    bronze: Table
    dimension: Table
    link_key: str | None = None
    bridge: Table | None = None

    @property
    def staging_name(self) -> str:
        """The name used to quarantine pages and records that fail conversion."""
        return f"staging_{self.name}"

    @property
    def scalar_keys(self) -> list[str]:
        """JSON keys whose values are loaded into bronze unchanged."""
        return [name for name in self.bronze.columns if name != ID_LIST_COLUMN]

    @property
    def required_keys(self) -> list[str]:
        return self.scalar_keys + ([self.link_key] if self.link_key else [])

    @property
    def record_type(self) -> str:
        """The explicit schema used to parse the entity's JSON records."""
        fields = [f"`{key}` string" for key in self.scalar_keys]
        if self.link_key:
            fields.append(f"`{self.link_key}` array<string>")
        return f"struct<{', '.join(fields)}>"

    @property
    def silver_tables(self) -> list[Table]:
        return [self.dimension] + ([self.bridge] if self.bridge else [])


# The bronze column that holds a record's linked character ids as a string, such as ['1', '27'].
ID_LIST_COLUMN = "char_ids"

# Two spellings of the missing-value placeholder. Downstream consumers filter on them, so each
# column must keep its existing spelling.
UNKNOWN = "unknown"
UNKNOWN_MISSPELT = "unkown"

# Canonical gender values and their case-insensitive aliases.
GENDERS: Categories = (("male", ("MALE", "M")), ("female", ("FEMALE", "F")))


def _define_bridge_table(parent: str) -> Table:
    key = (f"{parent}_id", "character_id")
    fields = tuple(Field(name, "bigint") for name in key)
    return Table("silver", f"bridge_{parent}_character", fields, key)


# Columns, length limits and defaults for each entity.
CHARACTER = Entity(
    name="character",
    bronze=Table(
        "bronze",
        "bronze_character",
        (
            Field("id", limit=20),
            Field("name", limit=40),
            Field("status"),
            Field("type"),
            Field("gender", limit=10),
            Field("image", limit=100),
        ),
    ),
    dimension=Table(
        "silver",
        "dim_character",
        (
            Field("id", "bigint"),
            Field("character_name", limit=100, source="name", default=UNKNOWN),
            Field("status", limit=100, default=UNKNOWN),
            Field("type", limit=250, default=UNKNOWN_MISSPELT),
            Field("gender", limit=10, default=UNKNOWN_MISSPELT, categories=GENDERS),
        ),
        key=("id",),
    ),
)

EPISODE = Entity(
    name="episode",
    bronze=Table(
        "bronze",
        "bronze_episode",
        (
            Field("id", "bigint"),
            Field("name", limit=50),
            Field("air_date", limit=20),
            Field("episode", limit=20),
            Field(ID_LIST_COLUMN),
        ),
    ),
    dimension=Table(
        "silver",
        "dim_episode",
        (
            Field("id", "bigint"),
            Field("episode_name", limit=100, source="name", default=UNKNOWN_MISSPELT),
            Field("air_date", "date"),
            Field("episode", limit=100, default=UNKNOWN),
        ),
        key=("id",),
    ),
    link_key="characters",
    bridge=_define_bridge_table("episode"),
)

LOCATION = Entity(
    name="location",
    bronze=Table(
        "bronze",
        "bronze_location",
        (
            Field("id", "bigint"),
            Field("name"),
            Field("type"),
            Field("dimension"),
            Field(ID_LIST_COLUMN),
        ),
    ),
    dimension=Table(
        "silver",
        "dim_location",
        (
            Field("id", "bigint"),
            Field("location_name", limit=300, source="name"),
            Field("type", limit=300, default=UNKNOWN),
            Field("dimension", limit=300, default=UNKNOWN_MISSPELT),
        ),
        key=("id",),
    ),
    link_key="residents",
    bridge=_define_bridge_table("location"),
)

ENTITIES = (CHARACTER, EPISODE, LOCATION)
LINKED_ENTITIES = (EPISODE, LOCATION)

# Maps each silver table to the entity whose bronze table is its source.
SILVER_TABLES = {table: entity for entity in ENTITIES for table in entity.silver_tables}

CHARACTER_HISTORY = Table(
    "silver",
    "character_history",
    (
        Field("id", "bigint"),
        Field("version_no", "int"),
        *CHARACTER.dimension.fields[1:],
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz"),
    ),
    key=("id", "version_no"),
)

GOLD_BY_YEAR = Table(
    "gold",
    "character_episode_location_by_year",
    (
        *(Field(f"{entity.name}_id", "bigint") for entity in ENTITIES),
        *(Field(f"{entity.name}_name") for entity in ENTITIES),
        *map(Field, ["character_status", "character_type", "gender"]),
        Field("air_date", "date"),
        *map(Field, ["episode", "location_type", "location_dimension"]),
        Field("air_year", "int"),
    ),
    partition_by=("air_year",),
)

FETCH_LOG = Table(
    "landing",
    "fetch_log",
    (
        Field("url"),
        Field("endpoint"),
        Field("status", "int"),
        Field("outcome"),
        Field("state"),
        Field("record_count", "bigint"),
    ),
    key=("url",),
)

CHARACTER_REQUESTS = Table(
    "landing",
    "character_requests",
    (
        Field("character_id", "bigint"),
        Field("url"),
        Field("episode_links", "bigint"),
        Field("location_links", "bigint"),
    ),
    key=("character_id",),
)
