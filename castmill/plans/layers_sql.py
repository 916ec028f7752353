"""DuckDB CTEs and subqueries for the warehouse layers, shared by the other ``*_sql`` modules.

The SQL reimplements the rules independently and imports nothing from the Spark code it verifies.
Each input table must be registered as a view with the same name.
"""

from __future__ import annotations

ENTITY_NAMES = ("character", "episode", "location")
LINKED_NAMES = ("episode", "location")

REQUIRED_KEYS = {
    "character": ["id", "name", "status", "type", "gender", "image"],
    "episode": ["id", "name", "air_date", "episode", "characters"],
    "location": ["id", "name", "type", "dimension", "residents"],
}

BRONZE_COLUMNS = {
    entity: keys if entity == "character" else [*keys[:-1], "char_ids"]
    for entity, keys in REQUIRED_KEYS.items()
}

BRONZE_LIMITS = {
    "character": {"id": 20, "name": 40, "gender": 10, "image": 100},
    "episode": {"name": 50, "air_date": 20, "episode": 20},
    "location": {},
}


def union_per_entity(template: str, entities: tuple[str, ...] = ENTITY_NAMES) -> str:
    """Substitute each entity name for ``<entity>`` in the template and UNION ALL the queries."""
    return "\nUNION ALL\n".join(
        f"({template.replace('<entity>', name)})" for name in entities
    )


def parse_integer_sql(expr: str) -> str:
    digits = (
        rf"regexp_extract(({expr})::VARCHAR, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1)"
    )
    return f"TRY_CAST({digits} AS BIGINT)"


def link_id_sql(url: str) -> str:
    return parse_integer_sql(f"string_split({url}, '/')[6]")


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def gate(table: str, key_columns: tuple[str, ...] = ("id",)) -> str:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns)
    return f"""
    SELECT *, {VERDICT} AS verdict FROM (SELECT
        (SELECT count(*) FROM {table}) AS total_rows,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {", ".join(key_columns)} HAVING count(*) > 1))
            AS duplicate_keys,
        (SELECT count(*) FROM {table} WHERE {has_null_key}) AS null_keys)"""


VERDICT = """CASE WHEN total_rows = 0 THEN 'empty' WHEN duplicate_keys > 0 THEN 'duplicate_keys'
    WHEN null_keys > 0 THEN 'null_keys' ELSE 'passed' END"""

_CLEANING_EXPRESSIONS = {
    "character": """struct_pack(
        character_name := trim(coalesce(name, 'unknown'), ' '),
        status := trim(coalesce(status, 'unknown'), ' '),
        "type" := trim(coalesce("type", 'unkown'), ' '),
        gender := CASE lower(gender) WHEN 'male' THEN 'male' WHEN 'm' THEN 'male'
            WHEN 'female' THEN 'female' WHEN 'f' THEN 'female' ELSE 'unkown' END) AS clean,
        false AS bad_date,
        length(clean['character_name']) > 100 OR length(clean['status']) > 100
            OR length(clean['type']) > 250 AS too_long""",
    "episode": """struct_pack(
        episode_name := trim(coalesce(name, 'unkown'), ' '),
        air_date := CASE WHEN regexp_full_match(air_date, ' *[A-Za-z]+ +[0-9]{1,2}, +[0-9]{4} *')
            AND NOT contains(air_date, '0000')
            THEN try_strptime(trim(air_date), '%B %d, %Y')::DATE END,
        episode := trim(coalesce(episode, 'unknown'), ' ')) AS clean,
        air_date IS NOT NULL AND clean['air_date'] IS NULL AS bad_date,
        length(clean['episode_name']) > 100 OR length(clean['episode']) > 100 AS too_long""",
    "location": """struct_pack(
        location_name := trim(name, ' '),
        "type" := trim(coalesce("type", 'unknown'), ' '),
        dimension := trim(coalesce(dimension, 'unkown'), ' ')) AS clean,
        false AS bad_date,
        greatest(
            length(clean['location_name']), length(clean['type']), length(clean['dimension'])) > 300
            AS too_long""",
}


def clean_rows_sql(entity: str, source: str) -> str:
    """Build a query adding ``int_id``, ``clean`` and ``fault`` (the first validation error)."""
    return f"""
    SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN int_id IS NULL THEN 'bad_id'
        WHEN bad_date THEN 'bad_date' WHEN too_long THEN 'too_long' END AS fault
    FROM (SELECT *, {parse_integer_sql("id")} AS int_id, {_CLEANING_EXPRESSIONS[entity]} FROM {source})"""


def silver_and_gold_sql(prefix: str = "") -> str:
    """Build dimension, bridge and view CTEs over ``<prefix>bronze_*``, using the same prefix."""
    dimension_ctes = (
        f"""{prefix}cleaned_{name} AS ({clean_rows_sql(name, f"{prefix}bronze_{name}")}),
        {prefix}dim_{name} AS (
            SELECT int_id AS id, unnest(clean) FROM (
                SELECT int_id, any_value(clean) AS clean FROM {prefix}cleaned_{name}
                WHERE fault IS NULL GROUP BY int_id HAVING count(DISTINCT clean) = 1))"""
        for name in ENTITY_NAMES
    )
    bridge_ctes = (
        f"""{prefix}pieces_{name} AS (
            SELECT id, piece, {parse_integer_sql("piece")} AS character_id FROM (
                SELECT id, unnest(string_split(nullif(translate(char_ids, '[]''', ''), ''), ','))
                    AS piece
                FROM {prefix}bronze_{name})),
        {prefix}bridge_{name}_character AS (
            SELECT DISTINCT id AS {name}_id, character_id FROM {prefix}pieces_{name}
            WHERE id IS NOT NULL AND character_id IS NOT NULL)"""
        for name in LINKED_NAMES
    )
    location_columns = """location_id, character_name, location_name, gender, location_type,
        location_dimension, status, character_type"""
    view_ctes = f"""
    {prefix}people AS (
        SELECT * RENAME (id AS character_id, "type" AS character_type) FROM {prefix}dim_character),
    {prefix}shows AS (SELECT * RENAME (id AS episode_id) FROM {prefix}dim_episode),
    {prefix}places AS (
        SELECT * RENAME (
            id AS location_id, "type" AS location_type, dimension AS location_dimension)
        FROM {prefix}dim_location),
    {prefix}character_episode_view AS (
        SELECT character_id, episode_id, character_name, episode_name, status, character_type,
            gender, air_date, episode
        FROM {prefix}bridge_episode_character
        NATURAL JOIN {prefix}people NATURAL JOIN {prefix}shows),
    {prefix}homes AS (
        FROM {prefix}bridge_location_character
        NATURAL JOIN {prefix}people NATURAL JOIN {prefix}places),
    {prefix}character_location_view AS (SELECT {location_columns} FROM {prefix}homes),
    {prefix}character_location_as_written AS (
        SELECT {location_columns}
        FROM (
            SELECT location_id, location_id AS character_id FROM {prefix}bridge_location_character)
        NATURAL JOIN {prefix}people NATURAL JOIN {prefix}places),
    {prefix}character_episode_location_view AS (
        SELECT character_id, episode_id, location_id, character_name, episode_name, location_name,
            status AS character_status, character_type, gender, air_date, episode, location_type,
            location_dimension
        FROM {prefix}character_episode_view NATURAL JOIN {prefix}homes)"""
    return ",\n".join([*dimension_ctes, *bridge_ctes, view_ctes])


def parsed(pages_table: str) -> str:
    """Build a query parsing pages into ``document``, ``results``, ``state``, ``record_count``."""
    return f"""
    SELECT *, len(results) AS record_count,
        CASE WHEN coalesce(body, '') = '' THEN 'missing' WHEN document IS NULL THEN 'corrupt'
            WHEN document::VARCHAR IN ('{{}}', '[]', 'null', '""', 'false')
                OR TRY_CAST(document::VARCHAR AS DOUBLE) = 0 THEN 'empty'
            ELSE 'ready' END AS state
    FROM (
        SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
            THEN json_extract(document, '$.results[*]') END AS results
        FROM (SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS document FROM {pages_table}))"""


def records(pages_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (body, document, results), unnest(results) AS record,
        generate_subscripts(results, 1)::INT AS record_no
    FROM ({parsed(pages_table)})"""


def flatten_pages_sql(entity: str, pages_table: str, lineage_columns: str = "") -> str:
    """Build a query selecting ``lineage_columns``, then each valid record's fields as strings."""
    keys = REQUIRED_KEYS[entity]
    select_exprs = [f"""nullif(record ->> '$.{key}', '') AS "{key}\"""" for key in keys]
    conditions = [f"json_exists(record, '$.{key}')" for key in keys]
    if entity in LINKED_NAMES:
        links_path = f"'$.{keys[-1]}[*]'"
        link_ids = f"[string_split(link, '/')[6] FOR link IN json_extract_string(record, {links_path})]"
        quoted_ids = (
            f"array_to_string(['''' || piece || '''' FOR piece IN {link_ids}], ', ')"
        )
        select_exprs[-1] = f"concat('[', {quoted_ids}, ']') AS char_ids"
        conditions += [
            f"json_type(record, '$.{keys[-1]}') = 'ARRAY'",
            f"list_has_all(['VARCHAR'], json_type(record, {links_path}))",
            f"list_count({link_ids}) = len({link_ids})",
        ]
    return f"""
    SELECT {lineage_columns} {", ".join(select_exprs)} FROM ({records(pages_table)})
    WHERE endpoint = '{entity}' AND {" AND ".join(conditions)}"""


def loaded(entity: str, raw_rows_sql: str) -> str:
    """Build a query that filters, casts and truncates raw rows to the entity's bronze schema."""
    limits = BRONZE_LIMITS[entity]
    replace_exprs = [
        f"left({name}, {limit}) AS {name}" for name, limit in limits.items()
    ]
    conditions = [
        f"replace(substr(coalesce({name}, ''), {limit + 1}), ' ', '') = ''"
        for name, limit in limits.items()
    ]
    if entity in LINKED_NAMES:
        replace_exprs.append(f"{parse_integer_sql('id')} AS id")
        conditions.append(f"(id IS NULL OR {parse_integer_sql('id')} IS NOT NULL)")
    return f"""
    SELECT * REPLACE ({", ".join(replace_exprs)})
    FROM (FROM ({raw_rows_sql}) WHERE {" AND ".join(conditions)})"""


def rebuild_layers_sql(pages_table: str) -> str:
    """Build CTEs for all warehouse layers from ``pages_table``, prefixed with ``new_``."""
    bronze_ctes = (
        f"new_bronze_{name} AS ({loaded(name, flatten_pages_sql(name, pages_table))})"
        for name in ENTITY_NAMES
    )
    return ",\n".join([*bronze_ctes, silver_and_gold_sql("new_")])


WAREHOUSE = silver_and_gold_sql()

FETCHES = f"""
requested AS (SELECT DISTINCT url, endpoint FROM page_requests),
answers AS (
    SELECT requested.*, status, elapsed_ms, body
    FROM requested LEFT JOIN (
        SELECT DISTINCT ON (url) * FROM api_responses
        ORDER BY url, fetched_at DESC, response_id DESC
    ) USING (url)),
fetches AS (
    SELECT *, CASE WHEN status IS NULL OR elapsed_ms > 120000 THEN 'unreachable'
        WHEN status <> 200 THEN 'http_error' WHEN document IS NULL THEN 'invalid_json'
        ELSE 'landed' END AS outcome
    FROM ({parsed("answers")})),
fetched AS (SELECT url, endpoint, body FROM fetches WHERE outcome = 'landed'),
requested_files AS (SELECT requested.*, body FROM requested LEFT JOIN landing_files USING (url)),
audit AS ({parsed("requested_files")}),
completed AS (
    SELECT audit.url, audit.endpoint, state AS state_before,
        CASE WHEN state = 'ready' THEN 'reused' WHEN fetched.url IS NULL THEN 'failed'
            ELSE 'fetched' END AS "action",
        CASE WHEN "action" = 'fetched' THEN fetched.body ELSE audit.body END AS body
    FROM audit LEFT JOIN fetched ON fetched.url = audit.url)"""


def nullify_empty_sql(entity: str, string_columns: str) -> str:
    """Build a subquery of distinct updates with empty strings in ``string_columns`` set to null."""
    replace_exprs = ", ".join(
        f"""nullif("{name}", '') AS "{name}\"""" for name in string_columns.split()
    )
    return f"(SELECT DISTINCT * REPLACE ({replace_exprs}) FROM {entity}_updates)"


def _link_updates_sql(entity: str) -> str:
    links_column = REQUIRED_KEYS[entity][-1]
    return f"""
    {entity}_pulls AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, update_id DESC) = 1
            AS newest
        FROM (SELECT DISTINCT update_id, id, fetched_at, {links_column} AS links FROM {entity}_updates
            WHERE id IS NOT NULL AND {links_column} IS NOT NULL)),
    {entity}_pull_links AS (
        SELECT DISTINCT update_id, id, fetched_at, newest, {link_id_sql("url")} AS character_id
        FROM (SELECT *, unnest(links) AS url FROM {entity}_pulls) WHERE character_id IS NOT NULL)"""


UPDATES = f"""
character_versions AS (
    SELECT int_id AS id, unnest(clean), update_id, fetched_at
    FROM ({clean_rows_sql("character", nullify_empty_sql("character", "name status type gender"))})
    WHERE fault IS NULL),
newest_characters AS (
    SELECT DISTINCT ON (id) * FROM character_versions ORDER BY id, fetched_at DESC, update_id DESC),
episode_versions AS (
    SELECT id, unnest(clean), update_id, fetched_at
    FROM ({clean_rows_sql("episode", nullify_empty_sql("episode", "name air_date episode"))})
    WHERE fault IS NULL AND characters IS NOT NULL),
{_link_updates_sql("episode")},
{_link_updates_sql("location")}"""
