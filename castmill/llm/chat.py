"""Normalize chat records from different JSON layouts into one training format with a loss mask.

A record's fingerprint is the hash of its nested field paths. It selects a declarative layout that
maps the record's fields to turns. Only built-in Spark functions are used.

A formatted turn is ``<turn><role>ROLE</role>``, a newline, its text, ``</turn>`` and a newline.
Markers inside a role or text are escaped by inserting a backslash after the ``<``, even if
backslashes are already there. Nothing else is changed, and the escaping is always reversible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.functions.documents import parse_structure, read_json
from castmill.functions.logic import let
from castmill.llm.spans import cut, running_sum

# Aliases that chat datasets use for the user and assistant roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>\n"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+/?(?:turn|role)>)"
_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for one turn, or for one turn per element of the array named by ``each``.

    The non-empty ``text`` fields are joined with a blank line. The role is either the constant
    ``role`` or read from ``role_field``. An ``optional`` turn is dropped if its text is empty; other
    turns require the record to have the first text field and the role field, if one is set.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    each: str | None = None
    optional: bool = False

    def paths(self) -> tuple[set[str], set[str]]:
        """Return the required field paths and all field paths for this turn."""
        prefix = f"{self.each}[]." if self.each else ""
        fields = [prefix + name for name in (self.role_field, *self.text) if name]
        return (
            set() if self.optional else set(fields[: 1 + bool(self.role_field)])
        ), set(fields)

    def read(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        messages = (
            _get_nested_field(record, self.each) if self.each else F.array(record)
        )
        turns = F.transform(messages, lambda message: self._read_one(message))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns

    def _read_one(self, message: Column) -> Column:
        role = F.lit(self.role)
        if self.role_field:
            role = let(
                F.coalesce(_get_nested_field(message, self.role_field), F.lit("")),
                _normalize_role,
            )
        parts = F.array(*(_get_nested_field(message, name) for name in self.text))
        text = F.array_join(F.array_remove(parts, ""), "\n\n")
        return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatLayout:
    """A named record layout for a full or partial conversation."""

    name: str
    turns: tuple[TurnSpec, ...]

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        required_paths, all_paths = self._paths()
        optional_paths = sorted(all_paths - required_paths)
        for count in range(len(optional_paths) + 1):
            for subset in combinations(optional_paths, count):
                yield frozenset(required_paths.union(subset))

    def read(self, record: Column) -> Column:
        """Parse turns from a JSON record of any size. Returns null if a field has the wrong type."""

        def extract_turns(parsed: Column) -> Column:
            turns = F.concat(*(spec.read(parsed) for spec in self.turns))
            return F.when(parsed.malformed.isNull(), turns)

        _, all_paths = self._paths()
        return let(
            read_json(record, _build_schema([*all_paths, "malformed"])), extract_turns
        )

    def _paths(self) -> list[set[str]]:
        return [set().union(*paths) for paths in zip(*map(TurnSpec.paths, self.turns))]


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)


def _build_exchange_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(prompt_fields, "user"),
            TurnSpec((response_field,), "assistant"),
        ),
    )


LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_field="role", each="messages")),
    ),
    ChatLayout(
        "authored_messages",
        (TurnSpec(("text",), role_field="author.role", each="messages"),),
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec(("value",), role_field="from", each="conversations")),
    ),
    ChatLayout("single_turn", (TurnSpec(("text",), role_field="role"),)),
    _build_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _build_exchange_layout("prompt_response", ("prompt",), "response"),
    _build_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _build_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_exchange_layout("question_answer", ("question", "context"), "answer"),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` into ``turns``, keeping its ``conv_id`` and ``position``.

    The ``fingerprint`` covers only paths used by a layout, so key order and extra fields don't
    affect it. The first matching layout becomes the record's ``layout``. Null, malformed and
    unrecognized records are kept with null turns. Null roles and texts become empty strings.
    Other columns are ignored.
    """
    layout_by_shape = {
        shape: layout.name for layout in reversed(layouts) for shape in layout.shapes()
    }
    known_paths = sorted(frozenset().union(*layout_by_shape))
    layout_by_fingerprint = F.map_from_arrays(
        F.array(
            *(F.xxhash64(F.lit(" ".join(sorted(shape)))) for shape in layout_by_shape)
        ),
        F.lit(list(layout_by_shape.values())),
    )
    record = F.col("record")
    depth = 1 + max(path.count(".") for path in known_paths)
    paths = _list_field_paths(parse_structure(record), F.lit(""), depth)
    fingerprint = F.xxhash64(
        F.array_join(F.array_intersect(F.lit(known_paths), paths), " ")
    )

    turns = F.lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        turns = F.when(F.col("layout") == layout.name, layout.read(record)).otherwise(
            turns
        )
    return (
        records_df.select(
            "conv_id", "position", record, fingerprint.alias("fingerprint")
        )
        .withColumn(
            "layout", F.try_element_at(layout_by_fingerprint, F.col("fingerprint"))
        )
        .select("conv_id", "position", "fingerprint", "layout", turns.alias("turns"))
    )


def format_records(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Apply `normalize_turns` and render each record as ``formatted`` text with a ``loss_mask``.

    No shuffle is needed, so a conversation may have any number of records. Concatenating their
    texts in order gives the same text as `format_conversations`.
    """
    return _with_rendered_turns(normalize_turns(records_df, layouts))


def format_conversations(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return the ``formatted`` text, ``loss_mask`` and ``unmapped`` record count per ``conv_id``.

    Records are ordered by ``position``, nulls last, with ties broken by their turns. Duplicates are
    kept, and records with a null id form one conversation. The mask lists the spans of assistant
    text as zero-based, end-exclusive code point offsets.

    Each conversation is collected into a single value; use `format_records` if its length is
    unbounded.
    """
    part = F.struct(F.col("position").isNull().alias("is_last"), "position", "turns")
    parts = F.sort_array(F.collect_list(F.when(F.col("turns").isNotNull(), part)))
    turns = F.col("turns")
    return _with_rendered_turns(
        normalize_turns(records_df, layouts)
        .groupBy("conv_id")
        .agg(
            F.flatten(parts.turns).alias("turns"),
            F.count_if(turns.isNull()).alias("unmapped"),
        )
    ).select("conv_id", "formatted", "loss_mask", "unmapped")


def render_turns(turns: Column) -> Column:
    """Render an array of turns as formatted text."""
    return F.array_join(F.transform(turns, _render_turn), "")


def loss_mask(turns: Column) -> Column:
    """Return the spans of assistant text in the output of `render_turns`."""

    def get_assistant_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(_CLOSE)
        bounds = F.struct(
            (end - F.length(_escape(turn.text))).alias("start"), end.alias("end")
        )
        return F.when(turn.role == "assistant", bounds)

    end_offsets = running_sum(
        F.transform(turns, lambda turn: F.length(_render_turn(turn)))
    )
    return F.array_compact(F.zip_with(turns, end_offsets, get_assistant_span))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(_OPEN) + 1))
        return F.struct(
            _unescape(role).alias("role"), _unescape(parts[1]).alias("text")
        )

    bodies = F.array_remove(F.split(formatted, _CLOSE), "")
    return F.transform(
        F.transform(bodies, lambda body: F.split(body, _AFTER_ROLE, 2)), parse_turn
    )


def extract_target_text(formatted: Column, mask: Column) -> Column:
    """Extract the training target spans, unescape them and concatenate them with no separator."""
    return F.array_join(F.transform(cut(formatted, mask), _unescape), "")


def _with_rendered_turns(df: DataFrame) -> DataFrame:
    turns = F.col("turns")
    rendered_columns = {"formatted": render_turns(turns), "loss_mask": loss_mask(turns)}
    return df.withColumns(rendered_columns).drop("turns")


def _get_nested_field(column: Column, path: str) -> Column:
    for key in path.split("."):
        column = column[key]
    return column


def _build_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct schema with a string leaf field for each path."""
    subpaths_by_key = defaultdict(list)
    for path in sorted(paths):
        key, _, subpath = path.partition(".")
        subpaths_by_key[key].append(subpath)
    fields = []
    for key, subpaths in subpaths_by_key.items():
        dtype = _build_schema(subpaths) if all(subpaths) else "string"
        fields.append(
            f"`{key[:-2]}`: array<{dtype}>"
            if key.endswith("[]")
            else f"`{key}`: {dtype}"
        )
    return f"struct<{', '.join(fields)}>"


def _list_field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """List an object's field paths up to ``depth`` levels, e.g. ``messages[].author.role``."""

    def expand_field(field: Column) -> Column:
        path = F.concat(prefix, field.key)
        if depth == 1:
            return F.array(path)
        elements = F.coalesce(field.value.try_cast("array<variant>"), F.array())
        array_paths = F.transform(
            elements,
            lambda element: _list_field_paths(
                element, F.concat(path, F.lit("[].")), depth - 1
            ),
        )
        object_paths = _list_field_paths(
            field.value, F.concat(path, F.lit(".")), depth - 1
        )
        return F.concat(
            F.array(path), object_paths, F.array_distinct(F.flatten(array_paths))
        )

    fields = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(F.flatten(F.transform(fields, expand_field)), F.array())


def _normalize_role(role: Column) -> Column:
    alias_map = F.map_from_arrays(
        F.lit(list(ROLE_ALIASES)), F.lit(list(ROLE_ALIASES.values()))
    )
    return F.coalesce(F.try_element_at(alias_map, role), role)


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(_OPEN),
        _escape(turn.role),
        F.lit(_AFTER_ROLE),
        _escape(turn.text),
        F.lit(_CLOSE),
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")
