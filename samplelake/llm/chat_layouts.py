"""Normalize chat records with mixed layouts into canonical turns, using only built-in Spark functions.

Each record's nested field paths are extracted, and those that identify layouts are hashed into a fingerprint. The
fingerprint selects a declarative ``Layout``, which maps fields to roles and texts. Other fields, field order and
field values do not affect detection. A combination of paths that no layout declares is reported as unknown.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    lit,
    map_entries,
    map_keys,
    nullif,
    posexplode,
    sha2,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructType

_TURNS_SCHEMA = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Turn:
    """Extracts one turn with a fixed role, joining the non-empty fields at ``paths`` with blank lines."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def read(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n", *(nullif(_get_string(record, path), lit("")) for path in self.paths)
        )
        turns = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """Extracts one turn per message from the array or object at ``path``. An empty path selects the record itself."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_string(message, self.role)
            if self.role_names:
                role = coalesce(
                    try_element_at(_literal_map(self.role_names), role), role
                )
            return struct(
                role.alias("role"), _get_string(message, self.text).alias("text")
            )

        return transform(
            _as_variant_array(
                try_variant_get(record, _json_path(self.path), "variant")
            ),
            to_turn,
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format: the field ``paths`` that identify it and the ``parts`` that extract its turns in order."""

    name: str
    paths: tuple[str, ...]
    parts: tuple[Turn | Messages, ...]

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(sorted(set(self.paths))).encode()).hexdigest()


_SYSTEM_TURN = Turn("system", ("system",), skip_if_empty=True)
_MESSAGES = (_SYSTEM_TURN, Messages("messages", "role", "content"))


def _prompt_answer_layout(
    prompt_path: str, answer_path: str, *context_paths: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        Turn("user", (prompt_path, *context_paths)),
        Turn("assistant", (answer_path,)),
    )
    return Layout(f"{prompt_path}_{answer_path}", (prompt_path, answer_path), parts)


LAYOUTS = (
    Layout("turn_text", ("role", "text"), (Messages("", "role", "text"),)),
    Layout("turn_content", ("role", "content"), (Messages("", "role", "content"),)),
    Layout("messages", ("messages.role", "messages.content"), _MESSAGES),
    Layout(
        "prompt_messages", ("prompt", "messages.role", "messages.content"), _MESSAGES
    ),
    Layout(
        "speakers",
        ("conversations.from", "conversations.value"),
        (
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    _prompt_answer_layout("prompt", "completion"),
    _prompt_answer_layout("prompt", "response"),
    _prompt_answer_layout("question", "answer", "context"),
    _prompt_answer_layout("instruction", "output", "input"),
    _prompt_answer_layout("instruction", "response", "context"),
)


def normalize_turns(
    records: DataFrame,
    record_column: Column | str,
    id_column: str = "conv_id",
    order_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per turn with ``conv_id``, a sortable ``position``, ``role``, ``text`` and the ``layout`` name.

    Null roles and texts become empty strings, and numbers or objects are read as JSON text. Duplicate records produce
    duplicate turns. Records that are null, malformed or of an unknown layout are dropped; ``count_layouts`` counts
    them. Other columns are ignored. No shuffle is needed.

    Args:
        record_column: A column of JSON strings, structs or variants. Each record is limited to 128 MiB.
        order_column: Sort key for conversations that span multiple records. Nulls sort last.
    """
    order = col(order_column) if order_column else lit(0)
    df = _with_layouts(
        records,
        record_column,
        layouts,
        col(id_column).alias("conv_id"),
        order.alias("order"),
    )
    turns = lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        layout_turns = concat(*(part.read(col("record")) for part in layout.parts))
        turns = when(col("layout") == layout.name, layout_turns).otherwise(turns)
    return df.select("*", posexplode(turns).alias("step", "turn")).selectExpr(
        "conv_id",
        "struct(order IS NULL AS is_last, order, step) AS position",
        "turn.role",
        "turn.text",
        "layout",
    )


def count_layouts(
    records: DataFrame, record_column: Column | str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``fingerprint``, ``layout`` (null if unknown) and ``n_records`` per distinct set of field ``paths``."""
    df = _with_layouts(records, record_column, layouts).withColumn(
        "paths", array_sort("paths")
    )
    return df.groupBy("paths", "fingerprint", "layout").agg(
        count("*").alias("n_records")
    )


def field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct dotted field paths, up to ``depth`` levels. Arrays do not count as a level."""

    def get_entry_paths(entry: Column) -> Column:
        subpaths = field_paths(entry["value"], depth - 1)
        return array_prepend(
            transform(subpaths, lambda path: concat_ws(".", entry["key"], path)),
            entry["key"],
        )

    def get_object_paths(item: Column) -> Column:
        fields = try_variant_get(item, "$", "map<string,variant>")
        return (
            flatten(transform(map_entries(fields), get_entry_paths))
            if depth > 1
            else map_keys(fields)
        )

    return array_distinct(
        flatten(array_compact(transform(_as_variant_array(value), get_object_paths)))
    )


def _with_layouts(
    df: DataFrame,
    record_column: Column | str,
    layouts: Sequence[Layout],
    *columns: Column,
) -> DataFrame:
    names_by_fingerprint = {layout.fingerprint: layout.name for layout in layouts}
    if not layouts or len(set(names_by_fingerprint.values())) < len(layouts):
        raise ValueError(
            "There must be layouts, and no two with the same name or the same paths"
        )
    layout_paths = sorted({path for layout in layouts for path in layout.paths})
    depth = 1 + max(path.count(".") for path in layout_paths)
    return (
        df.select(*columns, _as_variant(df, record_column).alias("record"))
        .withColumn("paths", field_paths(col("record"), depth))
        .withColumn("fingerprint", _fingerprint(col("paths"), layout_paths))
        .withColumn(
            "layout",
            try_element_at(_literal_map(names_by_fingerprint), col("fingerprint")),
        )
    )


def _fingerprint(paths: Column, layout_paths: Iterable[str]) -> Column:
    return sha2(
        array_join(array_sort(array_intersect(paths, lit(list(layout_paths)))), "\n"),
        256,
    )


def _as_variant(df: DataFrame, record_column: Column | str) -> Column:
    column = col(record_column) if isinstance(record_column, str) else record_column
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, StringType):
        return try_parse_json(column)
    return (
        to_variant_object(column)
        if isinstance(data_type, StructType)
        else column.cast("variant")
    )


def _as_variant_array(value: Column) -> Column:
    """Convert a variant to an array of variants, wrapping a non-array value in a single-element array."""
    return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))


def _get_string(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, _json_path(path), "string"), lit(""))


def _json_path(path: str) -> str:
    return f"$.{path}" if path else "$"


def _literal_map(entries: Mapping[str, str]) -> Column:
    return create_map(*(lit(text) for entry in entries.items() for text in entry))
