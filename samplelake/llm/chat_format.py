"""Render canonical turns as training text with a loss mask, and read such text back. Built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    when,
)


@dataclass(frozen=True)
class Template:
    """Writes a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Inside roles and texts a backslash is doubled, and one is put after the first character of every marker and
    every ``reserved`` string. So no text can pose as a marker, and the escaping can be undone exactly.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings of other common templates, which a tokenizer may also treat as special.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash"
            )
        if len(set(markers)) < 3 or any(
            _can_partially_overlap(marker, control)
            for marker in markers
            for control in self.controls
        ):
            raise ValueError(
                "A marker must not overlap a control string, or a text next to it could complete one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        openings = (
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _can_partially_overlap(a: str, b: str) -> bool:
    """Whether two occurrences of these strings can share some characters but not all."""
    pairs = ((a, b), (b, a))
    return any(
        x != y and x in y or any(y.startswith(x[cut:]) for cut in range(1, len(x)))
        for x, y in pairs
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def format_turns(
    turns: DataFrame,
    template: Template = Template(),
    learned_role: str = "assistant",
    learn_turn_end: bool = False,
) -> DataFrame:
    """Per turn: ``conv_id``, ``position``, ``role``, ``text``, its ``formatted`` text and its ``loss_span``, or null.

    This shuffles nothing, so it also suits conversations that are too long to be one value.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    head = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    parts = turns.select(
        "conv_id",
        "position",
        role.alias("role"),
        text.alias("text"),
        octet_length(head).cast("long").alias("start"),
        concat(head, template.escape(text), lit(template.turn_end)).alias("formatted"),
    )
    end = octet_length("formatted").cast("long") - (
        0 if learn_turn_end else len(template.turn_end.encode())
    )
    span = when(col("role") == learned_role, struct("start", end.alias("end")))
    return parts.withColumn("loss_span", span).drop("start")


def format_chats(
    turns: DataFrame,
    template: Template = Template(),
    learned_role: str = "assistant",
    learn_turn_end: bool = False,
) -> DataFrame:
    """Per ``conv_id``: its ``formatted`` text, and the ``loss_spans`` that a model is to learn from.

    Spans run from ``start`` up to ``end``, in UTF-8 bytes, over each text of ``learned_role``. Turns are ordered by
    ``position``, then by role and text. A null role or text is empty, repeated turns are all written, and turns
    without a ``conv_id`` are one conversation. Other columns are ignored. A conversation becomes one value, so it
    must fit in a task; ``format_turns`` has no such limit.
    """
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("position"), "role", "text"
    )
    # Turns are rendered after the shuffle, so that each text crosses it once.
    gathered = turns.select("conv_id", "position", "role", "text").repartition(
        "conv_id"
    )
    rendered = format_turns(gathered, template, learned_role, learn_turn_end)
    before = F.sum(octet_length("formatted")).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    shifted = "struct(part.offset + part.loss_span.start AS start, part.offset + part.loss_span.end AS end)"
    return (
        rendered.withColumn("offset", coalesce(before, lit(0)))
        .groupBy("conv_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, formatted, loss_span))) AS parts"
            )
        )
        .selectExpr(
            "conv_id",
            "array_join(parts.formatted, '') AS formatted",
            f"transform(filter(parts, part -> part.loss_span IS NOT NULL), part -> {shifted}) AS loss_spans",
        )
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted conversation, as they were before formatting."""

    def turn(written: Column) -> Column:
        fields = split(
            written,
            f"{_quote_regex(template.role_end)}|{_quote_regex(template.turn_end)}",
        )
        return struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    return transform(
        array_remove(split(formatted, _quote_regex(template.turn_start)), ""), turn
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """The unescaped text under each span of the loss mask."""

    def under(whole: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return template.unescape(substring(whole, start, length).cast("string"))

    # Binding the bytes to a variable converts them once per conversation and not once per span.
    once = array(formatted.cast("binary"))
    return transform(
        once, lambda whole: transform(loss_spans, lambda span: under(whole, span))
    )[0]
