"""Normalize chat and instruction records with different layouts into a single training format.

Each JSON record gets a schema fingerprint, the hash of its nested field paths. Each distinct
fingerprint is matched once against the declared layouts, and the matching layout converts its records
into normalized `(role, text)` turns. A chat template then renders the turns, with a loss mask over the
assistant's messages.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.llm.columns import extract_substrings, let, or_empty, prefix_scan, span
from pickrank.plans.joins import broadcast_if_small, lookup_join
from pickrank.plans.lineage import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_PATH_DEPTH = 4


def _get_string_field(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


@dataclass(frozen=True)
class FixedTurns:
    """A layout with dedicated fields for the system prompt, user prompt and assistant response.

    Non-empty `user` fields are joined with a blank line. Only the first `user` field and `assistant`
    are required in the schema. A system turn is emitted only when its field is non-null.
    """

    name: str
    user: tuple[str, ...]
    assistant: str
    system: str = "system"

    def paths(self) -> list[str]:
        """Return the field paths a schema must contain to match this layout."""
        return [self.user[0], self.assistant]

    def turns(self, record: Column) -> Column:
        """Extract normalized turns from a parsed record."""
        system_prompt = _get_string_field(record, self.system)
        user_prompt = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_get_string_field(record, path), F.lit(""))
                for path in self.user
            ),
        )
        turns = [
            _make_turn(F.lit("user"), user_prompt),
            _make_turn(F.lit("assistant"), _get_string_field(record, self.assistant)),
        ]
        return F.when(system_prompt.isNull(), F.array(*turns)).otherwise(
            F.array(_make_turn(F.lit("system"), system_prompt), *turns)
        )


@dataclass(frozen=True)
class MessageList:
    """A layout with a list of messages, each with a role and text.

    If `parts` is set, a message's text is concatenated from the elements of that array field. `roles`
    holds `(source_role, canonical_role)` pairs for normalizing role names.
    """

    name: str
    messages: str
    role: str
    text: str
    parts: str | None = None
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        """Return the field paths a schema must contain to match this layout."""
        text_path = f"{self.parts}[].{self.text}" if self.parts else self.text
        return [f"{self.messages}[].{self.role}", f"{self.messages}[].{text_path}"]

    def turns(self, record: Column) -> Column:
        """Extract normalized turns from a parsed record."""
        messages = F.try_variant_get(record, f"$.{self.messages}", "array<variant>")
        return F.transform(
            messages,
            lambda message: _make_turn(self._role_of(message), self._text_of(message)),
        )

    def _role_of(self, message: Column) -> Column:
        role = _get_string_field(message, self.role)
        return F.coalesce(
            *(
                F.when(role == source_role, canonical_role)
                for source_role, canonical_role in self.roles
            ),
            role,
        )

    def _text_of(self, message: Column) -> Column:
        if not self.parts:
            return _get_string_field(message, self.text)
        parts = F.try_variant_get(message, f"$.{self.parts}", "array<variant>")
        joined = F.array_join(
            F.transform(parts, lambda part: _get_string_field(part, self.text)), ""
        )
        return F.coalesce(joined, _get_string_field(message, self.parts))


Layout = FixedTurns | MessageList

# Order matters: a record uses the first layout whose required paths are all in its schema.
LAYOUTS: tuple[Layout, ...] = (
    MessageList("content_parts", "messages", "role", "text", parts="content"),
    MessageList("messages", "messages", "role", "content"),
    MessageList(
        "from_value",
        "conversations",
        "from",
        "value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    MessageList("dialogue", "dialogue.turns", "speaker.role", "utterance"),
    FixedTurns("instruction", ("instruction", "input"), "output"),
    FixedTurns("instruction_context", ("instruction", "context"), "response"),
    FixedTurns("prompt_completion", ("prompt",), "completion"),
    FixedTurns("prompt_response", ("prompt",), "response"),
    FixedTurns("question_answer", ("question",), "answer", system="system_prompt"),
)


def records_from_turns(df: DataFrame) -> DataFrame:
    """Aggregate `(conv_id, turn, role, text)` rows into one `(conv_id, turns, record)` row per conversation.

    `record` uses the `messages` layout. Turns are ordered by `turn` (nulls last), then by role and text.
    Null roles and texts become empty strings, and duplicate rows are preserved. Rows with a null ID form
    a single conversation, which like any other must fit in one row. Empty input produces empty output,
    and other columns are ignored.
    """
    sortable_turn = F.struct(
        F.isnull("turn"), "turn", _make_turn(F.col("role"), F.col("text")).alias("said")
    )
    chats = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["said"].alias("turns")
    )
    messages = F.transform(
        "turns",
        lambda turn: F.struct(
            turn["role"].alias("role"), turn["text"].alias("content")
        ),
    )
    return chats.withColumn("record", F.to_json(F.struct(messages.alias("messages"))))


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return `(fingerprint, paths, records, layout)` per JSON schema in `record`; `layout` is null if none matches."""
    schemas = (
        _add_schema_fingerprint(records)
        .groupBy("fingerprint", "paths")
        .agg(F.count("*").alias("records"))
    )
    layout_matches = [
        F.when(F.size(F.array_except(F.lit(layout.paths()), "paths")) == 0, layout.name)
        for layout in layouts
    ]
    return schemas.withColumn("layout", F.coalesce(*layout_matches))


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert each `(conv_id, record)` row into `(conv_id, fingerprint, layout, turns)`.

    Null roles and texts become empty strings. Records that are null, are invalid JSON or match no layout
    get a null `layout` and no turns. Duplicate rows and null IDs are preserved, empty input produces
    empty output, and other columns and unknown record fields are ignored.
    """
    layout_lookup = (
        build_schema_catalog(records, layouts)
        .filter(F.col("layout").isNotNull())
        .select("fingerprint", "layout")
    )
    matched = lookup_join(
        _add_schema_fingerprint(records),
        broadcast_if_small(materialize(layout_lookup)),
        ["fingerprint"],
    )
    turn_exprs = [
        F.when(F.col("layout") == layout.name, layout.turns(F.col("parsed")))
        for layout in layouts
    ]
    return matched.select(
        "conv_id",
        "fingerprint",
        "layout",
        F.coalesce(*turn_exprs, F.array()).alias("turns"),
    )


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Render each record as `(conv_id, fingerprint, layout, formatted, loss_spans)`, using `normalize_turns`.

    `loss_spans` holds the code point offsets of the assistant's messages in `formatted`. Roles and texts
    are escaped so they cannot be mistaken for template delimiters. A conversation must fit in one row.
    """

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit(ROLE_END),
            turn["text"],
            F.lit(TURN_END),
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            turn["role"] == TRAINED_ROLE, span(end - F.length(turn["text"]), end)
        )

    escaped = F.transform(
        "turns", lambda turn: _make_turn(escape(turn["role"]), escape(turn["text"]))
    )
    chats = normalize_turns(records, layouts).withColumn("turns", escaped)
    chats = chats.withColumn("rendered", F.transform("turns", render_turn))
    turn_ends = prefix_scan(F.transform("rendered", lambda turn: F.length(turn)))
    loss_spans = F.array_compact(F.zip_with("turns", turn_ends, get_loss_span)).alias(
        "loss_spans"
    )
    return chats.select(
        "conv_id",
        "fingerprint",
        "layout",
        F.array_join("rendered", "").alias("formatted"),
        loss_spans,
    )


def escape(text: Column) -> Column:
    """Insert a backslash into each `<|`. Already escaped sequences get another, so escaping is reversible."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by `escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original turns."""
    pattern = "(?s)" + "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END)))
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(pattern), group) for group in (1, 2)
    )
    return F.zip_with(
        roles, texts, lambda role, text: _make_turn(unescape(role), unescape(text))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by `loss_spans`, with no separator."""
    return F.array_join(
        F.transform(extract_substrings(formatted, loss_spans), unescape), ""
    )


def _add_schema_fingerprint(records: DataFrame) -> DataFrame:
    parsed = records.select("conv_id", F.try_parse_json("record").alias("parsed"))
    paths = F.transform(
        _extract_field_paths(F.col("parsed"), F.lit(""), _PATH_DEPTH),
        lambda path: F.substr(path, F.lit(2)),
    )
    return parsed.withColumn("paths", F.sort_array(paths)).withColumn(
        "fingerprint", F.xxhash64("paths")
    )


def _extract_field_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the distinct field paths, such as `.messages[].role`, of an object or an array of objects."""

    def get_object_paths(objects: Column, prefix: Column) -> Column:
        def get_field_paths(field: Column) -> Column:
            field_path = F.concat(prefix, field["key"])
            return (
                F.array_append(
                    _extract_field_paths(field["value"], field_path, depth - 1),
                    field_path,
                )
                if depth > 1
                else F.array(field_path)
            )

        fields = F.transform(
            objects,
            lambda obj: F.map_entries(
                F.try_variant_get(obj, "$", "map<string, variant>")
            ),
        )
        return F.array_distinct(
            F.flatten(F.transform(F.flatten(F.array_compact(fields)), get_field_paths))
        )

    def get_value_paths(elements: Column) -> Column:
        prefix = F.concat(path, F.when(elements.isNull(), ".").otherwise("[]."))
        return get_object_paths(F.coalesce(elements, F.array(value)), prefix)

    return let(F.try_variant_get(value, "$", "array<variant>"), get_value_paths)
