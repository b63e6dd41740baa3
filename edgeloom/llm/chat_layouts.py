"""Detect chat data layouts and normalize records to turns using only Spark SQL functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages.content.text``. Only
paths declared by some layout are included, so metadata fields are ignored. The fingerprint selects
a declared mapping; to support another dataset, add a ``Layout``.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType


@dataclass(frozen=True)
class FieldTurnSource:
    """Builds one fixed-role turn by joining the non-empty fields at ``paths`` with blank lines.

    An optional turn is omitted when its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        """Return the turn as an array of ``(role, text)`` structs."""
        parts = [
            F.nullif(_get_variant_field(record, path), F.lit("")) for path in self.paths
        ]
        turns = F.array(_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurnSource:
    """Builds a turn per message in the array at ``path``, or from the record if there is no path.

    If a message's text is an array of parts, their ``text`` fields are concatenated.
    """

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Return the messages as an array of ``(role, text)`` structs."""

        def message_to_turn(message: Column) -> Column:
            raw_role = role = _get_variant_field(message, self.role)
            for source_role, target_role in self.role_names.items():
                role = F.when(raw_role == source_role, target_role).otherwise(role)
            parts = _get_variant_field(message, self.text, "array<variant>")
            joined_text = F.array_join(
                F.transform(parts, lambda part: _get_variant_field(part, "text")), ""
            )
            return _turn(
                role, F.coalesce(joined_text, _get_variant_field(message, self.text))
            )

        messages = (
            _get_variant_field(record, self.path, "array<variant>")
            if self.path
            else F.array(record)
        )
        return F.coalesce(F.transform(messages, message_to_turn), F.array())


@dataclass(frozen=True)
class Layout:
    """A chat record format: its required and optional field paths and the sources of its turns."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    sources: tuple[FieldTurnSource | MessageTurnSource, ...]

    def fingerprints(self) -> Iterator[str]:
        """Yield the fingerprint of the required paths plus each subset of the optional paths."""
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                paths = "\n".join(sorted((*self.required, *optional_paths)))
                yield hashlib.sha256(paths.encode()).hexdigest()


_SYSTEM = FieldTurnSource("system", ("system",), optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}


def _make_prompt_response_layout(
    prompt_path: str, response_path: str, *context_paths: str
) -> Layout:
    sources = (
        _SYSTEM,
        FieldTurnSource("user", (prompt_path, *context_paths)),
        FieldTurnSource("assistant", (response_path,)),
    )
    return Layout(
        f"{prompt_path}_{response_path}",
        (prompt_path, response_path),
        ("system", *context_paths),
        sources,
    )


LAYOUTS = (
    Layout("turn", ("role", "text"), (), (MessageTurnSource(None, "role", "text"),)),
    Layout(
        "messages",
        ("messages.role", "messages.content"),
        ("system", "prompt", "text"),
        (_SYSTEM, MessageTurnSource("messages", "role", "content")),
    ),
    Layout(
        "speakers",
        ("conversations.from", "conversations.value"),
        ("system",),
        (_SYSTEM, MessageTurnSource("conversations", "from", "value", _SPEAKER_ROLES)),
    ),
    Layout(
        "prompt_messages",
        ("prompt", "prompt.role", "completion", "completion.role"),
        (),
        (
            MessageTurnSource("prompt", "role", "content"),
            MessageTurnSource("completion", "role", "content"),
        ),
    ),
    _make_prompt_response_layout("prompt", "completion"),
    _make_prompt_response_layout("prompt", "response"),
    _make_prompt_response_layout("instruction", "output", "input"),
    _make_prompt_response_layout("instruction", "response", "context"),
    _make_prompt_response_layout("question", "answer", "context"),
)


def turns_to_records(turns_df: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to records in the ``turn`` layout."""
    return turns_df.selectExpr(
        "conv_id", "turn AS position", "struct(role, text) AS record"
    )


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect each record's layout, returning ``(conv_id, position, record, fingerprint, layout)``.

    The input needs the first three columns. A record may be a JSON string, a variant or a struct.
    ``layout`` is null for null, malformed or unrecognized records, so they can be counted and
    quarantined.
    """
    lookup_entries = [
        (digest, layout.name) for layout in layouts for digest in layout.fingerprints()
    ]
    if len(dict(lookup_entries)) < len(lookup_entries):
        raise ValueError("two layouts accept the same field paths")
    known_paths = sorted(
        {path for layout in layouts for path in (*layout.required, *layout.optional)}
    )
    max_depth = 1 + max(path.count(".") for path in known_paths)

    record = F.col("record")
    if isinstance(records.schema["record"].dataType, StringType):
        record = F.try_parse_json(record)
    elif not isinstance(records.schema["record"].dataType, VariantType):
        record = F.to_variant_object(record)
    paths = F.array_intersect(
        F.lit(known_paths), _field_paths(F.col("record"), F.lit(""), max_depth)
    )
    layout_lookup = F.create_map(
        *[F.lit(value) for entry in lookup_entries for value in entry]
    )
    return (
        records.select("conv_id", "position", record.alias("record"))
        .withColumn("fingerprint", F.sha2(F.array_join(paths, "\n"), 256))
        .withColumn("layout", F.try_element_at(layout_lookup, "fingerprint"))
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode ``(conv_id, position, record)`` into ``(conv_id, position, step, role, text)``.

    ``step`` is the turn's index within its record. A null role or text becomes an empty string.
    Records with no matching layout produce no turns; use ``detect_layouts`` to find them. Duplicate
    rows are preserved, extra columns are ignored, and empty input returns an empty result.
    """
    turns = F.lit(None)
    for layout in layouts:
        layout_turns = F.concat(
            *[source.turns(F.col("record")) for source in layout.sources]
        )
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    return (
        detect_layouts(records, layouts)
        .select("conv_id", "position", F.posexplode(turns).alias("step", "turn"))
        .select("conv_id", "position", "step", "turn.role", "turn.text")
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """List a variant's field paths. Arrays are traversed without adding a path segment."""

    def get_entry_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        if depth == 1:
            return F.array(path)
        nested_paths = _field_paths(
            entry["value"], F.concat(path, F.lit(".")), depth - 1
        )
        return F.concat(F.array(path), nested_paths)

    def get_object_paths(item: Column) -> Column:
        fields = F.map_entries(F.try_variant_get(item, "$", "map<string, variant>"))
        return F.coalesce(F.flatten(F.transform(fields, get_entry_paths)), F.array())

    items = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    return F.flatten(F.transform(items, get_object_paths))


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
