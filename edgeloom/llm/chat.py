r"""Format chat turns as training text with a loss mask, and parse them back, using Spark SQL.

Each turn is rendered as ``### <role>:\n<text></turn>\n``. Turn delimiters inside roles and text are
escaped, so a message cannot spoof another role and the encoding is lossless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"

# Control strings and their escapes. The backslash comes first and no escape contains a control
# string, so undoing the replacements in reverse order restores any text.
_TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\\n"))


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_positions: int = 1024
) -> DataFrame:
    """Format the output of ``normalize_turns`` as ``(conv_id, part, formatted, loss_spans)``.

    Each row covers ``part_positions`` consecutive positions, so a typical conversation fits in one
    row and a very long one is split across tasks. Concatenating its parts in order gives the full
    text. ``loss_spans`` holds the zero-based ``(start, length)``, in UTF-8 bytes, of each
    ``trained_role`` message.

    Turns are ordered by position (nulls last), with ties broken by step, role and text. Duplicate
    rows are kept. A null role or text is treated as an empty string, rows with a null ``conv_id``
    are dropped, other columns are ignored, and empty input produces an empty DataFrame.
    """
    position = F.coalesce(F.col("position").cast("long"), F.lit(2**63 - 1))
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    header = F.concat(F.lit(TURN_START), _escape(role, _ROLE_ESCAPES), F.lit(ROLE_END))
    segments = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.call_function("div", position, F.lit(part_positions)).alias("part"),
        position.alias("position"),
        "step",
        role.alias("role"),
        text.alias("text"),
        header.alias("header"),
    )
    body = _escape(F.col("text"), _TEXT_ESCAPES)
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "position", "step", "role", "text"
    )
    segment_size = F.octet_length("header") + F.octet_length(body) + len(TURN_END)
    with_offsets = segments.withColumn(
        "end",
        F.sum(segment_size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)),
    ).withColumn("body", body)

    segment = F.struct("end", F.concat("header", "body", F.lit(TURN_END)).alias("text"))
    length = F.octet_length("body")
    is_trained_role = F.col("role") == trained_role
    span = F.struct(
        (F.col("end") - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        F.array_join(F.array_sort(F.collect_list(segment))["text"], "").alias(
            "formatted"
        ),
        F.array_sort(F.collect_list(F.when(is_trained_role, span))).alias("loss_spans"),
    )


def parse_formatted_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(segment: Column) -> Column:
        header = F.substring_index(segment, ROLE_END, 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        text = F.substr(segment, F.length(header) + len(ROLE_END) + 1)
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_spans(content: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            span_bytes = F.substr(
                content, span["start"].cast("int") + 1, span["length"]
            )
            return _unescape(span_bytes.cast("string"))

        return F.transform(loss_spans, extract_span_text)

    # Wrap in a single-element array so Spark copies the bytes once instead of once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for control, escape in escapes:
        text = F.replace(text, F.lit(control), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for control, escape in reversed(_ROLE_ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(control))
    return text
