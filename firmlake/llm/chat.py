"""Chat formatting: normalise records of many layouts to canonical turns and render training text with a loss mask.

A record's nested field paths are hashed into a schema fingerprint, which selects a declarative ``RecordLayout``.
Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    floor,
    inline,
    lit,
    map_entries,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from firmlake.llm.tables import null_to_empty

# Deep enough for ``messages[].author.role``; a list counts as a level.
MAX_PATH_DEPTH = 4

TURN_OPEN, ROLE_CLOSE, TURN_CLOSE = "### ", ": ", "</turn>\n"
# Control strings and their escape sequences. Backslash is escaped first, so every output backslash starts a sequence.
TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = {**TEXT_ESCAPES, ":": r"\c"}


@dataclass(frozen=True)
class FixedRoleSource:
    """Builds a fixed-role turn by joining the fields at ``paths`` with blank lines. Omits it if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = array_compact(
            array(*(_get_string_at_path(record, path) for path in self.paths))
        )
        turn = _build_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(size(texts) > 0, array(turn))


@dataclass(frozen=True)
class MessageSource:
    """Builds turns from messages with a role field: each list item at ``path``, or the record itself without a path."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_string_at_path(message, self.role)
            mapped_roles = (
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _build_turn(
                coalesce(*mapped_roles, role), _get_string_at_path(message, self.text)
            )

        messages = (
            try_variant_get(record, f"$.{self.path}", "array<variant>")
            if self.path
            else array(record)
        )
        return transform(messages, to_turn)


@dataclass(frozen=True)
class RecordLayout:
    """A record format, defined by the field ``paths`` that identify it and the ordered ``sources`` of its turns."""

    name: str
    paths: tuple[str, ...]
    sources: tuple[FixedRoleSource | MessageSource, ...]

    def matches(self, paths: Column) -> Column:
        """Check whether a record's paths match this layout's fingerprint, ignoring any extra paths."""
        required_paths = lit(list(self.paths))
        return schema_fingerprint(
            array_intersect(required_paths, paths)
        ) == schema_fingerprint(required_paths)

    def turns(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(source.turns(record) for source in self.sources)))
        )


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> RecordLayout:
    return RecordLayout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", prompt_paths),
            FixedRoleSource("assistant", (response_path,)),
        ),
    )


def _message_list_layout(name: str, path: str, role: str, text: str) -> RecordLayout:
    role_names = {
        "human": "user",
        "gpt": "assistant",
        "bot": "assistant",
        "model": "assistant",
    }
    return RecordLayout(
        name,
        (f"{path}[].{role}", f"{path}[].{text}"),
        (_SYSTEM_SOURCE, MessageSource(path, role, text, role_names)),
    )


_SYSTEM_SOURCE = FixedRoleSource("system", ("system",))
# The first layout that matches is used.
LAYOUTS = (
    _message_list_layout("messages", "messages", "role", "content"),
    _message_list_layout(
        "authored_messages", "messages", "author.role", "content.text"
    ),
    _message_list_layout("speakers", "conversations", "from", "value"),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
    RecordLayout(
        "single_turn", ("role", "text"), (MessageSource(None, "role", "text"),)
    ),
)


def extract_field_paths(record: Column, depth: int = MAX_PATH_DEPTH) -> Column:
    """Return a variant's distinct leaf paths, such as ``messages[].role``. Null fields count as leaves."""

    def collect_paths(value: Column, path: Column, levels: int) -> Column:
        if not levels:
            return array(path)
        entries = map_entries(value.try_cast("map<string,variant>"))
        items = value.try_cast("array<variant>")
        entry_paths = transform(
            entries,
            lambda entry: collect_paths(
                entry.value, concat_ws(".", path, entry.key), levels - 1
            ),
        )
        item_paths = transform(
            items, lambda item: collect_paths(item, concat(path, lit("[]")), levels - 1)
        )
        return coalesce(flatten(entry_paths), flatten(item_paths), array(path))

    return array_compact(
        array_distinct(collect_paths(record, lit(None).cast("string"), depth))
    )


def schema_fingerprint(paths: Column) -> Column:
    """Return an order-independent hash of a set of field paths."""
    return xxhash64(sort_array(paths))


def with_turns(
    records: DataFrame, record: Column, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Add the ``schema_fingerprint``, ``layout`` and ``turns`` (an array of role and text structs) columns.

    ``record`` is a variant: ``try_parse_json`` of a line, or ``to_variant_object`` of typed columns. A null role or
    text becomes an empty string. Records that are null or match no layout are kept, with null ``layout`` and
    ``turns``; count them by fingerprint to find missing mappings.
    """
    value = col("value")
    paths = col("paths")
    layout = col("layout")
    derived_columns = {
        "paths": extract_field_paths(value),
        "layout": coalesce(
            *(when(candidate.matches(paths), candidate.name) for candidate in layouts)
        ),
        "turns": coalesce(
            *(
                when(layout == candidate.name, candidate.turns(value))
                for candidate in layouts
            )
        ),
    }
    passthrough_columns = records.drop("schema_fingerprint", "layout", "turns").columns
    aliases = [f"kept_{position}" for position in range(len(passthrough_columns))]
    # Use explode so each column is evaluated once; filter pushdown would inline a projection into every later step.
    df = records.select(*passthrough_columns, explode_outer(array(record))).toDF(
        *aliases, "value"
    )
    for name, expression in derived_columns.items():
        df = df.withColumn(name, explode_outer(array(expression)))
    added_columns = schema_fingerprint(paths), layout, "turns"
    return df.select(*aliases, *added_columns).toDF(
        *passthrough_columns, "schema_fingerprint", "layout", "turns"
    )


def format_conversations(
    records: DataFrame,
    position_column: str,
    trained_roles: Sequence[str] = ("assistant",),
    positions_per_part: int = 1024,
) -> DataFrame:
    """Render the ``turns`` of each ``conv_id`` as ``### role: text</turn>`` lines, with control strings escaped.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` and exclusive ``end`` UTF-8 byte offsets
    of the trained roles' text. Conversations are split into parts by the integer ``position_column``, so that no
    task has to collect an oversized conversation. Concatenating the parts in order gives the full text.

    Records with a null position come last, in a null part. Ties are broken by role and escaped text, duplicate
    records are kept, null is treated as a regular conversation id, and records without turns are ignored.
    """
    indexed_turns = transform(
        "turns",
        lambda turn, index: struct(
            index, null_to_empty(turn.role), null_to_empty(turn.text)
        ),
    )
    turns = records.select(
        "conv_id",
        floor(col(position_column) / positions_per_part),
        position_column,
        inline(indexed_turns),
    )
    role = col("role")
    turns = turns.toDF(
        "conv_id", "part", "position", "nth", "role", "text"
    ).withColumns(
        {
            "header": concat(
                lit(TURN_OPEN), _escape(role, ROLE_ESCAPES), lit(ROLE_CLOSE)
            ),
            "body": _escape(col("text"), TEXT_ESCAPES),
        }
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "position", "nth", "role", "body"
    )
    line = concat("header", "body", lit(TURN_CLOSE))
    end = F.sum(octet_length(line)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(TURN_CLOSE)
    span = struct((col("end") - octet_length("body")).alias("start"), "end")
    rendered_turn = struct(
        span.alias("span"),
        role.isin(*trained_roles).alias("trained"),
        line.alias("line"),
    )
    sorted_turns = sort_array(collect_list(rendered_turn)).alias("all")
    parts = turns.withColumn("end", end).groupBy("conv_id", "part").agg(sorted_turns)
    loss_spans = F.filter("all", lambda turn: turn.trained)["span"]
    return parts.select(
        "conv_id",
        "part",
        array_join("all.line", "").alias("text"),
        loss_spans.alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_line(line: Column) -> Column:
        role_and_text = split(substr(line, lit(len(TURN_OPEN) + 1)), ROLE_CLOSE, 2)
        return _build_turn(
            _unescape(role_and_text[0], ROLE_ESCAPES),
            _unescape(role_and_text[1], TEXT_ESCAPES),
        )

    return transform(array_remove(split(text, TURN_CLOSE), ""), parse_line)


def extract_loss_span_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""

    def slice_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: _slice_bytes(data, span.start, span.end).cast("string"),
        )

    return _unescape(
        array_join(_evaluate_once(text.cast("binary"), slice_spans), ""), TEXT_ESCAPES
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substr(data, (start + 1).cast("int"), (end - start).cast("int"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element inside a lambda."""
    return transform(array(value), func)[0]


def _build_turn(role: Column, text: Column) -> Column:
    return struct(null_to_empty(role).alias("role"), null_to_empty(text).alias("text"))


def _get_string_at_path(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    for control, replacement in escapes.items():
        text = replace(text, lit(control), lit(replacement))
    return text


def _unescape(text: Column, escapes: Mapping[str, str]) -> Column:
    return _escape(
        text,
        {replacement: control for control, replacement in reversed(escapes.items())},
    )
