"""Chat template formatting with round-trip validation, using only built-in functions.

The grammar is::

    conversation = begin turn*
    turn         = opener content closer  |  other-opener content separator content other-closer
    content      = any text without a control string

The second turn form includes the role name, for roles without dedicated markers. Within content, ``&#60;``
escapes a ``<`` that would start a control string (likewise for other leading characters), and ``&#38;`` escapes ``&``.
Escaped text contains no control strings, so a tokenizer cannot mistake content for a special token.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, let
from sortdesk.llm.support.text import to_valid_utf8
from sortdesk.schema import InputError

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements.items(), text
    )


def _build_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. The loss mask covers the turns of ``trained_role``."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls, openers = self._controls, self._openers
        if any(
            len(control) < 2 or control[0] in "#;0123456789" or "&" in control
            for control in controls
        ):
            raise InputError(
                "a control string needs two characters, no '&', and no '#', ';' or digit in front"
            )
        first_chars = {control[0] for control in controls}
        has_prefix_conflict = any(
            control != other and control.startswith(other)
            for control in controls
            for other in controls
        )
        if (
            has_prefix_conflict
            or len(set(openers)) < len(openers)
            or any(first_chars & set(control[1:]) for control in controls)
        ):
            raise InputError(
                "the grammar is ambiguous: control strings can overlap, or two roles open alike"
            )
        if self.trained_role not in self.roles:
            raise InputError("the trained role needs markers of its own")

    def format(
        self, turns_df: DataFrame, turns_per_part: int | None = None
    ) -> DataFrame:
        """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one formatted row per conversation.

        The output has ``conv_id``, the ``formatted`` text, ``loss_spans`` (``start`` and ``length`` of each trained
        text, in UTF-8 bytes of ``formatted``), ``escaped_turns``, and ``round_trip``: whether :meth:`parse`
        reproduces the input exactly. Each turn is escaped only as much as the round trip requires.

        Each conversation becomes a single value and must fit in memory. To bound its size, set ``turns_per_part``:
        turn numbers are then bucketed into ranges of that size, each formatted separately with a ``part`` number.

        Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept. A null text
        or role is treated as empty, invalid UTF-8 is replaced with U+FFFD, and rows with a null ``conv_id`` form one
        conversation. Other columns are ignored, and empty input produces empty output.
        """
        part_cols = (
            [F.floor(F.col("turn") / turns_per_part).alias("part")]
            if turns_per_part
            else []
        )
        source_df = turns_df.select(
            "conv_id",
            *part_cols,
            "turn",
            _turn_struct(to_valid_utf8("role"), to_valid_utf8("text")).alias("source"),
        )
        group_keys = source_df.columns[:-2]
        source = F.col("source")
        rendered = F.col("rendered")
        sort_cols = F.isnull("turn").alias("unnumbered"), F.col("turn"), source
        preceding_window = (
            Window.partitionBy(group_keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        byte_offset = len(self.begin.encode()) + F.zeroifnull(
            F.sum(F.octet_length(rendered)).over(preceding_window)
        )
        # Render after repartitioning so that each text is shuffled only once.
        rendered_df = (
            source_df.repartition(*group_keys)
            .withColumn("rendered", self._render_safely(source))
            .withColumn("start", byte_offset)
        )
        turn_entry = F.struct(
            *sort_cols, "start", rendered, self._loss_span().alias("span")
        )
        escaped_count = F.count_if(
            rendered != self._render(source["role"], source["text"])
        ).alias("escaped_turns")
        grouped_df = rendered_df.groupBy(group_keys).agg(
            F.sort_array(F.collect_list(turn_entry)).alias("turns"), escaped_count
        )
        formatted_df = grouped_df.withColumn(
            "formatted", F.concat(F.lit(self.begin), F.array_join("turns.rendered", ""))
        )
        round_trip = (
            self.parse(F.col("formatted"))
            .eqNullSafe(F.col("turns.source"))
            .alias("round_trip")
        )
        loss_spans = F.array_compact("turns.span").alias("loss_spans")
        return formatted_df.select(
            *group_keys, "formatted", loss_spans, "escaped_turns", round_trip
        )

    def parse(self, formatted: Column) -> Column:
        """Return the ``role`` and unescaped ``text`` of each turn, or null if the text does not match the grammar."""
        segments = F.split(formatted, f"(?={_build_alternation(self._openers)})")

        def parse_segments(parts: Column) -> Column:
            turns = F.transform(F.slice(parts, 2, F.size(parts)), self._parse_turn)
            return let(
                turns,
                lambda parsed: F.when(
                    (parts[0] == self.begin) & F.forall(parsed, F.isnotnull), parsed
                ),
            )

        return let(segments, parse_segments)

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped texts covered by the loss mask."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: data.substr(span["start"] + 1, span["length"]).cast(
                    "string"
                ),
            )

        return F.transform(let(formatted.cast("binary"), extract_spans), self._unescape)

    @property
    def _openers(self) -> list[str]:
        return [markers[0] for markers in (*self.roles.values(), self.other_role)]

    @property
    def _controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other_role,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    def _render_safely(self, source: Column) -> Column:
        """Return the first rendering that round-trips: verbatim, with control strings escaped, or with ``&#`` too."""
        control_escapes = {
            control: _char_reference(control[0]) + control[1:]
            for control in self._controls
        }
        candidates = [
            self._render(
                _replace_all(source["role"], escapes),
                _replace_all(source["text"], escapes),
            )
            for escapes in (
                {},
                control_escapes,
                {"&#": _char_reference("&") + "#"} | control_escapes,
            )
        ]
        validated = (
            let(candidate, lambda text: F.when(self._parse_turn(text) == source, text))
            for candidate in candidates
        )
        return F.coalesce(
            *validated, F.raise_error("a turn cannot be escaped in this template")
        )

    def _render(self, role: Column, text: Column) -> Column:
        opener, separator, closer = map(F.lit, self.other_role)
        rendered = F.concat(opener, role, separator, text, closer)
        for name, (opening, closing) in self.roles.items():
            rendered = if_else(
                role == name, F.concat(F.lit(opening), text, F.lit(closing)), rendered
            )
        return rendered

    def _parse_turn(self, segment: Column) -> Column:
        """Parse a single turn, or return null if it is malformed.

        Splitting a valid turn on control strings yields its contents between two empty strings.
        """

        def parse_parts(parts: Column) -> Column:
            first, second = F.get(parts, 1), F.get(parts, 2)
            role_matches = (
                F.when(segment == F.concat(F.lit(opening), first, F.lit(closing)), name)
                for name, (opening, closing) in self.roles.items()
            )
            opener, separator, closer = map(F.lit, self.other_role)
            is_other_role = segment == F.concat(
                opener, first, separator, second, closer
            )
            unescaped = self._unescape(first)
            other_turn = F.when(
                is_other_role, _turn_struct(unescaped, self._unescape(second))
            )
            return let(
                F.coalesce(*role_matches),
                lambda role: if_else(
                    role.isNull(), other_turn, _turn_struct(role, unescaped)
                ),
            )

        return let(F.split(segment, _build_alternation(self._controls)), parse_parts)

    def _unescape(self, content: Column) -> Column:
        characters = [*sorted({control[0] for control in self._controls}), "&"]
        return _replace_all(
            content, {_char_reference(character): character for character in characters}
        )

    def _loss_span(self) -> Column:
        opener_len, closer_len = (
            len(marker.encode()) for marker in self.roles[self.trained_role]
        )
        start = (F.col("start") + opener_len).cast("int")
        length = F.octet_length("rendered") - opener_len - closer_len
        return F.when(
            F.col("source.role") == self.trained_role,
            F.struct(start.alias("start"), length.alias("length")),
        )
