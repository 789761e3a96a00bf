"""Conversations as training text that provably reads back. Built-in functions only.

The grammar is ``conversation = turn*`` and ``turn = turn_start role role_end text turn_end``, where neither role
nor text holds a control string and ``&#n;`` stands for the character with code n. Each turn is rendered as it is
and parsed again. While the parser does not recover it, it is escaped more strongly. So ordinary text stays
untouched, and no text can end its turn early or pose as another speaker.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm.documents import bind, null_to_empty
from daymark.llm.ordering import with_position
from daymark.operators.skew import lookup_join
from daymark.storage.scratch import materialize

_ESCAPE_CHAR = "&"
_REFERENCE_CHARACTERS = "&#0123456789;"


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn, and further control strings that are ``reserved`` by the tokenizer."""

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(
            not mark or mark[0] in _REFERENCE_CHARACTERS for mark in self._role_controls
        ):
            raise ValueError(
                f"control strings cannot be empty or start with one of {_REFERENCE_CHARACTERS}"
            )

    def render(self, role: Column, text: Column) -> Column:
        """A struct of the turn's escaped ``role`` and ``text``, in the mildest form that parses back to them."""
        source = F.array(F.struct(role.alias("role"), text.alias("text")))

        def if_recovered(escaped: Column) -> Column:
            return F.when(self.parse(self.join(escaped)) == source, escaped)

        attempts = (
            F.struct(
                escape(role, self._role_controls).alias("role"),
                escape(text, self._text_controls).alias("text"),
            )
            for escape in (_no_escape, _escape_controls, _escape_first_characters)
        )
        failure = F.raise_error(
            "the template's marks run into each other, so its turns cannot be read back"
        )
        return F.coalesce(
            *(bind(attempt, if_recovered) for attempt in attempts), failure
        )

    def join(self, escaped: Column) -> Column:
        """The text of a rendered turn."""
        start, middle, end = map(F.lit, (self.turn_start, self.role_end, self.turn_end))
        return F.concat(start, escaped["role"], middle, escaped["text"], end)

    def parse(self, formatted: Column) -> Column:
        """An array of each turn's ``role`` and ``text``. A broken turn is null, and so is all of an unfinished text."""

        def turn(piece: Column) -> Column:
            def fields(halves: Column) -> Column:
                role, text = F.get(halves, 0), F.get(halves, 1)
                is_clean = ~_contains_any(role, self._text_controls) & ~_contains_any(
                    text, self._text_controls
                )
                return F.when(
                    is_clean,
                    F.struct(
                        self.unescape(role).alias("role"),
                        self.unescape(text).alias("text"),
                    ),
                )

            body = F.substr(piece, F.lit(len(self.turn_start) + 1))
            return F.when(
                piece.startswith(self.turn_start),
                bind(F.split(body, _escape_regex(self.role_end), 2), fields),
            )

        def turns(pieces: Column) -> Column:
            return F.when(
                F.element_at(pieces, -1) == "",
                F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn),
            )

        return bind(F.split(formatted, _escape_regex(self.turn_end)), turns)

    def unescape(self, text: Column) -> Column:
        for character in [*_first_characters(self._role_controls), _ESCAPE_CHAR]:
            text = F.replace(
                text, F.lit(_character_reference(character)), F.lit(character)
            )
        return text

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return (*self._text_controls, self.role_end)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 512,
) -> DataFrame:
    """Each conversation's ``conv_id``, ``part``, number of ``parts``, ``formatted`` text and ``loss_mask``.

    The mask lists the texts of ``trained_role`` as spans of UTF-8 bytes from ``start`` up to ``end``, counted from 0.
    A conversation is one row, part 0, unless it has more than ``turns_per_part`` turns. Then it is cut into parts of
    that many, which different tasks format and whose texts, in order, make up the whole. The job fails rather than
    give a text that does not parse back to its turns.

    Turns are ordered by ``turn``, nulls last, and then by role and text. Repeated rows are separate turns. A null
    role or text is empty, rows without ``conv_id`` form one conversation, and other columns are ignored. Texts of any
    length are formatted whole, and no rows give none.
    """
    if turns_per_part < 1:
        raise ValueError(f"expected at least one turn per part; got {turns_per_part}")
    plain = turns.select(
        "conv_id",
        "turn",
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    whole, cut = (
        _format_parts(rows, template, trained_role)
        for rows in _partition_turns(plain, turns_per_part)
    )
    return whole.unionByName(cut)


def masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the mask, unescaped, with nothing between the spans."""

    def pieces(encoded: Column) -> Column:
        def piece(span: Column) -> Column:
            return F.substring(
                encoded, span["start"] + 1, span["end"] - span["start"]
            ).cast("string")

        return F.transform(loss_mask, lambda span: template.unescape(piece(span)))

    return F.array_join(bind(formatted.cast("binary"), pieces), "")


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _partition_turns(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """The turns of short and of long conversations, with ``part`` and ``parts``, and each part in one partition."""
    # Structs with equal nulls are equal, so rows without an id find each other in a join.
    keyed = turns.withColumn("key", F.struct("conv_id"))
    counted = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / turns_per_part).alias("parts")
    )
    long = materialize(counted.filter(F.col("parts") > 1), "conversations")
    numbers = {"part": F.lit(0).cast("bigint"), "parts": F.lit(1).cast("bigint")}
    whole = lookup_join(keyed, long, ["key"], "left_anti").withColumns(numbers)

    placed = with_position(
        lookup_join(keyed, long, ["key"], "inner"), "conv_id", *_turn_order()
    )
    firsts = materialize(
        placed.groupBy("key").agg(F.min("position").alias("first")), "firsts"
    )
    part = F.floor((F.col("position") - F.col("first")) / turns_per_part)
    cut = lookup_join(placed, firsts, ["key"]).withColumn("part", part)
    return whole.repartition("conv_id"), cut.repartition("conv_id", "part")


def _format_parts(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Turns are rendered after the shuffle, so that each text travels once."""
    address = ["conv_id", "part", "parts"]
    rendered = turns.withColumn(
        "escaped", template.render(F.col("role"), F.col("text"))
    )

    in_order = Window.partitionBy(*address).orderBy(*_turn_order())
    length = F.octet_length(template.join(F.col("escaped")))
    end = F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - len(
        template.turn_end.encode()
    )
    gathered = (
        rendered.withColumn("end", end)
        .groupBy(*address)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("end", "escaped", "role", "text"))
            ).alias("turns")
        )
    )

    def span(turn: Column) -> Column:
        start = turn["end"] - F.octet_length(turn["escaped"]["text"])
        return F.struct(start.alias("start"), turn["end"].alias("end"))

    def verified(formatted: Column) -> Column:
        source = F.transform(
            "turns",
            lambda turn: F.struct(
                turn["role"].alias("role"), turn["text"].alias("text")
            ),
        )
        failure = F.raise_error(
            F.format_string("conversation %s does not read back", "conv_id")
        )
        return F.when(template.parse(formatted) == source, formatted).otherwise(failure)

    formatted = bind(
        F.array_join(
            F.transform("turns", lambda turn: template.join(turn["escaped"])), ""
        ),
        verified,
    )
    loss_mask = F.transform(
        F.filter("turns", lambda turn: turn["role"] == trained_role), span
    )
    return gathered.select(
        *address, formatted.alias("formatted"), loss_mask.alias("loss_mask")
    )


def _no_escape(text: Column, controls: tuple[str, ...]) -> Column:
    return text


def _escape_controls(text: Column, controls: tuple[str, ...]) -> Column:
    """Break up each control string, and whatever looks like a reference, by escaping its first character."""
    for control in (f"{_ESCAPE_CHAR}#", *controls):
        text = F.replace(
            text, F.lit(control), F.lit(_character_reference(control[0]) + control[1:])
        )
    return text


def _escape_first_characters(text: Column, controls: tuple[str, ...]) -> Column:
    """Escape every character with which a control string can start, after which none can begin in the text."""
    for character in [_ESCAPE_CHAR, *_first_characters(controls)]:
        text = F.replace(text, F.lit(character), F.lit(_character_reference(character)))
    return text


def _first_characters(controls: tuple[str, ...]) -> list[str]:
    return sorted({control[0] for control in controls})


def _character_reference(character: str) -> str:
    return f"{_ESCAPE_CHAR}#{ord(character)};"


def _contains_any(text: Column, controls: tuple[str, ...]) -> Column:
    return reduce(or_, (text.contains(control) for control in controls))


def _escape_regex(mark: str) -> str:
    """A regular expression that matches just ``mark``."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in mark)
