"""Conversations as single training texts that a parser can turn back into the same conversations.

The grammar is: a text is any number of turns; a turn is ``<|im_start|>``, the role, a line break,
content, ``<|im_end|>`` and a line break. Content holds no control string, neither the template's
nor those by which other chat models' tokenizers mark turns. The role is percent-encoded, so it
holds none either.

Each turn is written as it is and parsed again. Where the parser finds other content than the
source's, or none, the content is escaped and parsed again. Escaping puts a backslash behind the first character of
each control string, and one more where such backslashes already stand, so every text has an
escaped form of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates. The first character of each occurs nowhere else in any.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
CONTROL = "|".join(rf"\Q{control}\E" for control in CONTROLS)


def _pattern(slashes: str) -> str:
    r"""Matches ``slashes`` between the first character and the rest of a control string."""
    rests = {first: "|".join(rf"\Q{c[1:]}\E" for c in CONTROLS if c[0] == first) for first in "<["}
    return "|".join(rf"(?<=\Q{first}\E){slashes}(?=\\*(?:{rest}))" for first, rest in rests.items())


def escaped(text: Column) -> Column:
    """``text`` without control strings, from which ``unescaped`` makes it again."""
    return F.regexp_replace(text, _pattern(""), r"\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _pattern(r"\\"), "")


def opening(role: Column) -> Column:
    """What stands before a turn's content."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def parsed_turns(formatted: Column) -> Column:
    """Turns of a formatted text as an array of (role, text); null if the grammar doesn't give it."""
    parts = F.split(formatted, rf"\Q{START}\E")
    turns = F.slice(parts, F.lit(2), F.size(parts) - 1)
    return F.when((parts[0] == "") & F.forall(turns, _is_turn), F.transform(turns, _parsed))


def _header(turn: Column) -> Column:
    return F.substring_index(turn, "\n", 1)


def _content(turn: Column) -> Column:
    before = F.char_length(_header(turn)) + 1
    return F.substring(turn, before + 1, F.char_length(turn) - before - len(END))


def _is_turn(turn: Column) -> Column:
    return F.endswith(turn, F.lit(END)) & ~F.contains(_header(turn), F.lit("<")) & ~F.rlike(_content(turn), F.lit(CONTROL))


def _parsed(turn: Column) -> Column:
    return F.struct(F.url_decode(_header(turn)).alias("role"), unescaped(_content(turn)).alias("text"))


def formatted_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Write every conversation in the template.

    ``conversations`` has conv_id, turn, role and text. Returns conv_id and pieces, an array of
    (text, loss): joined, the texts are the formatted conversation; those with ``loss`` are what a
    model learns to write, the contents of ``learned_role``. Turns go by number with null first,
    equal numbers by role and text, and repeated rows stay. A null role or text counts as
    an empty one, and a null conv_id as a conversation of its own. A conversation becomes one
    training text, so it has to fit in one value.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    content = F.raise_error(F.lit("no form of this text can be parsed")).cast("string")
    for attempt in (escaped(F.col("text")), F.col("text")):
        recovered = parsed_turns(F.concat(opening(F.col("role")), attempt, F.lit(END)))
        content = F.when(F.equal_null(recovered, F.array(F.struct("role", "text"))), attempt).otherwise(content)
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", content.alias("content"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.flatten(F.transform("turns", lambda turn: F.array(
        _piece(opening(turn["role"]), F.lit(False)), _piece(turn["content"], turn["role"] == learned_role), _piece(F.lit(END), F.lit(False))
    ))).alias("pieces"))


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: conv_id, formatted, turns (of role and text) and loss_text.

    ``loss_text`` is all text under the loss mask as the source has it, with nothing between.
    """
    learned = F.transform(F.filter("pieces", lambda piece: piece["loss"]), lambda piece: unescaped(piece["text"]))
    text = F.array_join("pieces.text", "")
    return formatted.select("conv_id", text.alias("formatted"), F.array_join(learned, "").alias("loss_text")).withColumn("turns", parsed_turns(F.col("formatted")))
