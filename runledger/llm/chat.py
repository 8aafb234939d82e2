"""Training texts from the event logs of chats.

A chat log says how each message came about: it is posted, streamed piece by piece, edited, generated anew
or deleted. Logs are brought together by conversation, sorted by sequence number and folded into the messages
that were left in the end. These are rendered as one text in which control strings mark the turns. Control
strings inside messages are escaped, so that no message can pose as another turn, and turns can be read back.

Everything is built from Spark SQL functions. A conversation is one text, so the whole of it must fit into a row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POST, DELTA, EDIT, REGENERATE, DELETE = "post", "delta", "edit", "regenerate", "delete"


@dataclass(frozen=True)
class Template:
    """How turns are marked: ``open``, the role, a line feed, the message, ``close``.

    ``controls`` are all strings that a model may take for marks; ``open`` and ``close`` begin with one of them.
    No control string may begin where another one ends or inside it.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _pattern(self, escaped: str) -> str:
        """Matches the first character of a control string, whatever number of backslashes follows it."""
        rests: dict[str, list[str]] = {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(f"({re.escape(first)}){escaped}(?=\\\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())

    @property
    def _firsts(self) -> str:
        return "".join(f"${n + 1}" for n in range(len({control[0] for control in self.controls})))

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every control string, escaped ones included."""
        return F.regexp_replace(text, self._pattern(""), self._firsts + r"\\")

    def unescape(self, text: Column) -> Column:
        """Take one backslash out of every escaped control string."""
        return F.regexp_replace(text, self._pattern(r"\\"), self._firsts)


CHAT = Template()


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into the messages it ends with: ``conv_id, place, message, role, text``.

    ``events`` needs ``conv_id``, ``seq``, ``message`` (which message of the conversation), ``kind``, ``role`` and
    ``text``. ``post``, ``edit`` and ``regenerate`` replace what a message said before, ``delta`` adds to it and
    ``delete`` removes it; other kinds change nothing. A null text is empty. The last role given counts, an empty
    one if none is. ``place`` (from 1) follows each message's first event. Events of equal ``seq`` are taken in the
    order of their kind and text; a null ``seq`` comes first. Null ids make up a conversation or a message.
    """
    known = events.where(F.col("kind").isin(POST, DELTA, EDIT, REGENERATE, DELETE)).repartition("conv_id")
    event = F.struct("seq", "kind", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "role")
    logs = known.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    anew = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != DELTA, i)))
    last = logs.withColumn("left", F.slice("log", F.coalesce(anew, F.lit(0)) + 1, F.size("log")))
    roles = F.filter(F.transform("log", lambda e: e["role"]), F.isnotnull)
    order = Window.partitionBy("conv_id").orderBy("first", "message")
    return last.where(F.col("left")[0]["kind"] != DELETE).select(
        "conv_id", "message", F.col("log")[0]["seq"].alias("first"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)).cast("string"), F.lit("")).alias("role"),
        F.array_join(F.transform("left", lambda e: e["text"]), "").alias("text"),
    ).select("conv_id", F.row_number().over(order).alias("place"), "message", "role", "text")


def formatted(events: DataFrame, template: Template = CHAT, trained: str = "assistant") -> DataFrame:
    """Render every conversation of a log: ``conv_id, text, loss``.

    ``loss`` lists the spans of ``text`` to learn from, the messages of the role ``trained``, as ``start`` and
    ``length`` in UTF-8 bytes. Roles are URL-encoded, which leaves usual ones as they are. A conversation without
    messages has no row. See :func:`final_messages` for the log.
    """
    head = F.concat(F.lit(template.open), F.url_encode("role"), F.lit("\n"))
    turns = final_messages(events).select("conv_id", "place", "role", head.alias("head"), template.escape(F.col("text")).alias("said"))
    size = F.octet_length("head") + F.octet_length("said") + len(template.close.encode())
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)) + F.octet_length("head")
    span = F.struct(start.alias("start"), F.octet_length("said").cast("long").alias("length"))
    turn = F.struct("place", F.concat("head", "said", F.lit(template.close)).alias("text"), F.when(F.col("role") == trained, F.col("span")).alias("span"))
    return turns.withColumn("span", span).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.array_join("turns.text", "").alias("text"), F.filter("turns.span", F.isnotnull).alias("loss")
    )


def turns_of(text: Column, template: Template = CHAT) -> Column:
    """The turns of a rendered conversation, read back: an array of ``role`` and ``text``."""
    parts = F.split(text, re.escape(template.open))
    role = lambda part: F.substring_index(part, "\n", 1)
    said = lambda part: F.substring(part, F.length(role(part)) + 2, F.length(part) - F.length(role(part)) - 1 - len(template.close))
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
        F.url_decode(role(part)).alias("role"), template.unescape(said(part)).alias("text")
    ))


def learnt_text(text: Column, loss: Column, template: Template = CHAT) -> Column:
    """What a model learns to say: the text under the spans of ``loss``, unescaped, one after the other."""
    raw = text.cast("binary")
    under = F.transform(loss, lambda s: F.substring(raw, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))
    return F.array_join(F.transform(under, template.unescape), "")
