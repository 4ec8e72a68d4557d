"""Chat transcripts as training text, with the parts that a model is to learn marked.

A template declares the marks around a turn, which role may follow which, and
whose words count for the loss.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``before`` and ``between`` enclose the role, ``after`` ends the turn.

    All marks contain ``<|`` or ``|>``, which cannot occur in escaped text.
    """

    before: str = "<|"
    between: str = "|>"
    after: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    # state -> roles that may come next; the state is the last role
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """Break up every ``<|`` and ``|>`` with a backslash, and double the backslashes that were there."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, n_turns, in_order, segments) for each conversation.

    ``segments`` is an array of (text, loss) that joined together are the
    training text.  ``in_order`` says whether the roles follow each other as
    the template allows; conversations out of order are formatted too.  Turns
    are ordered by turn, then role and text, with NULLs first; repeated rows
    are turns of their own.  A NULL text or role counts as empty, and rows
    with a NULL conv_id form one conversation.  Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    allowed = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]
    # the machine's state is the last role, or NULL once a turn was out of order
    state = F.aggregate("turns", F.lit(""), lambda s, t: F.when(F.concat(s, F.lit(">"), t["role"]).isin(allowed), t["role"]))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.before), escape(turn["role"]), F.lit(template.between))
        return F.array(segment(head, F.lit(False)), segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
                       segment(F.lit(template.after), F.lit(False)))

    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), state.isNotNull().alias("in_order"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The words under the loss mask as they were before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The array of (role, text) that a training text was made from."""
    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(template.before) + 1), F.length(part))
        at = F.instr(body, template.between)
        return F.struct(unescape(F.substring(body, F.lit(1), at - 1)).alias("role"),
                        unescape(F.substring(body, at + len(template.between), F.length(body))).alias("text"))

    parts = F.split(text, r"\Q" + template.after + r"\E")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's size and digests, all read back from its training text."""
    chats = format_chats(turns).withColumn("formatted", training_text(F.col("segments")))
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.withColumns({"said": said, "learned": learned_text(F.col("segments"))})
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "in_order"))
