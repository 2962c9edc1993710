"""From chat event logs to transcripts with a loss mask. Built-in functions only.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside a text, every ``<|`` becomes
``<\\|``, and one that has backslashes there already gains another. So no text can open or close a
turn, other texts stay as they are, and ``unescape`` restores them all. Roles are URL-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitevec.llm.frames import join_lookup, unwrap_rows
from sitevec.llm.sharding import prefix_sums
from sitevec.operators.skew import lookup
from sitevec.session import materialize

START, END = "<|im_start|>", "<|im_end|>"

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

PART_CHARS = 1 << 20


def apply_chat_events(events: DataFrame) -> DataFrame:
    """The final messages of a log, as ``conv_id, message_id, seq, role, text``.

    An event is ``conv_id, message_id, seq, kind, role, text``; other columns are ignored. In the
    order of ``seq``, which may be of any sortable type, a ``message``, ``edit`` or ``regenerate``
    sets its message's text, a ``delta`` appends to it, and a ``delete`` removes the message until
    its text is set again. A message has the ``seq`` of its first event and the first role named.

    An event that is delivered twice counts once. Of events with one ``seq``, deltas come last, and
    the rest is decided by kind and then text. A null ``seq`` comes first, null texts and roles are
    empty, null ids are ids like any other, and events of a null or unknown kind are ignored.

    The log is partitioned by conversation and, inside it, by message, so a huge conversation is
    spread out. Only the deltas that are part of a final text are ever gathered.
    """
    log = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        F.struct("conv_id", "message_id").alias("message"),
        F.struct("seq").alias("at"),
        "kind",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    is_delta = F.col("kind") == "delta"
    heads = log.groupBy("message").agg(
        F.min("at").alias("opened"),
        F.min(F.when(F.isnotnull("role"), F.struct("at", "role"))).alias("named"),
        F.max(F.when(~is_delta, F.struct("at", "kind", "text"))).alias("base"),
    )
    heads = materialize(heads, "messages")
    resets = heads.select("message", F.col("base.at").alias("since"))
    streamed = F.array_sort(F.collect_set(F.struct("at", "text")))["text"]
    tails = (
        lookup(log.filter(is_delta), resets, ["message"], "at")
        .filter(F.isnull("since") | (F.col("at") >= F.col("since")))
        .groupBy("message")
        .agg(F.array_join(streamed, "").alias("tail"))
    )
    standing = heads.filter(~F.col("base.kind").eqNullSafe("delete"))
    return standing.join(tails, "message", "left").select(
        "message.*",
        "opened.seq",
        F.coalesce("named.role", F.lit("")).alias("role"),
        F.concat_ws("", "base.text", "tail").alias("text"),
    )


def render_chats(
    messages: DataFrame,
    learned_roles: Sequence[str] = ("assistant",),
    learn_end: bool = False,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Messages as transcripts: ``conv_id, part, n_turns, formatted, loss_spans``.

    Every row of ``conv_id, seq, role, text`` is a turn, repeated rows too. Turns are ordered by
    ``seq``, null first, then by role and text; null roles and texts are empty. ``loss_spans`` has
    the ``start``, from 0, and ``length`` in code points of each text of the ``learned_roles``, with
    its end marker if ``learn_end``. No messages give no rows.

    A conversation is one row, with ``part`` 0, unless it is longer than ``part_chars``. Then it is
    cut between turns into several rows, which in the order of ``part`` make up the whole.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = messages.select(
        F.struct("conv_id").alias("conversation"),
        "seq",
        F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("head"),
        escape(text).alias("body"),
        role.isin(*learned_roles).alias("learned"),
    ).withColumn("chars", F.length("head") + F.length("body") + len(END) + 1)
    so_far = (
        Window.partitionBy("conversation", "part")
        .orderBy("seq", "head", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = _with_part_index(materialize(turns, "turns"), part_chars).withColumn(
        "offset", F.sum("chars").over(so_far) - F.col("chars")
    )
    turn = F.struct("offset", F.concat("head", "body", F.lit(f"{END}\n")).alias("text"))
    span = F.struct(
        (F.col("offset") + F.length("head")).cast("int").alias("start"),
        (F.length("body") + (len(END) if learn_end else 0)).alias("length"),
    )
    parts = placed.groupBy("conversation", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), span))).alias(
            "loss_spans"
        ),
    )
    return parts.select(
        "conversation.conv_id", "part", "n_turns", "formatted", "loss_spans"
    )


def _with_part_index(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part``: how many times ``part_chars`` fits into what its conversation said before."""
    lengths = turns.groupBy("conversation").agg(F.sum("chars").alias("length"))
    long = materialize(lengths.filter(F.col("length") > part_chars), "conversations")
    if long.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("bigint"))
    marked = join_lookup(turns, long, "conversation", "seq")
    order = [F.col(name) for name in ("conversation", "seq", "head", "body")]
    summed = prefix_sums(marked.filter(F.isnotnull("length")), F.col("chars"), order)
    summed = unwrap_rows(summed, before=F.col("before"))
    starts = summed.groupBy("conversation").agg(F.min("before").alias("start"))
    part = F.floor((F.col("before") - F.col("start")) / part_chars).alias("part")
    cut = join_lookup(summed, starts, "conversation", "before").select(
        *turns.columns, part
    )
    return cut.union(marked.filter(F.isnull("length")).select(*turns.columns, F.lit(0)))


def escape(text: Column) -> Column:
    """The text without anything that looks like the start of a control string."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """A transcript's turns as an array of ``role, text``, as they were before rendering."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(F.substring_index(turn, END, 1), F.length(role) + 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    turns = F.filter(F.split(formatted, rf"\Q{START}\E"), lambda _, place: place > 0)
    return F.transform(turns, parse)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under a transcript's loss mask, unescaped, as an array."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
