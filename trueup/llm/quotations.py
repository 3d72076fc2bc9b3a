"""Turning threads in which people quote each other into chats, with built-in functions only.

A quote says which message a reply answers, and as training text it is a duplicate. So quoted
passages are traced to the messages that first had them, the conversation is put in the order of
its replies, and the quotes are left out.

No step gathers a long conversation, or the replies to one message, in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.llm.frames import with_global_row_number, workspace
from trueup.operators.joins import (
    semi_join,
    lookup_join,
    bloom_prefilter,
    sparse_lookup_join,
)
from trueup.operators.totals import union_all
from trueup.sources.scratch import ScratchSpace, keep

UNKNOWN_ROLE = "unknown"
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_MESSAGE_KEY = ["conv_id", "turn", "role", "digest"]
_CONVERSATION_KEY = ["conv_id"]
_PART_KEY = ["conv_id", "part"]
_PASSAGE_KEY = ["conv_id", "key"]
_DIGEST_BYTES = 16

_QUOTE_MARKS = r"^(?:[ \t]*>)*+"
# A line like "On Monday, Kim wrote:" that stands right before a quote.
_ATTRIBUTION = r"(?m)^[^\n]{0,200}\b(?:wrote|writes|said):[ \t]*\n(?=\s*+>)"


def link_replies(messages: DataFrame) -> DataFrame:
    """The ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) in reply order, without quotes.

    Gives ``conv_id``, ``position`` from 0, ``turn``, ``role`` and ``content``; ``reply_to``, the
    turn that is answered; and ``quote_level``, that of the quote which shows it.

    A line is quoted as many times as it has leading ``>``. Its lines and paragraphs match those of
    an earlier message of the conversation if they have the same letters and digits, in any case,
    so wrapping does not matter. The least nested quote decides, then the longest, then the latest
    original. A message without a match answers the one before it. Every message is followed by
    its replies, oldest first, each with its own.

    Repeated rows count once. Equal turns go by role and then by a hash of the text, and null turns
    come last. A null text is empty, a null ``conv_id`` is one conversation, and other columns are
    ignored.
    """
    return format_chats(messages).select("conv_id", F.inline("messages"))


def format_chats(
    messages: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """A row per conversation, with its ``linked_replies`` as ``messages`` and as one ``text``.

    A conversation of more than ``part_messages`` goes on in further rows, numbered by ``part``.
    Only its texts are joined to their parts first; all others are shuffled just once.
    ``template`` takes a role and a content. A message without content adds nothing to the text.
    """

    def rendered(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit(UNKNOWN_ROLE))
        return F.when(
            message["content"] != "",
            F.format_string(template, role, message["content"]),
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _DIGEST_BYTES)).alias(
        "digest"
    )
    messages = messages.select("conv_id", "turn", "role", digest, text.alias("text"))
    places = _assign_message_positions(messages, part_messages)
    continued = places.filter(F.col("part") > 0).select(*_MESSAGE_KEY, "part")
    contents = (
        sparse_lookup_join(
            messages, continued, _MESSAGE_KEY, filter_keys=_CONVERSATION_KEY
        )
        .select(
            *_MESSAGE_KEY,
            F.zeroifnull("part").alias("part"),
            _parse_quote_levels(F.col("text")),
        )
        .select(
            *_MESSAGE_KEY,
            "part",
            _extract_unquoted_text(F.col("lines")).alias("content"),
        )
    )
    chats = _group_messages_by_part(places, contents)
    return chats.withColumn("text", F.array_join(F.transform("messages", rendered), ""))


def _assign_message_positions(messages: DataFrame, part_messages: int) -> DataFrame:
    """Where each distinct message goes. Only those beyond a first ``part`` keep their digest."""
    with workspace(messages.sparkSession) as scratch:
        outlines = messages.select(*_MESSAGE_KEY, _parse_quote_levels(F.col("text")))
        outlines = outlines.select(
            *_MESSAGE_KEY, _extract_passages(F.col("lines")).alias("passages")
        )
        outlines = with_global_row_number(
            outlines.distinct(), [*map(F.asc_nulls_last, _MESSAGE_KEY)], "id", scratch
        )
        return keep(
            _with_positions(scratch.keep(_with_parents(outlines)), scratch)
            .withColumn("part", F.floor(F.col("position") / part_messages))
            .withColumn("digest", F.when(F.col("part") > 0, F.col("digest")))
        )


def _group_messages_by_part(places: DataFrame, contents: DataFrame) -> DataFrame:
    """The ``messages`` of each part. Sorted as they were numbered, contents pair off with places.

    Copies of a content collapse on the map side.
    """

    def paired(place: Column, content: Column) -> Column:
        sides = (place, content, content, place, place, content)
        names = ("position", "turn", "role", "reply_to", "quote_level", "content")
        return F.struct(
            *(side[name].alias(name) for side, name in zip(sides, names, strict=True))
        )

    place = F.struct("id", "position", "reply_to", "quote_level").alias("place")
    content = F.struct(
        F.isnull("turn"), "turn", F.isnull("role"), "role", "digest", "content"
    )
    return (
        union_all(
            places.select(*_PART_KEY, place),
            contents.select(*_PART_KEY, content.alias("content")),
        )
        .groupBy(*_PART_KEY)
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(name)
                for name in ("place", "content")
            )
        )
        .select(
            *_PART_KEY,
            F.size("place").cast("long").alias("n_messages"),
            F.sort_array(F.zip_with("place", "content", paired)).alias("messages"),
        )
    )


def _parse_quote_levels(text: Column) -> Column:
    """``lines``, each with its quote ``level``. As a generator, this is worked out only once."""

    def parsed(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(level.alias("level"), line.alias("text"))

    text = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), _ATTRIBUTION, "")
    return F.explode(F.array(F.transform(F.split(text, "\n"), parsed))).alias("lines")


def _extract_unquoted_text(lines: Column) -> Column:
    own = F.array_join(F.filter(lines, lambda line: line["level"] == 0)["text"], "\n")
    return F.btrim(own, F.lit(" \t\n"))


def _extract_passages(lines: Column) -> Column:
    """The ``level``, hash ``key`` and ``length`` of every normalised line and paragraph."""

    def normalised(line: Column) -> Column:
        return F.regexp_replace(F.lower(line["text"]), r"[^\p{L}\p{N}]+", "")

    def of_level(level: Column) -> Column:
        def described(passage: Column) -> Column:
            key = F.xxhash64(passage).alias("key")
            length = F.length(passage).alias("length")
            return F.struct(level.alias("level"), key, length)

        def of_text(text: Column) -> Column:
            unwrapped = F.regexp_replace(text, r"\n(?!\n)", "")
            passages = F.array_union(F.split(text, "\n"), F.split(unwrapped, "\n"))
            return F.transform(F.array_remove(passages, ""), described)

        # Lines of other levels become empty, and so end a paragraph.
        own = F.transform(
            lines, lambda line: F.when(line["level"] == level, normalised(line))
        )
        return F.transform(F.array(F.array_join(own, "\n", "")), of_text)[0]

    return F.flatten(F.transform(F.array_distinct(lines["level"]), of_level))


def _with_parents(outlines: DataFrame) -> DataFrame:
    """Add the id of the ``parent`` that each message answers, and its conversation's ``first``."""
    level, own_id = F.col("level"), F.col("id")
    passages = outlines.select("conv_id", "id", F.inline("passages"))
    quotes = passages.filter(level > 0)
    own_words = passages.filter(level == 0)
    own_words = bloom_prefilter(own_words, quotes, _PASSAGE_KEY)
    originals = own_words.groupBy(*_PASSAGE_KEY).agg(F.min("id").alias("quoted"))
    best = F.struct(-level, "length", "quoted")
    links = (
        lookup_join(quotes, originals, _PASSAGE_KEY, "inner")
        .filter(F.col("quoted") < own_id)
        .groupBy("id", "level", "quoted")
        .agg(F.sum("length").alias("length"))
        .groupBy("id")
        .agg(
            F.max_by("quoted", best).alias("quoted"), F.min(level).alias("quote_level")
        )
    )
    firsts = outlines.groupBy("conv_id").agg(F.min("id").alias("first"))
    parent = F.coalesce("quoted", F.when(own_id > F.col("first"), own_id - 1))
    return lookup_join(
        lookup_join(outlines.drop("passages"), links, ["id"]), firsts, _CONVERSATION_KEY
    ).select(*_MESSAGE_KEY, "id", "first", "quote_level", parent.alias("parent"))


def _with_positions(replies: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Where every message answers the one before, the order of the turns stands."""
    branching = replies.filter(F.col("parent") != F.col("id") - 1)
    trees = semi_join(replies, branching, _CONVERSATION_KEY).select("id", "parent")
    answered = replies.select(
        F.col("id").alias("parent"), F.col("turn").alias("reply_to")
    )
    position = F.coalesce("position", F.col("id") - F.col("first"))
    rows = lookup_join(
        lookup_join(replies, _compute_preorder_positions(trees, scratch), ["id"]),
        answered,
        ["parent"],
    )
    return rows.select(
        *_MESSAGE_KEY, "id", position.alias("position"), "reply_to", "quote_level"
    )


def _entry_step_id(message: str) -> Column:
    return 2 * F.col(message)


def _exit_step_id(message: str) -> Column:
    return 2 * F.col(message) + 1


def _compute_preorder_positions(trees: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """The ``position`` of every ``id`` when its tree is read depth first.

    A walk around a tree enters and leaves each message once, and the step before each of its
    steps is known from the message's neighbours. Following those pointers, twice as far in every
    pass, counts the messages entered so far in a logarithmic number of passes.
    """
    siblings = with_global_row_number(trees, ["parent", "id"], "place", scratch)
    elders = siblings.withColumn("place", F.col("place") + 1).withColumnRenamed(
        "id", "elder"
    )
    youngest = siblings.groupBy(F.col("parent").alias("id")).agg(
        F.max("id").alias("youngest")
    )
    before_entering = F.when(
        F.isnotnull("parent"),
        F.coalesce(_exit_step_id("elder"), _entry_step_id("parent")),
    )
    entering = (_entry_step_id("id"), before_entering, F.lit(1).cast("long"))
    leaving = (
        _exit_step_id("id"),
        F.coalesce(_exit_step_id("youngest"), _entry_step_id("id")),
        F.lit(0).cast("long"),
    )
    family = lookup_join(
        lookup_join(siblings, elders, ["parent", "place"]), youngest, ["id"]
    )
    steps = family.select(
        F.stack(F.lit(2), *entering, *leaving).alias("step", "before", "entered")
    )
    steps = scratch.keep(steps)
    while not (walking := steps.filter(F.isnotnull("before"))).isEmpty():
        onward = walking.join(steps.toDF("before", "further", "more"), "before")
        onward = onward.select("step", "further", F.col("entered") + F.col("more"))
        steps = scratch.keep(steps.filter(F.isnull("before")).union(onward))
    return steps.filter(F.col("step") % 2 == 0).select(
        F.shiftright("step", 1).alias("id"), (F.col("entered") - 1).alias("position")
    )
