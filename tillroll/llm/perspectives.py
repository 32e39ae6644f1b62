"""One training example per participant of a conversation.

For every participant the dialogue is rendered with that speaker as the
assistant and all others as users who are named, and only the speaker's own
turns are marked for the loss.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns and characters that fit into one example: a larger conversation becomes several consecutive examples.
TURNS_PER_EXAMPLE = 2048
CHARS_PER_EXAMPLE = 2 << 20
#: Turn numbers that are never divided between examples.
TOGETHER = 64
#: Turns before a later example that it repeats.
OVERLAP = 16
UNNAMED = "unknown"
SYSTEM = "system"


def _in_parts(chunks: DataFrame, turns_per_example: int) -> DataFrame:
    """``chunks`` of conversations with the ``part`` they belong to, and again, as repeated turns, for the parts that begin with them.

    Only the chunks' sizes are brought together per conversation, not their texts.
    """
    keys = ["conv_id", "alone", "chunk"]
    least = -(-CHARS_PER_EXAMPLE // turns_per_example)
    size = F.aggregate("said", F.lit(0).cast("long"), lambda n, m: n + F.greatest(F.length(m["content"]), F.lit(least)))
    whole = Window.partitionBy("conv_id", "alone")
    ordered = whole.orderBy(F.col("chunk").asc_nulls_last())
    places = (
        chunks.select(*keys, size.alias("size"))
        .withColumn("filled", F.floor((F.sum("size").over(ordered) - 1) / (least * turns_per_example)))
        .withColumn("part", F.dense_rank().over(whole.orderBy("filled")).cast("long") - 1)
        .select(*[F.col(k).alias(f"_{k}") for k in keys], "part", F.max("part").over(whole).alias("last"), F.lead("part").over(ordered).alias("next"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]

    def again(messages):
        return F.transform(messages, lambda m: m.withField("repeated", F.lit(True)))

    system = again(F.filter("said", lambda m: m["speaker"].eqNullSafe(F.lit(SYSTEM))))
    dialogue = F.filter("said", lambda m: ~m["speaker"].eqNullSafe(F.lit(SYSTEM)))
    before = again(F.slice(dialogue, F.greatest(F.size(dialogue) - OVERLAP, F.lit(0)) + 1, F.lit(OVERLAP)))
    own = F.array(F.struct("part", "said"))
    later = F.when(
        F.col("part") < F.col("last"),
        F.transform(
            F.sequence(F.col("part") + 1, "last"),
            lambda p: F.struct(
                p.alias("part"),
                F.when((p == F.col("next")) & (F.col("next") > F.col("part")), F.concat(system, before)).otherwise(system).alias("said"),
            ),
        ),
    )
    placed = chunks.join(places, same).select("conv_id", "alone", F.explode(F.concat(own, F.coalesce(later, F.array()))).alias("to"))
    return placed.select("conv_id", "alone", "to.part", "to.said").where(F.size("said") > 0)


def perspectives(turns: DataFrame, speaker: str = "role", turns_per_example: int = TURNS_PER_EXAMPLE) -> DataFrame:
    """Rows (conv_id, part, assistant, messages, text, trained, n_turns).

    ``messages`` lists role, name, content and whether the message is trained
    on; ``text`` is the rendered dialogue; ``trained`` holds the character
    spans (start, end) of ``text`` that count for the loss.  A conversation is
    one example, part 0, unless it has more than ``turns_per_example`` turns or
    ``CHARS_PER_EXAMPLE`` characters.  Then each later part begins with all
    system turns so far and up to ``OVERLAP`` of the turns just before it, none of them
    trained on again.  A participant gets an example for each part they speak
    in; the others would have nothing to train on.

    System turns stay system messages and are nobody's perspective.  A turn
    without a speaker is a user named ``unknown``.  Null text is an empty
    message; turns without a number come last; turns that share a number are
    ordered by speaker and text; fully repeated turns count once; a turn
    without a conversation id is a conversation by itself.  Angle-bar control
    strings inside a message are spaced out, so a message cannot pose as
    another speaker's.
    """
    cleaned = turns.select(
        "conv_id",
        F.floor(F.col("turn") / min(TOGETHER, turns_per_example)).alias("chunk"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.col(speaker).alias("speaker"),
            F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("content"),
            F.lit(False).alias("repeated"),
        ).alias("message"),
    )
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("message")).alias("alone")
    chunks = cleaned.groupBy("conv_id", alone, "chunk").agg(F.array_sort(F.collect_set("message")).alias("said"))
    said = _in_parts(chunks, turns_per_example).groupBy("conv_id", "alone", "part").agg(
        F.array_sort(F.flatten(F.collect_list("said"))).alias("said")
    )
    speakers = F.array_sort(F.array_distinct(F.transform(F.filter("said", lambda m: ~m["repeated"]), lambda m: m["speaker"])))
    views = said.select(
        "conv_id", "part", "said", F.explode(F.filter(speakers, lambda s: s.isNotNull() & (s != SYSTEM))).alias("assistant")
    )

    def message(m):
        own = m["speaker"].eqNullSafe(F.col("assistant"))
        system = m["speaker"].eqNullSafe(F.lit(SYSTEM))
        return F.struct(
            F.when(own, "assistant").when(system, SYSTEM).otherwise("user").alias("role"),
            F.when(~own & ~system, F.coalesce(m["speaker"], F.lit(UNNAMED))).alias("name"),
            m["content"].alias("content"),
            (own & ~m["repeated"]).alias("trained"),
        )

    def header(m):
        return F.concat(F.lit("<|im_start|>"), m["role"], F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    def body(m):
        return F.concat(m["content"], F.lit("<|im_end|>"))

    rendered = views.withColumn("messages", F.transform("said", message)).withColumn(
        "pieces",
        F.transform("messages", lambda m: F.struct(header(m).alias("header"), body(m).alias("body"), m["trained"].alias("trained"))),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def advance(done, p):
        begin = done["at"] + F.length(p["header"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(p["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return rendered.select(
        "conv_id",
        "part",
        "assistant",
        "messages",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, advance, lambda done: done["spans"]).alias("trained"),
        F.size("messages").alias("n_turns"),
    )
