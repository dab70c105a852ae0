"""Chat training text from every speaker's point of view.

A dialogue between several people holds one lesson per participant. For each of
them the whole dialogue is rendered with that speaker as the assistant and the
others as named users, and only the speaker's own words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.llm.prefix_trie import numbered_turns

#: Marks around a message. Texts cannot hold them: "<|" in a text gets a space.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turns of a dialogue in one row.
PART_TURNS = 1_000


def _quoted(name: Column) -> Column:
    """A name in quotes, on one line, without marks; different names stay different."""
    for plain, safe in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("<|", "<\\|")):
        name = F.replace(name, F.lit(plain), F.lit(safe))
    return F.concat(F.lit('"'), name, F.lit('"'))


def render_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once for each of its participants.

    Returns one row per perspective: ``conv_id``, ``speaker`` (the participant
    who is the assistant), ``part``, ``n_turns``, ``text`` (the dialogue) and
    ``learn``, the spans of ``text`` to learn, as ``start`` and ``end`` in code
    points. A dialogue of more than ``part_turns`` turns goes on in further rows,
    numbered by ``part`` from 0, so that no row outgrows a task.

    Turns are in order of ``turn`` (null first), equal ones by role, then text;
    repeated rows are turns of their own, and rows without a ``conv_id`` belong
    to no conversation. System turns are instructions, not a speaker: they
    appear in every perspective but have none, and a conversation of system
    turns alone gives no rows. A speaker is a role without the spaces around it;
    a null or blank one is "unknown". A null text is an empty message. An empty
    table gives an empty result.
    """
    said = numbered_turns(turns, F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown")).alias("who"),
                          F.replace("text", F.lit("<|"), F.lit("< |")).alias("said"))
    speakers = said.where("who != 'system'").select("conv_id", F.col("who").alias("speaker")).distinct()
    head = F.when(F.col("who") == "system", "system").when(F.col("who") == F.col("speaker"), "assistant").otherwise(
        F.concat(F.lit("user name="), _quoted(F.col("who"))))
    head = F.concat(F.lit(OPEN), head, F.lit("\n"))
    rows = said.join(speakers, "conv_id").select(
        "conv_id", "speaker", F.floor((F.col("depth") - 1) / part_turns).cast("int").alias("part"), "depth",
        F.concat(head, "said", F.lit(CLOSE + "\n")).alias("text"), F.when(F.col("who") == F.col("speaker"), F.char_length(head)).alias("own"))
    keys = ["conv_id", "speaker", "part"]
    end = F.sum(F.char_length("text")).over(Window.partitionBy(*keys).orderBy("depth"))
    start = F.col("end") - F.char_length("text") + F.col("own")
    # The end mark is learned too: it is how the speaker yields the floor.
    span = F.when(F.col("own").isNotNull(), F.struct(start.alias("start"), (F.col("end") - 1).alias("end")))
    return rows.withColumn("end", end).groupBy(*keys).agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("depth", "text"))).alias("texts"),
        F.sort_array(F.collect_list(span)).alias("learn")).select(
        *keys, "n_turns", F.array_join("texts.text", "").alias("text"), "learn")
