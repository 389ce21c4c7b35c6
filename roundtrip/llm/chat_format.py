"""Turn dialogues of several speakers into chat training examples.

The dialogue is rendered once for every participant, who takes the
assistant's part; the others become users under their names, and only the
assistant's words count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.llm.tables import filled

ASSISTANT = "<|assistant|>\n"
END = "<|end|>\n"
# Turns whose lengths are summed in one task.
BLOCK = 1_000


def escaped(text: Column) -> Column:
    r"""``text`` without markers: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(messages: DataFrame, shared_roles: tuple[str, ...] = ("system",),
                        id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", part_chars: int = 4_000_000) -> DataFrame:
    """The whole dialogue for each of its participants, and what the model learns of it.

    Columns: ``conv_id``, ``perspective`` (the participant who is the
    assistant), ``part``, ``text``, and ``loss_spans``, an array of ``start``
    and ``length``: the characters of ``text`` that count for the loss. A
    dialogue of up to ``BLOCK`` turns and ``part_chars`` characters is one row.
    Longer ones have several, so that no task holds one whole; in order of
    ``part``, their texts add up to the example.

    Messages are in order of ``turn``, nulls last; those of one turn in order of
    speaker and text. Shared roles, like system prompts, belong to every example
    and aren't participants. Messages without a speaker are from a user without
    a name. Texts and names can't forge markers (see ``escaped``). Null texts
    are empty; messages without a dialogue id form one dialogue. Repeated
    messages are all kept, other columns aren't. Dialogues without a
    participant, and empty tables, give no rows.
    """
    lines = messages.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(speaker_col).cast("string").alias("speaker"),
        escaped(filled(text_col)).alias("text"))
    shared = F.coalesce(F.col("speaker").isin(*shared_roles), F.lit(False))
    participants = lines.where(F.col("speaker").isNotNull() & ~shared).select(
        F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct()

    name = F.coalesce(F.concat(F.lit(" "), escaped(F.translate("speaker", "\r\n", "  "))), F.lit(""))
    head = F.when(shared, F.concat(F.lit("<|"), "speaker", F.lit("|>\n"))).otherwise(
        F.concat(F.lit("<|user|>"), name, F.lit("\n")))
    length = F.length("head") + F.length("text") + len(END)
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "speaker", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = lines.withColumns({
        "head": head, "block": F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit((1 << 63) - 1))
    }).withColumn("since", F.sum(length).over(order) - length)
    parts = placed.groupBy("conv_id", "block", F.floor(F.col("since") / part_chars).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("since", "speaker", "head", "text"))).alias("messages"))

    def rendered(message: Column) -> Column:
        mine = message.speaker == F.col("perspective")
        return F.concat(F.when(mine, F.lit(ASSISTANT)).otherwise(message.head), message.text, F.lit(END))

    def span(message: Column, earlier: Column) -> Column:
        # ``since`` counts all as users; each of the assistant's own headings changes that by as much.
        start = message.since - F.col("messages")[0].since + earlier * (len(ASSISTANT) - F.length(message.head))
        return F.struct((start + len(ASSISTANT)).cast("long").alias("start"),
                        (F.length(message.text) + len(END)).cast("long").alias("length"))

    own = F.filter("messages", lambda message: message.speaker == F.col("perspective"))
    return parts.join(participants, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "perspective", F.struct("block", "piece").alias("part"),
        F.array_join(F.transform("messages", rendered), "").alias("text"), F.transform(own, span).alias("loss_spans"))
