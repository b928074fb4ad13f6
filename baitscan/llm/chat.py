"""Multi-party dialogues as chat training data, seen from every participant's side.

Each participant in turn is the assistant whose words are learned; the others
are users with names.  The result has one row per message and perspective, so a
conversation of any length stays distributed; in the order of turn and tie, the
texts of a perspective form its dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.tables import table, whole_text

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """Render each message once for every participant of its conversation.

    ``messages`` has conv_id, turn, role (the speaker's name) and text.  Returns
    conv_id, perspective (the participant who is the assistant), turn, tie, role
    (system, assistant or user), name (of a user), text (the message with its
    marks) and the span of text to learn, loss_start up to loss_end in
    characters, null for messages of others.

    ``tie`` puts messages of equal or null turn in an order that is the same for
    every perspective and every run; only equal messages share it.

    ``system`` messages belong to no participant and open every perspective.  A
    message without a speaker is a user's without a name.  A null text is empty.
    Marks inside a text lose their bar, so that they end no message.  Messages
    without conv_id, and conversations without participants, give no rows;
    repeated rows are rendered as often as they occur.
    """
    messages = messages.select("conv_id", "turn", F.col("role").alias("speaker"), whole_text("text").alias("said"))
    participants = messages.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    role = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    # A missing speaker counts differently from an empty name.
    tie = F.xxhash64(F.col("speaker").isNull(), "speaker", "said")
    name = F.when(F.col("role") == "user", F.regexp_replace("speaker", r"[\s<>|]+", "_"))
    header = F.concat(F.lit(START), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    said = F.replace(F.replace("said", F.lit(START), F.lit("<im_start>")), F.lit(END), F.lit("<im_end>"))
    body = F.concat(said, F.lit(END))
    return (
        messages.join(participants, "conv_id")
        .withColumn("role", role)
        .withColumn("name", name)
        .select(
            "conv_id",
            "perspective",
            "turn",
            tie.alias("tie"),
            "role",
            "name",
            F.concat(header, body, F.lit("\n")).alias("text"),
            F.when(own, F.length(header)).alias("loss_start"),
            F.when(own, F.length(header) + F.length(body)).alias("loss_end"),
        )
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the side of each participant."""
    return rotate_perspectives(table(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))
