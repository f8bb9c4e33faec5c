"""Chat transcripts rendered once from the seat of every participant, in DataFrame functions only.

In each rendering one participant is the assistant, whose words are to be learned;
the others are users under their own names. A system message sets the scene for
all and is nobody's turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in one output row; longer dialogues go on in further parts.
PART = 64
SCENE = "system"


def _escaped(text: Column) -> Column:
    """Text that cannot be taken for a marker: ``<|im_`` becomes ``<\\|im_``, with one more backslash each time."""
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")


def _opening(turn: Column, speaker: Column) -> Column:
    name = F.regexp_replace(_escaped(turn["role"]), r"[\r\n]+", " ")
    who = (F.when(turn["role"] == SCENE, F.lit(SCENE)).when(turn["role"] == speaker, F.lit("assistant"))
           .otherwise(F.concat(F.lit("user name="), name)))
    return F.concat(F.lit("<|im_start|>"), who, F.lit("\n"))


def perspectives(turns: DataFrame) -> DataFrame:
    """Every dialogue as each of its participants sees it.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns
    follow in the order of their numbers, equal ones in that of role and text; a null
    number comes first. Rows repeated in full count once, a null role is "unknown",
    a null text is empty. A dialogue with only system messages has no participant
    and gives no row. Markers inside a text or name are escaped with a backslash.

    Long dialogues come in parts. The first system message is repeated at the start of
    all parts after its own, so every part can be learned from by itself.

    Returns conv_id, speaker, part (from 0; ``PART`` turn numbers each), turns (without
    a repeated system message), text, and mask: the stretches of text to learn, as start and end characters from 0.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                        _escaped(F.coalesce("text", F.lit(""))).alias("text"))
    system, message = F.col("role") == SCENE, F.struct("turn", "role", "text")
    speakers = (rows.groupBy(F.col("conv_id").alias("id"))
                .agg(F.sort_array(F.collect_set(F.when(~system, F.col("role")))).alias("speakers"), F.min(F.when(system, message)).alias("scene")))

    def part_of(turn: Column) -> Column:
        return F.coalesce(F.floor(turn / PART), F.lit(0))

    parts = (rows.groupBy("conv_id", part_of(F.col("turn")).alias("part"))
             .agg(F.sort_array(F.collect_set(message)).alias("said")))
    seats = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("id"))).withColumn("speaker", F.explode("speakers"))
    close = "<|im_end|>\n"
    later = F.col("scene").isNotNull() & (F.col("part") > part_of(F.col("scene.turn")))
    shown = F.when(later, F.concat(F.array("scene"), "said")).otherwise(F.col("said"))
    pieces = seats.withColumn("pieces", F.transform(shown, lambda t: F.struct(
        _opening(t, F.col("speaker")).alias("opening"), t["text"].alias("text"), (t["role"] == F.col("speaker")).alias("own"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["opening"])
        end = start + F.length(p["text"])
        own = F.when(p["own"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + len(close)).alias("at"), F.concat(state["mask"], own).alias("mask"))

    return pieces.select(
        "conv_id", "speaker", "part", F.size("said").alias("turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], F.lit(close))), "").alias("text"),
        F.reduce("pieces", nothing, add, lambda s: s["mask"]).alias("mask"))
