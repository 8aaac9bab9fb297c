"""Chat formatting with Spark expressions: one training string per conversation and its loss mask.

A block of the template is ``<|start|>role<|say|>text<|end|>`` and a new line.
Adjacent turns of one role share a block, their texts kept apart by ``<|next|>``.
Every control string starts with ``<|``. Inside roles and texts a backslash goes
between these two characters (one more where backslashes already stand there), so
a text can never forge a control string, and reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAY, NEXT, END = "<|start|>", "<|say|>", "<|next|>", "<|end|>\n"
#: The role whose texts are trained on.
TRAINED = "assistant"
_BLOCKS = "array<struct<role:string,texts:array<string>>>"
_SPANS = "struct<at:bigint,spans:array<struct<start:bigint,end:bigint>>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if the role is the same, else open a block."""
    last = F.try_element_at(blocks, F.lit(-1))
    longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    opened = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = F.coalesce(last["role"] == turn["role"], F.lit(False))
    return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))).otherwise(
        F.concat(blocks, F.array(opened))).cast(_BLOCKS)


def _spans(done: Column, piece: Column) -> Column:
    """Move past a piece of the output, noting it if it is trained on."""
    end = done["at"] + piece["chars"]
    span = F.array(F.struct(done["at"].alias("start"), end.alias("end")))
    return F.struct(end.alias("at"), F.when(piece["trained"], F.concat(done["spans"], span))
                    .otherwise(done["spans"]).alias("spans")).cast(_SPANS)


def format_chats(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, text``.

    Returns conv_id, ``formatted`` and ``loss``: the spans of ``formatted`` that are
    trained on, in code points with the end excluded, one for each assistant text.
    Turns are ordered by turn, then role and text; nulls come first and repeated
    rows stay. A null role or text counts as empty. Rows without a conv_id form one
    conversation. Other columns are ignored, and no rows give no conversations.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    safe = F.transform(ordered, lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    chats = turns.groupBy("conv_id").agg(safe.alias("turns"))
    chats = chats.select("conv_id", F.aggregate("turns", F.array().cast(_BLOCKS), _merge).alias("blocks"))

    def written(block: Column) -> Column:
        return F.concat(F.lit(START), block["role"], F.lit(SAY), F.array_join(block["texts"], NEXT), F.lit(END))

    def pieces(block: Column) -> Column:
        def piece(chars: Column, trained: Column) -> Column:
            return F.struct(chars.cast("long").alias("chars"), trained.alias("trained"))

        head = F.length(block["role"]) + len(START + SAY)
        texts = F.transform(block["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(len(NEXT))), F.lit(False)),
            piece(F.length(text), block["role"] == TRAINED)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(len(END)), F.lit(False))))

    start = F.struct(F.lit(0), F.array()).cast(_SPANS)
    return chats.select(
        "conv_id", F.array_join(F.transform("blocks", written), "").alias("formatted"),
        F.aggregate(F.flatten(F.transform("blocks", pieces)), start, _spans)["spans"].alias("loss"))


def parse_chat(formatted: Column) -> Column:
    """Read the turns back from a formatted string, as an array of role and text."""
    blocks = F.split(formatted, r"<\|end\|>\n")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|say\|>")
        role = unescape(F.substring(parts[0], len(START) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def summarize_chats(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what reads back from its string and loss mask."""
    chats = format_chats(conversations).withColumn("turns", parse_chat(F.col("formatted")))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform("loss", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return chats.withColumn("trained", F.array_join(trained, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
