"""Chat formatting: turn rows to training text with a loss mask, and back.

A conversation becomes one text.  Adjacent turns of one role share a block:

    <|im_start|>role<|im_sep|>text<|im_sep|>next text<|im_end|>

Texts and roles may themselves hold control strings, of this template or of
others (``<|...|>``, ``<s>``, ``[INST]``).  Such a string gets a backslash
behind its opening sign, so that no tokenizer takes it for a real one;
``unescape`` takes that backslash out again, whatever stood there before.

Everything is Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
OPENING = r"(<\|/?|</?|\[/?)"
NAME = r"(?=\w+\|>|s>|INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash inside every control string."""
    return F.regexp_replace(text, OPENING + r"(\\*)" + NAME, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + NAME, "$1$2")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_chat(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) from rows of (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss) whose texts, joined, are
    ``formatted``; loss is true for the assistant's texts only, never for
    roles, marks or separators.  Turns are ordered by turn, then role and
    text, null first, so repeated turn numbers have one defined order.  Null
    roles and texts count as empty.  Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    sorted_turns = (turns.groupBy("conv_id")
                    .agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
                         .alias("turns")))
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    with_starts = sorted_turns.withColumn("starts", starts)

    def block(first: Column, k: Column) -> Column:
        length = F.coalesce(F.get("starts", k + 1), F.size("turns")) - first
        return F.struct(F.get("turns", first)["role"].alias("role"),
                        F.transform(F.slice("turns", first + 1, length), lambda t: t["text"]).alias("texts"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def segments(b: Column) -> Column:
        no = F.lit(False)
        texts = F.transform(b["texts"], lambda t: F.array(
            segment(F.lit(SEP), no), segment(escape(t), b["role"] == "assistant")))
        return F.concat(F.array(segment(F.concat(F.lit(START), escape(b["role"])), no)),
                        F.flatten(texts), F.array(segment(F.lit(END), no)))

    return (with_starts.select("conv_id", F.transform("starts", block).alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
            .select("conv_id", _joined(F.col("segments.text")).alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns inside a formatted text: array of (role, text)."""
    literal = r"\Q{}\E".format
    blocks = F.split(formatted, literal(END), -1)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        fields = F.transform(F.split(F.substring(block, F.lit(len(START) + 1), F.length(block)), literal(SEP), -1), unescape)
        return F.transform(F.slice(fields, F.lit(2), F.size(fields)),
                           lambda t: F.struct(F.get(fields, F.lit(0)).alias("role"), t.alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return _joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest what was read.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline for every
    turn), loss_chars, loss_sha256 (of the text under the loss mask),
    formatted_chars.
    """
    back = format_chat(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("read"),
                                     loss_text(F.col("segments")).alias("loss"))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("read").cast("long").alias("n_turns"),
                       F.sha2(_joined(lines), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
