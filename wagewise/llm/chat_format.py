"""Conversations as token sequences in which shared beginnings stand once.

Conversations that share their first turns form a tree: each distinct
beginning is one node, holding the tokens of its last turn. Nodes are laid out
depth-first in one packed stream. A node's tokens carry on the position ids of
the turns before it, and it attends to the stretches of the stream where those
turns lie (and to itself), so a model sees each conversation as if it stood alone.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts, a
backslash goes into every ``<|`` (and one more into ``<\\|`` and so on), which
keeps them apart from the marks and can be undone. The loss mask covers the
text of assistant turns.

Turns are taken in the order of turn, role and text; a NULL role or text is
empty, and repeated rows are turns of their own. Rows without a conv_id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wagewise.llm.byte_bpe import decode_column, encode_column
from wagewise.session import checkpointed

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"
_NODE = ["depth", "low", "high"]


@dataclass(frozen=True)
class PackedConversations:
    """``nodes``: start, end (in the packed stream), position (of the first token), attends (stretches of
    earlier turns), token_ids, loss_start and loss_end (in token_ids). ``leaves``: conv_id and the start of its last turn."""

    nodes: DataFrame
    leaves: DataFrame


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _beginnings(conversations: DataFrame) -> DataFrame:
    """Every turn with the identity of the conversation up to it: depth and two hash sums over numbered turns."""
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = turns.withColumn("depth", F.row_number().over(order))

    def so_far(salt: int) -> Column:
        return F.sum(F.xxhash64(F.lit(salt), "depth", "role", "text").cast("decimal(38,0)")).over(W.partitionBy("conv_id").orderBy("depth"))
    known = numbered.withColumns({"low": so_far(1), "high": so_far(2)})
    return known.withColumn("path", F.collect_list("low").over(W.partitionBy("conv_id").orderBy("depth")))


def _laid_out(nodes: DataFrame) -> DataFrame:
    """Adds start, the place in the depth-first stream: sorted ranges are summed up on their own, then shifted by the ranges before."""
    ranges = nodes.repartitionByRange("path", "high").withColumn("range", F.spark_partition_id())
    inside = W.partitionBy("range").orderBy("path", "high")
    summed = checkpointed(ranges.withColumn("upto", F.sum("size").over(inside)))
    totals = summed.groupBy("range").agg(F.sum("size").alias("total"))
    before = totals.alias("a").join(totals.alias("b"), F.col("b.range") < F.col("a.range"), "left").groupBy("a.range").agg(
        F.coalesce(F.sum("b.total"), F.lit(0)).alias("before"))
    return summed.join(F.broadcast(before), "range").withColumn("start", F.col("before") + F.col("upto") - F.col("size")).drop("range", "upto", "before")


def pack_conversations(conversations: DataFrame, ranks: Broadcast) -> PackedConversations:
    """Merge conversations (conv_id, turn, role, text) into trees and lay them out."""
    turns = _beginnings(conversations)
    nodes = turns.groupBy(*_NODE).agg(F.first("role").alias("role"), F.first("text").alias("text"), F.first("path").alias("path"))
    head = encode_column(ranks, F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    parts = nodes.select(*_NODE, "role", "path", head.alias("head"), encode_column(ranks, escape(F.col("text"))).alias("body"),
                         encode_column(ranks, F.lit(END)).alias("tail"))
    first = F.size("head")
    encoded = parts.select(*_NODE, "path", F.concat("head", "body", "tail").alias("token_ids"), first.alias("loss_start"),
                           F.when(F.col("role") == LEARNT_ROLE, first + F.size("body")).otherwise(first).alias("loss_end"))
    laid = _laid_out(encoded.withColumn("size", F.size("token_ids").cast("long"))).drop("path")
    members = turns.select("conv_id", *_NODE).join(laid.select(*_NODE, "start", "size"), _NODE)
    earlier = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    placed = members.withColumns({"position": F.coalesce(F.sum("size").over(earlier), F.lit(0)),
                                  "attends": F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).over(earlier)})
    context = placed.groupBy("start").agg(F.first("position").alias("position"), F.first("attends").alias("attends"))
    packed = laid.join(context, "start").select("start", (F.col("start") + F.col("size")).alias("end"), "position", "attends",
                                                "token_ids", "loss_start", "loss_end")
    return PackedConversations(packed, members.groupBy("conv_id").agg(F.max_by("start", "depth").alias("start")))


def read_conversations(packed: PackedConversations, ranks: Broadcast) -> DataFrame:
    """Each conversation read back from the stream: conv_id and turns (role, text, learnt text, formatted text), in order."""
    learnt = F.slice("token_ids", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    texts = packed.nodes.select("start", decode_column(ranks, F.col("token_ids")).cast("string").alias("formatted"),
                                unescape(decode_column(ranks, learnt).cast("string")).alias("learnt"))
    fields = F.split("formatted", r"<\|(?:turn|text|end)\|>")
    turns = texts.withColumn("fields", fields).select("start", F.struct(
        unescape(F.col("fields")[1]).alias("role"), unescape(F.col("fields")[2]).alias("text"), "learnt", "formatted").alias("turn"))
    spans = packed.leaves.join(packed.nodes.select("start", "attends"), "start")
    places = spans.select("conv_id", F.posexplode(F.concat(F.col("attends.start"), F.array("start"))).alias("number", "start"))
    gathered = places.join(turns, "start").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("number", "turn"))).alias("turns"))
    return gathered.select("conv_id", F.col("turns.turn").alias("turns"))
