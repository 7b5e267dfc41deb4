"""The tree of shared beginnings of conversations, by SQL roll-ups over columns of turns.

A node stands for a sequence of turns that at least one conversation begins with. Every conversation is laid out
in blocks of ``width`` columns, one turn to a column. ``ROLLUP`` over these columns gives all beginnings in a
block at once, and ``grouping_id`` tells their lengths. What goes on beyond a block continues in a further one,
which is grouped by the node where the earlier block ended.

A node's id (128 bits, zeros for the root) combines the hashes of its turns and their places, so the node before a block is known from sums over
the earlier blocks, and all blocks are rolled up together however long a conversation is. A second roll-up adds up
what lies below each node; between blocks, sums move up over distances that double.

No conversation and no node is ever collected as a whole: the ids that end at one node, which may be a third of
all, are joined in pieces and hashed as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.ordering import number_rows
from starload.workspace import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
PIECE_BITS = 12  # ids are joined in pieces of up to 4096


def _joined(turns: list[Column], before: Column, first: Column) -> Column:
    """The node that the given turns, the first of them at place ``first``, lead to from ``before``."""
    part = lambda half, salt: reduce(Column.bitwiseXOR, [
        F.when(t.isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(salt), first + i, t["id"])) for i, t in enumerate(turns)], before[half])
    return F.struct(part("a", 1).alias("a"), part("b", 2).alias("b"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _blocks(turns: DataFrame, everyone: DataFrame, width: int) -> DataFrame:
    """One row per conversation and block, the first one also without turns.

    ``length`` is the conversation's number of turns, t0, t1 ... the block's turns, ``prior`` the node before the
    block and ``node`` the one at its end.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("id"),
                    F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    rows = number_rows(turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said")), "conv_id", "turn", "said")
    spans = rows.groupBy("conv_id").agg(F.min("position").alias("first"), F.count("*").alias("length"))
    slots = rows.join(spans, "conv_id").withColumn("at", F.col("position") - F.col("first")).withColumn("block", F.expr(f"at div {width}"))
    listed = slots.groupBy("conv_id", "block").agg(F.max("length").alias("length"), F.sort_array(F.collect_list(F.struct("at", "said"))).alias("said"))
    silent = everyone.join(spans, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(None).cast(listed.schema["said"].dataType))
    columns = [F.get("said", F.lit(i))["said"].alias(f"t{i}") for i in range(width)]
    own = listed.union(silent).select("conv_id", "block", "length", *columns)
    turns_of = [F.col(f"t{i}") for i in range(width)]
    zero = F.lit(0).cast("bigint")
    own = own.withColumn("own", _joined(turns_of, F.struct(zero.alias("a"), zero.alias("b")), F.col("block") * width))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.struct(*[F.coalesce(F.bit_xor(f"own.{half}").over(earlier), zero).alias(half) for half in "ab"])
    placed = own.withColumn("prior", before).withColumn("node", _joined(turns_of, F.col("prior"), F.col("block") * width))
    return placed.drop("own")


def _roll_up(rows: DataFrame, width: int, measures: str) -> DataFrame:
    """Measures of every beginning (``level`` turns) of the turns in each block, by the node before the block.

    Level 0, of no turn, sums up a block; ``last`` is the beginning's last turn.
    """
    turns = ", ".join(f"t{i}" for i in range(width))
    found = rows.sparkSession.sql(
        f"SELECT prior, block, {turns}, {width} - bit_count(grouping_id()) AS level, {measures} FROM {{rows}} GROUP BY prior, block, ROLLUP ({turns})",
        rows=rows)
    columns = [F.col(f"t{i}") for i in range(width)]
    found = found.withColumn("last", F.get(F.array(*columns), F.col("level") - 1)).where("level = 0 OR last IS NOT NULL")
    return found.withColumn("node", _joined(columns, F.col("prior"), F.col("block") * width))


def _with_later_blocks(sums: DataFrame) -> DataFrame:
    """Add to each ``sums(node, up, leaves, saved)`` those of all blocks below; ``up`` is the node an earlier block follows.

    In each round the sums move up over twice as many blocks, so rounds grow with the logarithm of the longest path.
    """
    while not sums.where("up is not null").isEmpty():
        moved = sums.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        further = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = _written(sums.join(moved, "node", "left").join(further, "up", "left").select(
            "node", F.col("next").alias("up"), (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved")), "block-sums")
    return sums.drop("up")


def _hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's pieces, which come in order, joined by commas."""
    node, state = None, None
    for rows in batches:
        done = []
        for at, piece in zip(zip(rows["a"], rows["b"]), rows["ids"]):
            if at != node:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """For each node, the hash of the ids of ``ends(node, conv_id)`` in ascending order, joined by commas."""
    ordered = number_rows(ends, "node", "conv_id").withColumn("piece", F.shiftright("position", PIECE_BITS))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ordered.groupBy("node", "piece").agg(F.concat_ws(",", ids).alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids") \
        .mapInPandas(_hash_pieces, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns; both together name
    the node, and turn ``depth`` of that conversation is its last one. ``parent_conv_id`` names the node one turn
    shorter. ``n_convs`` conversations begin so; ``ends_sha256`` is the hash of the ids of those that end here,
    ascending and joined by commas. ``n_children`` counts the nodes one turn longer, ``n_leaves`` those below (or
    this one) that nothing follows. ``saved_words`` are the words that need no second encoding when every shared
    turn in the node's subtree is encoded once.

    Turns go by ``turn``, NULL first; those with equal numbers keep one fixed order. A NULL role or text counts as
    an empty one, and a repeated row is a turn of its own. Rows without a ``conv_id`` belong to no conversation.
    ``conversations(conv_id)`` may name all conversations, so that those without turns count too, at the root. Other columns are
    ignored. Without any conversation there is no node, not even the root.
    """
    everyone = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    rows = _written(_blocks(turns, everyone, width), "turn-blocks")
    columns = [F.col(f"t{i}") for i in range(width)]
    found = _roll_up(rows, width, "min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest")
    depth = F.col("block") * width + F.col("level")
    shorter = [F.when(F.col("level") > i + 1, c) for i, c in enumerate(columns)]
    nodes = _written(found.where("level > 0 or block = 0").select(
        "prior", "block", *columns, "node", depth.alias("depth"), "conv_id", "n_convs",
        F.when(F.col("level") > 0, _joined(shorter, F.col("prior"), F.col("block") * width)).alias("parent"),
        (F.col("longest") == depth).cast("bigint").alias("leaves"),
        F.coalesce((F.col("n_convs") - 1) * F.col("last.words"), F.lit(0)).alias("saved")), "tree-nodes")

    own = nodes
    if not rows.where("block > 0").isEmpty():
        chain = Window.partitionBy("conv_id").orderBy("block")
        ways = rows.select(F.col("prior").alias("node"), F.lag("prior").over(chain).alias("up")).distinct()
        sums = nodes.groupBy(F.col("prior").alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        below = _with_later_blocks(_written(ways.join(sums, "node"), "block-sums")).where("node.a <> 0 or node.b <> 0")
        below = below.select("node", F.col("leaves").alias("l"), F.col("saved").alias("s"))
        own = nodes.join(below, "node", "left").withColumn("leaves", F.col("leaves") + F.coalesce("l", F.lit(0))) \
            .withColumn("saved", F.col("saved") + F.coalesce("s", F.lit(0)))
    subtrees = _roll_up(own, width, "sum(leaves) AS n_leaves, sum(saved) AS saved_words").where("level > 0 or block = 0") \
        .select("node", "n_leaves", "saved_words")

    families = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(families, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends(rows.where(F.col("length") <= (F.col("block") + 1) * width).select("node", "conv_id"))
    whole = nodes.select("node", "parent", "depth", "conv_id", "n_convs").join(subtrees, "node").join(families, "node", "left") \
        .join(ends, "node", "left").join(parents, "parent", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        "n_leaves", "saved_words", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
