"""The trie of turns that conversations share from their beginning.

Every distinct sequence of first turns is a node, with what it saves when the turns it
shares are stored or computed once. One SQL ``ROLLUP`` over positional turn columns
aggregates all prefixes of a block of turns together, and ``grouping`` tells the depth of
each. A longer conversation continues in further blocks of columns, keyed by the node
where the block before ended. That key is a checksum of the turns so far, so all blocks
are rolled up in one pass, however long a conversation is.

Sums over a node's subtree need no walk either: each node belongs to its smallest
conversation, and a second rollup adds up what the conversations through a node own.
Corrected by what the node's owner has above it, that is the subtree's sum.

Running totals within a conversation are taken in spans and carried from span to span, so
no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import floor_div
from tandem.llm.tables import stored

#: Turns that one block of columns holds.
COLUMNS = 8
#: Turn numbers, blocks or depths of a conversation that one window holds.
SPAN = 4096
#: Conversation ids that are joined to one piece of text at a time.
IDS = 1 << 16
_KEY = ["depth", "low", "high"]
_NOTHING = hashlib.sha256().hexdigest()


def _content(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn: 12 of a digest of its role and text, 4 for the text's length in UTF-8."""
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.unhex(F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def _text_bytes(turn: Column) -> Column:
    return F.conv(F.hex(F.substring(turn, 13, 4)), 16, 10).cast("long")


def _checksum(half: int, place: Column, turn: Column) -> Column:
    """Half of a turn's share in the checksum of a sequence, which is the XOR of all shares."""
    return F.coalesce(F.xxhash64(F.lit(half), place, turn), F.lit(0).cast("long"))


def _with_earlier(rows: DataFrame, place: str, total: str, **values: str) -> DataFrame:
    """For each new column, the sum or XOR (``total``) of a column over the conversation's rows at lower ``place``."""
    add = {"sum": F.sum, "xor": F.bit_xor}[total]
    nothing = F.lit(0).cast("long")
    near = Window.partitionBy("conv_id", "span").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("span", floor_div(place, SPAN))
    spans = rows.groupBy("conv_id", "span").agg(*(add(v).alias(f"{n}_far") for n, v in values.items())).select(
        "conv_id", "span", *(F.coalesce(add(f"{n}_far").over(far), nothing).alias(f"{n}_far") for n in values)
    )
    inside = rows.withColumns({n: F.coalesce(add(v).over(near), nothing) for n, v in values.items()})
    carried = {n: F.col(n) + F.col(f"{n}_far") if total == "sum" else F.col(n).bitwiseXOR(F.col(f"{n}_far")) for n in values}
    return inside.join(spans, ["conv_id", "span"]).withColumns(carried).drop("span", *(f"{n}_far" for n in values))


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``turn_id`` and ``size`` (turns of the conversation) per turn."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), _content(role, text).alias("turn_id")
    )
    turns = turns.withColumn("span", F.coalesce(floor_div("turn", SPAN), F.lit(-(1 << 62))))
    inside = Window.partitionBy("conv_id", "span").orderBy(F.col("turn").asc_nulls_first(), "turn_id")
    all_spans = Window.partitionBy("conv_id")
    spans = turns.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id", "span", F.sum("n").over(all_spans).alias("size"),
        F.coalesce(F.sum("n").over(all_spans.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    return turns.withColumn("place", F.row_number().over(inside) - 1).join(spans, ["conv_id", "span"]).select(
        "conv_id", (F.col("place") + F.col("before")).alias("place"), "turn_id", "size"
    )


def _blocks(turns: DataFrame, others: DataFrame, columns: int) -> DataFrame:
    """A row per conversation and block: its turns as ``t1``, ``t2`` …, and ``low``, ``high``, the key of the node before it."""
    names = [f"t{k + 1}" for k in range(columns)]
    slot = F.col("place") % columns
    shares = {half: F.bit_xor(_checksum(i, F.col("place"), F.col("turn_id"))) for i, half in enumerate(("own_low", "own_high"))}
    rows = _numbered(turns).groupBy("conv_id", floor_div("place", columns).alias("block")).agg(
        F.max("size").alias("size"),
        *(F.max(F.when(slot == k, F.col("turn_id"))).alias(name) for k, name in enumerate(names)),
        *(share.alias(half) for half, share in shares.items()),
    )
    # a conversation without turns ends at the root
    turnless = others.join(rows.select("conv_id"), "conv_id", "left_anti").select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in ("block", "size", "own_low", "own_high"))
    )
    rows = rows.unionByName(turnless, allowMissingColumns=True)
    return _with_earlier(rows, "block", "xor", low="own_low", high="own_high")


def _rolled_up(blocks: DataFrame, columns: int, measures: str) -> DataFrame:
    """``measures`` for every prefix: a row per node, with its ``depth``, its key, its parent's key and its last turn's bytes."""
    names = [f"t{k + 1}" for k in range(columns)]
    rolled = blocks.sparkSession.sql(
        f"SELECT block, low, high, {', '.join(names)}, {columns} - {' - '.join(f'grouping({t})' for t in names)} AS filled, {measures} "
        f"FROM {{blocks}} GROUP BY block, low, high, ROLLUP ({', '.join(names)})",
        blocks=blocks,
    )
    filled = F.col("filled")
    last = F.coalesce(*(F.when(filled == k + 1, F.col(name)) for k, name in enumerate(names)))
    # a conversation that ends within the block has nulls there, and the root stands in the first block alone
    rolled = rolled.withColumn("last", last).where(F.col("last").isNotNull() | (filled == 0) & (F.col("block") == 0))
    depth = F.col("block") * columns + filled
    keys = {}
    for i, half in enumerate(("low", "high")):
        parent = F.col(half)
        for k, name in enumerate(names):
            share = _checksum(i, F.col("block") * columns + k, F.col(name))
            parent = parent.bitwiseXOR(F.when(filled > k + 1, share).otherwise(F.lit(0).cast("long")))
        keys[f"parent_{half}"] = parent
        own = F.when(filled > 0, _checksum(i, depth - 1, F.col("last"))).otherwise(F.lit(0).cast("long"))
        keys[half] = F.col(f"parent_{half}").bitwiseXOR(own)
    bytes_ = F.coalesce(_text_bytes(F.col("last")), F.lit(0).cast("long"))
    rolled = rolled.withColumns({"depth": depth, "n_bytes": bytes_, "parent_low": keys["parent_low"], "parent_high": keys["parent_high"]})
    return rolled.withColumns({"low": keys["low"], "high": keys["high"]}).drop("block", "filled", "last", *names)


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the pieces of each node, which arrive in order."""
    key, digest = None, None
    for frame in frames:
        done = []
        for row in frame.itertuples(index=False):
            if key != (row.depth, row.low, row.high):
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (row.depth, row.low, row.high), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row.ids.encode())
        yield pd.DataFrame(done, columns=[*_KEY, "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*_KEY, "ends_sha256"])


def _ends(blocks: DataFrame, columns: int) -> DataFrame:
    """Per node where conversations end, a digest of their ids: decimal, ascending, joined by commas."""
    last = F.greatest(F.lit(0), floor_div(F.col("size") - 1, columns))
    key = [F.col("size").alias("depth"), *(F.col(h).bitwiseXOR(F.col(f"own_{h}")).alias(h) for h in ("low", "high"))]
    pieces = (
        blocks.where(F.col("block") == last).select("conv_id", *key)
        .groupBy(*_KEY, floor_div("conv_id", IDS).alias("piece"))
        .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    )
    ordered = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "piece")
    return ordered.mapInPandas(_digests, "depth long, low long, high long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, columns: int = COLUMNS) -> DataFrame:
    """The trie of ``turns(conv_id, turn, role, text)``; other columns are ignored.

    A conversation's turns are ordered by ``turn``, a null one first; equal numbers follow
    a digest of their content, and repeated rows are turns of their own. A null role or text
    counts as empty. Rows without a ``conv_id`` are left out. ``conversations(conv_id)`` may
    name conversations that have no turns.

    Returns a row per node, the root (depth 0) included if there is any conversation:

    * ``conv_id``: the smallest conversation that begins with these turns; ``depth``: how many they are;
    * ``parent_conv_id``: the ``conv_id`` of the node one turn before; null for the root;
    * ``n_convs``: conversations that begin so; ``n_children``: different next turns;
    * ``n_leaves``: nodes without a next turn, at or below this one;
    * ``saved_tokens``: bytes of text that need not be repeated, at or below this node;
    * ``ends_sha256``: digest of the ids of conversations that end here.
    """
    none = turns.sparkSession.createDataFrame([], "conv_id long")
    others = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")) if conversations is not None else none)
    blocks = stored(_blocks(turns, others.where("conv_id IS NOT NULL").distinct(), columns))
    nodes = _rolled_up(blocks, columns, "min(conv_id) AS conv_id, count(*) AS n_convs, max(size) AS longest")
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")).drop("n_bytes"))

    owned = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.sum((F.col("longest") == F.col("depth")).cast("long")).alias("leaves")
    )
    below = _rolled_up(blocks.join(owned, "conv_id"), columns, "sum(saved) AS all_saved, sum(leaves) AS n_leaves")
    above = _with_earlier(nodes.select("conv_id", *_KEY, "saved", "n_convs"), "depth", "sum", saved_above="saved")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_low").alias("low"), F.col("parent_high").alias("high")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    found = (
        above.select(*_KEY, "conv_id", "n_convs", "saved_above")
        .unionByName(below.select(*_KEY, "all_saved", "n_leaves"), allowMissingColumns=True)
        .unionByName(children, allowMissingColumns=True)
        .unionByName(_ends(blocks, columns), allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(*(F.max(c).alias(c) for c in ("conv_id", "n_convs", "saved_above", "all_saved", "n_leaves", "n_children", "ends_sha256")))
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("low").alias("parent_low"), F.col("high").alias("parent_high"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    up = nodes.select(*_KEY, "parent_low", "parent_high").join(parents, ["depth", "parent_low", "parent_high"], "left")
    return found.join(up.select(*_KEY, "parent_conv_id"), _KEY).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )
