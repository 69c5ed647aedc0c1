"""Connected components of a large undirected graph, and convoys built from them.

Components are found with the alternating *large-star* / *small-star* contraction of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each
round is a pair of aggregations and joins over the edge list, and the number of
rounds grows with the logarithm of the component size, so long chains resolve in a
few rounds. Edges carry optional key columns (a count level, for example) and
nodes only connect within equal keys, so all levels are solved at once.

The edge list is checkpointed every round to the session's checkpoint folder, which
cuts the lineage and lets a round survive the loss of an executor. So is each node's
smallest neighbour before it is joined back to the edges: both sides of that join are
then plain shuffles, and AQE can split the partition of a hub node with very many
neighbours. The joins are pinned to sort-merge, because a broadcast in every join of
every round would fill the driver's memory. No node's neighbour list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.session import checkpoint_dir


def _undirected(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Edges oriented from the larger node to the smaller one, self-loops dropped, distinct."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest node of ``u``'s neighbourhood."""
    both = edges.select(*keys, F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(*keys, F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    low = both.groupBy(*keys, "u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    linked = both.where(F.col("v") > F.col("u")).join(low.hint("merge"), [*keys, "u"])
    return linked.select(*keys, F.col("v").alias("src"), F.least("m", "u").alias("dst")).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link ``u`` and all its smaller neighbours to the smallest of them."""
    edges = edges.checkpoint(eager=True)
    low = edges.groupBy(*keys, "src").agg(F.min("dst").alias("m")).checkpoint(eager=True)
    neighbours = edges.join(low.hint("merge"), [*keys, "src"]).where(F.col("dst") != F.col("m")).select(
        *keys, F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    own = low.select(*keys, "src", F.col("m").alias("dst"))
    return neighbours.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """True when every edge points to a root and every node has one pointer (one action)."""
    pointing_to_non_root = edges.join(
        edges.select(*keys, F.col("src").alias("dst")).distinct().hint("merge"), [*keys, "dst"], "left_semi"
    ).select(F.lit(1).alias("bad"))
    several_pointers = (
        edges.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
        .select(F.lit(1).alias("bad"))
    )
    return not pointing_to_non_root.unionByName(several_pointers).take(1)


def connected_components(
    edges: DataFrame,
    keys: list[str] | tuple[str, ...] = (),
    *,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` holds ``keys..., src, dst`` (direction ignored). Returns
    ``keys..., node, component`` with one row per node that has an edge.
    """
    keys = list(keys)
    spark = edges.sparkSession
    checkpoint_dir(spark)
    current = _undirected(edges.select(*keys, F.col(src).alias("src"), F.col(dst).alias("dst")), keys)
    current = current.checkpoint(eager=True)
    while not _is_star_forest(current, keys):
        current = _small_star(_large_star(current, keys), keys).checkpoint(eager=True)
    members = current.select(*keys, F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(*keys, F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)


def convoys(
    pairs: DataFrame,
    by_level: bool = True,
    drop_last_level: bool = False,
) -> DataFrame:
    """Merge companion pairs into convoys (connected groups of cars).

    With ``by_level`` (the default) only pairs with equal ``repeat_num`` connect and
    each count is a level: output ``repeat_num, convoy_id, cars``. Otherwise all
    pairs connect whatever their counts: output ``convoy_id, cars, max_repeat_num``.
    ``convoy_id`` is the smallest car and ``cars`` are ascending.

    ``drop_last_level`` leaves out the lowest level, for results that are compared
    with merges which save a level only when the next count begins.
    """
    if drop_last_level:
        lowest = pairs.agg(F.min("repeat_num").alias("repeat_num"))
        pairs = pairs.join(lowest, "repeat_num", "left_anti")
    edges = pairs.select(
        F.col("repeat_num"), F.col("car_id1").alias("src"), F.col("car_id2").alias("dst")
    )
    if by_level:
        labels = connected_components(edges, ["repeat_num"])
        return labels.groupBy("repeat_num", F.col("component").alias("convoy_id")).agg(
            F.array_sort(F.collect_list("node")).alias("cars")
        )
    labels = connected_components(edges.select("src", "dst"))
    top = (
        edges.join(labels.select(F.col("node").alias("src"), "component"), "src")
        .groupBy("component")
        .agg(F.max("repeat_num").alias("max_repeat_num"))
    )
    groups = labels.groupBy(F.col("component").alias("convoy_id")).agg(
        F.array_sort(F.collect_list("node")).alias("cars")
    )
    return groups.join(top.withColumnRenamed("component", "convoy_id"), "convoy_id").select(
        "convoy_id", "cars", "max_repeat_num"
    )


def convoy_membership(level_labels: DataFrame) -> DataFrame:
    """Per car in some convoy: ``n_convoys`` (one per level at most) and ``max_repeat_num``."""
    return level_labels.groupBy(F.col("node").alias("car_id")).agg(
        F.count(F.lit(1)).alias("n_convoys"), F.max("repeat_num").alias("max_repeat_num")
    )


def count_levels(pairs: DataFrame) -> DataFrame:
    """Per distinct ``repeat_num`` of ordered pairs: unordered ``n_pairs`` and distinct ``n_cars``."""
    return pairs.groupBy("repeat_num").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("n_pairs"),
        F.countDistinct("car_id1").alias("n_cars"),
    )
