"""Graph algorithms implemented as iterative joins. Intermediate results are materialized in the shared folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweir.operators.joins import fits_broadcast, skew_join
from coinweir.workspace import checkpoint, stage

_ITEMS_PER_BLOCK = 32
_PASSES_PER_CHECKPOINT = 4


def co_occurrences(baskets: DataFrame) -> DataFrame:
    """Return each co-occurring item pair ``a`` < ``b`` with the total ``weight`` of the baskets containing both.

    ``baskets`` has a sorted array of distinct ``items`` and a ``weight``. There is no self-join:
    pairs are generated from each row's array and partially aggregated in the same task, so an item in every
    basket causes no skew. Identical arrays are merged first, and long ones are split into blocks
    that are distributed across tasks.
    """
    block_starts = F.sequence(
        F.lit(1), F.array_size("items") - 1, F.lit(_ITEMS_PER_BLOCK)
    )
    blocks = (
        baskets.filter(F.array_size("items") > 1)
        .withColumn("first", F.explode(block_starts))
        .groupBy("items", "first")
        .agg(F.sum("weight").alias("weight"))
    )
    subsequent_items = F.slice(
        "items", F.col("first") + F.col("offset") + 1, F.array_size("items")
    )
    return (
        blocks.select(
            "*",
            F.posexplode(F.slice("items", F.col("first"), _ITEMS_PER_BLOCK)).alias(
                "offset", "a"
            ),
        )
        .withColumn("b", F.explode(subsequent_items))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )


def _neighbour_counts(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each ``kind`` of node, count the other nodes that share a basket with it.

    Nodes of the same kind belong to the same baskets, so one representative is used per kind. Its largest
    basket is counted by size alone, and only its other baskets are joined to find additional kinds.
    """
    representatives = nodes.groupBy("kind", "largest").agg(
        F.min("node").alias("node"), F.count("*").alias("alike")
    )
    memberships = stage(
        skew_join(members.select("basket", "node"), representatives, ["node"]), "kinds"
    )
    neighbours = memberships.selectExpr("basket", "node AS other", "alike")
    pairs = skew_join(
        memberships.filter("basket <> largest.basket").drop("node", "alike"),
        neighbours,
        ["basket"],
    )
    candidates = pairs.select("kind", "largest.basket", "other", "alike").distinct()
    not_in_largest = skew_join(
        candidates, neighbours.drop("alike"), ["basket", "other"], "left_anti"
    ).select("kind", "alike")
    in_largest = representatives.selectExpr("kind", "largest.size - 1 AS alike")
    return (
        in_largest.unionByName(not_in_largest)
        .groupBy("kind")
        .agg(F.sum("alike").alias("neighbour_count"))
    )


def page_rank(baskets: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank from uniform scores on the item co-occurrence graph, with edges weighted by basket ``weight``.

    ``baskets`` is as for :func:`co_occurrences`. Returns each non-isolated ``node`` with its ``neighbour_count``,
    ``link_weight`` and ``score``. Edges are never materialized: a node receives a basket's total outflow minus
    its own contribution, so each iteration is linear in the number of basket memberships. If the nodes fit the
    broadcast limit, the scores are broadcast and the memberships aren't reshuffled.
    """
    merged = (
        baskets.filter(F.array_size("items") > 1)
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )
    indexed = merged.selectExpr(
        "*", "monotonically_increasing_id() AS basket", "array_size(items) AS size"
    )
    members = stage(
        indexed.selectExpr("basket", "size", "weight", "explode(items) AS node"),
        "members",
    )
    # A 128-bit fingerprint of the set of baskets a node belongs to.
    fingerprint = F.concat_ws(
        " ", *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    link_weight = F.sum(F.col("weight") * (F.col("size") - 1)).alias("link_weight")
    largest_basket = F.max(F.struct("size", "basket")).alias("largest")
    nodes = stage(
        members.groupBy("node").agg(
            link_weight, fingerprint.alias("kind"), largest_basket
        ),
        "nodes",
    )

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", "link_weight", F.lit(uniform_score).alias("score"))
    can_broadcast = fits_broadcast(scores)
    entries = (
        members.repartition("basket").sortWithinPartitions("basket").persist()
        if can_broadcast
        else members
    )
    inflow = F.col("weight") * (
        F.sum("outflow").over(Window.partitionBy("basket")) - F.col("outflow")
    )
    score = ((1 - damping) * uniform_score + damping * F.sum("inflow")).alias("score")
    try:
        for remaining in reversed(range(iterations)):
            outflows = scores.selectExpr("node", "score / link_weight AS outflow")
            joined = (
                entries.join(F.broadcast(outflows), "node")
                if can_broadcast
                else skew_join(entries, outflows, ["node"])
            )
            scores = (
                joined.withColumn("inflow", inflow)
                .groupBy("node")
                .agg(link_weight, score)
            )
            if remaining % _PASSES_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
    finally:
        entries.unpersist()
    degrees = skew_join(
        nodes.select("node", "kind"), _neighbour_counts(members, nodes), ["kind"]
    )
    return degrees.drop("kind").join(scores, "node")


def _extend_walks(walks: DataFrame, parent_walks: DataFrame) -> DataFrame:
    """Extend each walk with the parent walk that starts at its end node (one pointer-jumping step)."""
    next_walks = parent_walks.selectExpr(
        "id AS reached",
        "reached AS next_reached",
        "depth AS next_depth",
        "at_root AS next_at_root",
    )
    return skew_join(walks, next_walks, ["reached"]).selectExpr(
        "id",
        "next_reached AS reached",
        "depth + next_depth AS depth",
        "next_at_root AS at_root",
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each ``id``'s ``root`` and ``depth`` by following ``parent`` links; both are null if it reaches a cycle.

    A root has a null parent, and every other parent must be an ``id``. Pointer jumping doubles the walk length
    each iteration, so a chain of a million nodes takes twenty. Only parents are iterated; leaves need one final
    hop. If an iteration resolves no walk to a root, the remaining walks can never reach one.
    """
    walks = nodes.selectExpr(
        "id",
        "coalesce(parent, id) AS reached",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS at_root",
    )
    parents = stage(
        walks.join(walks.selectExpr("reached AS id").distinct(), "id", "left_semi"),
        "walks",
    )
    prev_unresolved_count = None
    unresolved_count = parents.filter("NOT at_root").count()
    while unresolved_count not in (0, prev_unresolved_count):
        parents = stage(
            parents.filter("at_root").unionByName(
                _extend_walks(parents.filter("NOT at_root"), parents)
            ),
            "walks",
        )
        prev_unresolved_count = unresolved_count
        unresolved_count = parents.filter("NOT at_root").count()
    return _extend_walks(walks, parents).selectExpr(
        "id", "if(at_root, reached, NULL) AS root", "if(at_root, depth, NULL) AS depth"
    )


def _with_min_neighbour(edges: DataFrame, endpoint_column: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_column)).agg(
        F.min("low").alias("least")
    )
    return skew_join(edges, min_neighbours, [endpoint_column], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_leaf)")
    nodes = endpoints.groupBy("id").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter("is_leaf AND degree > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the edge list (``a``, ``b``) to the minimum id of its ``component``; that id has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, long chains shrink geometrically,
    and no step collects all of a node's neighbours in one task.
    """
    edges = stage(
        links.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        small_star = _with_min_neighbour(large_star, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        edges = stage(small_star.distinct(), "edges")
    return edges.selectExpr("high AS id", "low AS component")
