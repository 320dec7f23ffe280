"""Connected components and shortest paths in an undirected graph, given as an edge list with columns `a` and `b`.

Both algorithms contract the graph as they run, so a chain needs a number of iterations logarithmic
in its length. Every iteration is materialized, and nodes may have any degree.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.session import materialize, resolve_output_dir, run_together
from rosterflow.sinks.tables import BatchTable

# Nodes up to this degree can be contracted, which also shortens chains of double links.
_MAX_BRIDGED_NEIGHBOURS = 4

# Shortcuts and routes accumulate by union for this many iterations before they are compacted and materialized.
_PASSES_PER_REWRITE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an edge to another. A component's id is one of its nodes.

    Uses randomized contraction: each iteration draws a new pseudo-random node order, maps every node
    to the minimum of itself and its neighbours, and rewrites the edges between these representatives.
    """
    spark = edges.sparkSession
    # Use a table: a checkpoint would propagate the joins' size estimate, whose digit count triples every iteration.
    edge_table = BatchTable(
        spark, resolve_output_dir(spark, None, "edges"), edges.select("a", "b").schema
    )
    merges: list[Lookup] = []
    for seed in count():
        edge_table.replace(
            edges.filter("a != b")
            .selectExpr("least(a, b) as a", "greatest(a, b) as b")
            .distinct()
        )
        edge_table.discard_replaced()
        edges = edge_table.read()
        min_priority = F.min(
            F.least(_node_priority("a", seed), _node_priority("b", seed))
        )
        representatives = (
            _symmetrize_edges(edges)
            .groupBy(F.col("a").alias("node"))
            .agg(min_priority["node"].alias("component"))
        )
        merge = Lookup.of(representatives)
        if merge.row_count == 0:
            break
        merges.append(merge)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", merge), "b", merge)

    return _compose_merges(merges) if merges else merge.rows


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `node`, `distance` and nearest `source` for every reachable node. Ties go to the smallest source.

    `edges` needs a positive integer `length` column, and `sources` a `node` column. Each iteration
    relaxes the edges out of the frontier (the nodes whose routes just improved) until no route improves.
    Concurrently, chains are contracted into progressively longer shortcut edges. Shortcuts represent
    real paths, so they save iterations without changing the result. Each iteration writes only the
    routes it improves.
    """
    spark = edges.sparkSession
    arcs = core = materialize(_keep_shortest_edges(_symmetrize_edges(edges)))
    initial_route = F.struct(
        F.lit(0).cast("long").alias("distance"), F.col("node").alias("source")
    )
    frontier = Lookup.of(
        sources.select(
            F.col("node").alias("a"), initial_route.alias("route")
        ).distinct()
    )
    known = frontier.rows
    for seed in count():
        if frontier.row_count == 0:
            break
        frontier, contracted = run_together(
            spark,
            partial(_relax, known, frontier, arcs),
            partial(_contract_low_degree_nodes, core, seed),
        )
        known = known.union(frontier.rows)
        core = contracted.drop("is_shortcut")
        arcs = arcs.union(contracted.filter("is_shortcut").drop("is_shortcut"))
        if (seed + 1) % _PASSES_PER_REWRITE == 0:
            arcs = materialize(_keep_shortest_edges(arcs))
            known = materialize(_keep_shortest_routes(known))
    return _keep_shortest_routes(known).select(F.col("a").alias("node"), "route.*")


def _node_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) as (a, b)", *attribute_cols)


def _keep_shortest_edges(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("a", "b").agg(F.min("length").cast("long").alias("length"))


def _relabel_nodes(rows: DataFrame, node_col: str, merge: Lookup) -> DataFrame:
    """Replace each node in `node_col` with its component id. Nodes missing from `merge` are unchanged."""
    mapping = merge.view(lambda df: df.toDF(node_col, "_new_name"))
    joined = lookup_join(rows, mapping, [node_col], rows.columns, "left")
    return joined.withColumn(node_col, F.coalesce("_new_name", node_col)).select(
        *rows.columns
    )


def _compose_merges(merges: list[Lookup]) -> DataFrame:
    """Map each node of the first merge to its final component by applying all later merges.

    Later merges are smaller, so they are composed in reverse: each large merge is shuffled only twice,
    and those small enough to broadcast are applied in a single pass.
    """
    later_merges: list[Lookup] = []
    for merge in reversed(merges):
        if merge.fits_broadcast() and merge is not merges[0]:
            later_merges.insert(0, merge)
            continue
        assignments = merge.rows
        for later_merge in later_merges:
            assignments = _relabel_nodes(assignments, "component", later_merge)
        later_merges = [Lookup.of(assignments)]
    return later_merges[0].rows


def _relax(known: DataFrame, frontier: Lookup, arcs: DataFrame) -> Lookup:
    """Relax the frontier's edges and return the routes, keyed by `a`, that strictly improve on all `known` ones."""
    outgoing = lookup_join(arcs, frontier, ["a"], ["b"])
    route = F.struct(
        (F.col("route.distance") + F.col("length")).alias("distance"), "route.source"
    )
    candidates = Lookup.of(
        _keep_shortest_routes(
            outgoing.select(F.col("b").alias("a"), route.alias("route"))
        )
    )
    existing_routes = candidates.sift(known, ["a"]).toDF("node", "rival")
    return Lookup.of(
        candidates.rows.join(
            existing_routes, F.expr("a = node and rival <= route"), "anti"
        )
    )


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("a").agg(F.min("route").alias("route"))


def _contract_low_degree_nodes(core: DataFrame, seed: int) -> DataFrame:
    """Remove an independent set of low-degree nodes and connect their neighbours with shortcut edges."""
    # One neighbour over the limit disqualifies a node, so Spark can drop a hub's remaining edges before the shuffle.
    neighbour_rank = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    adjacency = (
        core.withColumn("place", neighbour_rank)
        .filter(F.col("place") <= _MAX_BRIDGED_NEIGHBOURS + 1)
        .groupBy("a")
        .agg(
            F.min(_node_priority("b", seed)).alias("first"),
            F.collect_list(F.struct("b", "length")).alias("arcs"),
        )
    )
    removed_nodes = adjacency.filter(
        (F.size("arcs") <= _MAX_BRIDGED_NEIGHBOURS)
        & (_node_priority("a", seed) < F.col("first"))
    )
    arc_pairs = (
        removed_nodes.withColumn("x", F.explode("arcs"))
        .withColumn("y", F.explode("arcs"))
        .filter("x.b <= y.b")
    )
    # A zero-length edge is a tombstone for the real edge between a removed node and its neighbour.
    edge_updates = arc_pairs.selectExpr(
        "if(x = y, a, x.b) as a",
        "y.b",
        "if(x = y, 0L, x.length + y.length) as length",
        "true as is_shortcut",
    )
    combined = core.withColumn("is_shortcut", F.lit(False)).union(
        _symmetrize_edges(edge_updates)
    )
    shortest_edges = combined.groupBy("a", "b").agg(
        F.min("length").alias("length"), F.max("is_shortcut").alias("is_shortcut")
    )
    return materialize(shortest_edges.filter(F.col("length") > 0))
