"""Graph algorithms implemented as iterative joins. Edges have the columns ``source`` and ``target``.

Each iteration is materialized to shared storage. This truncates lineage, limits recomputation after an executor
failure to one iteration, and lets Spark choose join strategies from actual input sizes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from firmlake.operators.ordering import top_per_key
from firmlake.operators.skew import salted_join
from firmlake.sources.files import materialized, scratch_folder

_STEPS_PER_PRUNING = 8
# Keep two so that a chain with both "next" and "previous" links gets shortcuts in both directions.
_SHORTCUTS_PER_NODE = 2


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the start nodes, with its shortest path length as ``depth``.

    Each iteration relaxes the edges leaving the frontier and writes only the nodes whose depth improved. After k
    iterations all depths up to k are final, so those nodes and their incoming edges are pruned periodically. After the
    first pruning, each iteration also adds shortcut edges by pointer doubling, so a chain of "next page" links takes
    O(log n) iterations. Each shortcut represents a real path, so depths stay exact.
    """
    spark = start_nodes.sparkSession
    scratch_dir = scratch_folder(start_nodes.sparkSession)
    depth = col("depth")
    edges = materialized(
        edges.select("source", col("target").alias("node"), lit(1).alias("span"))
    )
    updates = start_nodes.select("node", lit(0).alias("depth")).distinct()
    schema, visited = updates.schema, updates.limit(0)
    shortcuts, doublings_left = None, 0
    for step in count():
        updates.write.parquet(f"{scratch_dir}/{step}")
        frontier = spark.read.schema(schema).parquet(f"{scratch_dir}/{step}")
        if frontier.isEmpty():
            return _min_depth_per_node(
                spark.read.schema(schema).parquet(f"{scratch_dir}/*")
            )
        visited = visited.union(frontier)
        if (step + 1) % _STEPS_PER_PRUNING == 0:
            edges = materialized(
                salted_join(
                    edges,
                    visited.filter(depth <= step),
                    ["node"],
                    ["source"],
                    "left_anti",
                )
            )
            visited = materialized(_min_depth_per_node(visited).filter(depth > step))
            if shortcuts is None:
                shortcuts = _limit_edges_per_node(edges)
                doublings_left = min(edges.count().bit_length() - 1, 24)
        if doublings_left > 0:
            shortcuts = _double_shortcuts(shortcuts)
            doublings_left = doublings_left - 1
            edges = edges.unionByName(shortcuts)
        expanded = edges.join(frontier.toDF("source", "depth"), "source").withColumn(
            "depth", depth + col("span")
        )
        depths = expanded.select("node", col("depth").alias("offer")).unionByName(
            visited, allowMissingColumns=True
        )
        best = depths.groupBy("node").agg(
            F.min("offer").alias("offer"), F.min("depth").alias("depth")
        )
        updates = best.filter(depth.isNull() | (col("offer") < depth)).select(
            "node", col("offer").alias("depth")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a ``component``, the id of a representative node connected to it.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node takes the label with the
    lowest hash among its own and its neighbours', which shrinks any graph by a constant factor, so a long chain
    needs only O(log n) iterations. Alternate iterations exclude the node's own label, which collapses a hub and
    all its leaves at once.
    """
    source, target = col("source"), col("target")
    mappings = []
    for step in count():
        undirected = edges.filter(source != target).select(
            least(source, target), greatest(source, target)
        )
        edges = materialized(undirected.toDF("source", "target").distinct())
        if edges.isEmpty():
            break
        pairs = [(source, target), (target, source)] + (
            [] if step % 2 else [(source, source), (target, target)]
        )
        candidates = edges.select(
            inline(array(*(struct(a.alias("node"), b.alias("name")) for a, b in pairs)))
        )
        min_hash_label = min_by("name", xxhash64("name", lit(step))).alias("component")
        mappings.append(materialized(candidates.groupBy("node").agg(min_hash_label)))
        edges = edges.withColumn("edge", xxhash64(source, target))
        for endpoint in ("source", "target"):
            edges = _relabel(edges, endpoint, mappings[-1], "edge")

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialized(_relabel(mapping, "component", labels, "node"))
    return labels.select("node", "component")


def _min_depth_per_node(depths: DataFrame) -> DataFrame:
    return depths.groupBy("node").agg(F.min("depth").alias("depth"))


def _limit_edges_per_node(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.filter(col("source") != col("node")).distinct()
    return materialized(
        top_per_key(distinct_edges, ["node"], [xxhash64("source")], _SHORTCUTS_PER_NODE)
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Join consecutive shortcuts into shortcuts of twice the span. All inputs must have the same span."""
    first_hop = shortcuts.select(col("node").alias("middle"), "source")
    second_hop = shortcuts.withColumnRenamed("source", "middle").withColumn(
        "span", col("span") * 2
    )
    return _limit_edges_per_node(
        salted_join(second_hop, first_hop, ["middle"], ["node"], "inner").drop("middle")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame, salt_col: str) -> DataFrame:
    """Replace the node ids in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = salted_join(df, lookup, [column], [salt_col])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
