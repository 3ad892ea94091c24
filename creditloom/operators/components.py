"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration
merges every node into the neighbour with the lowest hash. This shrinks any graph by a constant factor,
so chains converge in O(log n) iterations, and high-degree nodes are only aggregated or looked up.
"""

from pyspark.sql import DataFrame

from creditloom.observing import measured
from creditloom.operators.relational import aggregate, join_lookup
from creditloom.scratch import materialise

# Target partition size. The partition count shrinks with the graph, down to the number of cores.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as ``component``.

    Self-loops are ignored.
    """
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    edges, metrics = measured(materialise, _normalise_edges(edges), edges="count(*)")
    merge_maps = []
    while metrics["edges"]:
        num_partitions = max(num_cores, metrics["edges"] // EDGES_PER_TASK)
        merge_map = materialise(
            _select_merge_targets(edges, seed=len(merge_maps)).coalesce(num_partitions)
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            endpoint_map = merge_map.withColumnRenamed("node", endpoint)
            edges = join_lookup(edges, endpoint_map, [endpoint], "inner").selectExpr(
                f"target AS {endpoint}", other_endpoint
            )
        edges, metrics = measured(
            materialise,
            _normalise_edges(edges).coalesce(num_partitions),
            edges="count(*)",
        )
        merge_maps.append(merge_map)

    labels = edges.selectExpr("a AS node", "b AS component")
    for merge_map in reversed(merge_maps):
        labelled = join_lookup(
            merge_map, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = labelled.selectExpr("node", "coalesce(component, target) AS component")
    return materialise(labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return aggregate(
        neighbours, ["node"], target=f"min_by(neighbour, xxhash64(neighbour, {seed}))"
    )
