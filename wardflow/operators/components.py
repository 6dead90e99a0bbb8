"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.keyed import lookup
from wardflow.sources.scratch import release, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component to each node that ``edges`` (``node``, ``neighbour``) links to another node.

    Returns ``node`` and ``component``, where ``component`` is an arbitrary node of that component.
    Each iteration labels every node with the top-ranked of itself and its neighbours, then
    contracts the graph by label. The graph shrinks geometrically, regardless of its diameter, until
    no edges remain.
    """
    edges = store(_normalize_edges(edges))
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges.isEmpty():
        labels = store(_select_representatives(edges, len(label_mappings)))
        label_mappings.append(labels)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", labels), "neighbour", labels
        )
        previous_edges = edges
        edges = store(_normalize_edges(contracted))
        release(previous_edges)
    release(edges)

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        components = _relabel_nodes(labels, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = ("node", "neighbour")
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    ordered = non_loop_edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return ordered.distinct()


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the top-ranked candidate among itself and its neighbours.

    The first iteration ranks by id, which collapses a star centred on its smallest node in one step.
    Later iterations rank by a reseeded hash, so the id order of a long chain cannot slow convergence.
    """
    endpoints = F.array("node", "neighbour")
    candidates = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    )
    candidates = candidates.select("node", F.explode("ends").alias("offer"))
    rank = F.xxhash64("offer", F.lit(iteration)) if iteration else F.col("offer")
    return candidates.groupBy("node").agg(F.min_by("offer", rank).alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
