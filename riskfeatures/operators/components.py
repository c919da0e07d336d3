"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.session import shared_dir


BUSY_SHARE = 1000  # a node is busy when it holds more than one in so many edges


def _with_lowest(edges: DataFrame, count: int) -> DataFrame:
    """Each edge ``(u, v)`` of about ``count`` beside ``low``, the smallest neighbour of ``u``.

    The minimum is combined map-side.  To join it back, the edges of a node would all move to one task,
    so those of busy nodes stay where they are: there can be no more than ``BUSY_SHARE`` such nodes
    for every ``count`` edges, and their minimums are broadcast.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("degree"))
    busy = lowest.where(F.col("degree") > max(count // BUSY_SHARE, BUSY_SHARE)).select("u", F.col("low").alias("busy_low"))
    marked = edges.join(F.broadcast(busy), "u", "left")
    others = marked.where("busy_low IS NULL").select("u", "v").join(lowest.select("u", "low"), "u")
    return marked.where("busy_low IS NOT NULL").select("u", "v", F.col("busy_low").alias("low")).unionByName(others)


def _relink_larger(edges: DataFrame, count: int) -> DataFrame:
    """Every node hands the neighbours above it to the smallest node it knows, itself included."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_lowest(both, count).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _relink_smaller(edges: DataFrame, count: int) -> DataFrame:
    """Every node links itself and the neighbours below it to the smallest of them."""
    known = _with_lowest(edges, count)
    return known.select(
        F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
    ).select("e.*").where("u > v")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, for an undirected edge list ``(u, v)`` of longs.

    Alternates two local relinking steps until nothing changes; the edges then form stars
    around each component's smallest node.  Because roots are relinked along with their
    neighbours, the number of rounds grows with the logarithm of the longest chain.  Each
    round is checkpointed to the cluster's checkpoint folder, so a lost executor recomputes
    one round at most.  Edges with a null end are ignored; a node that is only linked to
    itself is its own component.  Returns ``(node, component)``.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("u", "v").where("u IS NOT NULL AND v IS NOT NULL").distinct().checkpoint()
    stars = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, count = None, edges.count()
    while True:
        stars = _relink_smaller(_relink_larger(stars, count), count).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u))")).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(stars.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
