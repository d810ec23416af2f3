"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.llm.storage import stored


def _hang_on_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger (``upward``) or smaller neighbours to the
    smallest node among the neighbours and itself."""
    ways = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        ways = ways.where("b < a")
    least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = ways.where("b > a") if upward else ways
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not upward:
        hung = hung.union(least.select("a", F.col("m").alias("b")))
    return hung.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (columns ``a``, ``b``) that has a smaller
    one in its component, that component's smallest node: ``a``, ``b``.

    Alternating both directions of re-linking to the smallest neighbour ends
    with one star per component after a number of passes that grows with the
    logarithm of the longest chain. Each pass is stored in the shared folder.
    Without links the result is empty.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        links = stored(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
