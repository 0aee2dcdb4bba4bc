"""Connected components of a graph held as a table of links.

Alternating large-star and small-star steps (joins and aggregations over the
links) move every link towards the smallest node of its component, until each
node links straight to it.  The links stay in Spark throughout, and the joins
are merge joins: a stored table of links is far smaller than its rows, and each
one that Spark took as small enough to broadcast would pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum, to see when nothing changes any more."""
    return tuple(links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")), F.lit(0))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of equal type, in either order and with repeats
    allowed; null ends and self-links are ignored.  Returns ``node`` and
    ``root`` for every node except the roots themselves.
    """
    a, b = links.columns
    now = scratch.store(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    seen = _fingerprint(now)
    while seen[0]:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least.hint("merge"), "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        large = scratch.store(large)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(least.hint("merge"), "node")
            .where(F.col("root") != F.col("least"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least)
            .distinct()
        )
        small = scratch.store(small)
        scratch.drop(large)
        scratch.drop(now)
        now, before, seen = small, seen, _fingerprint(small)
        if seen == before:
            break
    return now
