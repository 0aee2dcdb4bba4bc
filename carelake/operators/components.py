"""Connected components of a graph given as a table of links.

Two steps alternate: every node hands its larger neighbours to the smallest
node it sees, then its smaller ones.  Chains shrink by half at a time, so the
number of rounds grows with the logarithm of their length, and each step is a
join with an aggregate, so a node with very many links forms no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored


def component_roots(links: DataFrame, folder: str) -> DataFrame:
    """Smallest member of the component of every linked ``id``: (id, root), without the roots themselves.

    ``links`` has two columns of ids.  Each round is written under ``folder``.
    """
    a, b = links.columns
    turn = lambda high, low: links_now.select(F.col(high).alias("id"), F.col(low).alias("other"))
    links_now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct()
    links_now, before, round_no = stored(links_now, f"{folder}/0"), None, 0
    while True:
        seen = links_now.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links_now
        before, round_no = seen, round_no + 1
        both = turn("id", "root").union(turn("root", "id"))
        least = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("least"))
        links_now = stored(both.join(least, "id").where("other > id").select(F.col("other").alias("id"), F.col("least").alias("root")).distinct(),
                           f"{folder}/{round_no}-larger")
        least = links_now.groupBy("id").agg(F.min("root").alias("least"))
        moved = links_now.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links_now = stored(moved.union(least).distinct(), f"{folder}/{round_no}-smaller")
