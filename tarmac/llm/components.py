"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import settled, settled_alone

#: Tables of a round are written in one file for so many links, however many
#: partitions shuffles have: a round over few links costs few tasks.
LINKS_PER_FILE = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); linked nodes share a
    root, the smallest node reachable.

    In each round a node takes the smallest root among its neighbours and then
    that root's own root, so chains shorten by more than half. Rounds go on
    until nothing changes; each is written down before the next. ``links``
    is read more than once and should be a written table.
    """
    return settled_alone(lambda: _roots(links), "components")


def _roots(links: DataFrame) -> DataFrame:
    files = 1 + links.count() // LINKS_PER_FILE
    both = settled(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().coalesce(files), "links")
    roots = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("root")).coalesce(files), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        met = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        onward = roots.select(F.col("node").alias("next"), F.col("root").alias("end"))
        after = settled(met.join(onward, "next").select("node", F.col("end").alias("root"), (F.col("end") != F.col("root")).alias("moved"))
                        .coalesce(files), "roots")
        roots = after.select("node", "root")
        if not after.where("moved").head(1):
            return roots
