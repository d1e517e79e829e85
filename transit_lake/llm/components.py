"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many links (a few MB) are handled by one task: shuffling them would only add small files.
ONE_TASK_LINKS = 1 << 18


def _both_ways(links: DataFrame) -> DataFrame:
    """Every link (a, b) and its reverse."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.select(F.explode(ends).alias("link")).select("link.*")


def _with_lowest(links: DataFrame, few: bool) -> DataFrame:
    """Every link (a, b) with ``low``, the smallest id among a and its neighbours."""
    stars = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return links.join(F.broadcast(stars) if few else stars, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b); the component is its smallest id.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Each step keeps the components, shrinks the
    distance to the smallest id by a constant factor and never holds more links than before, so
    a long chain or a hub with millions of links costs a few rounds of grouping and joining.
    Rows with a null end are ignored. Each round is checkpointed in the session's shared folder.
    """
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    few, state = links.count() <= ONE_TASK_LINKS, None
    while True:
        both = _both_ways(links.coalesce(1) if few else links)
        large = (
            _with_lowest(both, few)
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        small = (
            _with_lowest(large, few)
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")
            .where("a <> b")
            .distinct()
        )
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
