"""Connected components of a table of links, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import stored


def _hang(links: DataFrame) -> DataFrame:
    """Links ``a, b`` beside ``least``, the smallest neighbour of ``a`` or ``a`` itself; moved once, by ``a``."""
    least = F.min("b").over(Window.partitionBy("a"))
    return links.repartition("a").distinct().withColumn("least", F.least("a", least))


def _pairs(left: str, right: str, *pairs: tuple) -> F.Column:
    """Several rows ``left, right`` made of one."""
    return F.inline(F.array(*[F.struct(F.col(a).alias(left), F.expr(b).alias(right)) for a, b in pairs]))


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end ``a`` has a single ``b``, which has no smaller neighbour itself."""
    ends = links.select(_pairs("id", "smaller", ("a", "b"), ("b", "cast(null as long)")))
    known = F.count("smaller")
    nodes = ends.groupBy("id").agg(
        (F.min("smaller") < F.max("smaller")).alias("several"), ((known > 0) & (known < F.count("*"))).alias("between")
    )
    return nodes.where("several or between").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id of ``links (a, b)``, where ``component`` is its smallest reachable id.

    Alternates two steps until only stars are left: hang each node's larger neighbours on its
    smallest one, then its smaller neighbours.  Nodes never gather their neighbours as a list, and
    each round is written to the shared folder.  Links from an id to itself are dropped.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not _are_stars(links):
        up = _hang(links.select(_pairs("a", "b", ("a", "b"), ("b", "a")))).where("b > a")
        up = up.select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(_hang(up).select(_pairs("a", "b", ("a", "least"), ("b", "least"))).where("a != b").distinct(), "components")
    return links.select(_pairs("id", "component", ("a", "b"), ("b", "b"))).distinct()
