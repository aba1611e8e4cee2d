"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.session import freeze


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label`` for every linked node but the smallest of each component, its label.

    Works in rounds, each of which hangs every node's larger neighbours under its smallest neighbour
    and then every node's smaller neighbours under the smallest of them. The links of a round number
    no more than those before it, and the rounds grow with the logarithm of the components' size.
    A node with very many links costs counters and a skewed join, never a list in one task.
    """
    links = freeze(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        larger = (both.join(smallest, "high").where("low > high")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        links = freeze(smaller.select("link.*").where("high <> low").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("label"))
