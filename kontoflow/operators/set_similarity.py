"""All pairs of similar sets, exactly, without comparing every set with every other.

Two sets whose intersection is at least a share ``s`` of their union must meet
early if both are put in one order: among the first ``n - ceil(s * n) + 1`` of
``n`` elements each. In order of rarity, these are elements that few sets
hold. So:

1. Count the sets that hold each element. Elements of a single set can match
   nothing; they are dropped, but keep their places at the front.
2. Index the remaining first elements of each set, and pair the sets that share
   one, unless their sizes alone rule the similarity out.
3. Intersect the full sets of the pairs that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.session import stored


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of similar sets, with their ``similarity``.

    ``sets`` has a unique, orderable ``id`` and ``elements``, an array of
    distinct values. The similarity is the size of the intersection divided by
    that of the union, an exact ratio. Empty sets are similar to nothing.
    """
    sets = stored(sets.select("id", "elements", F.size("elements").alias("n")).where("n > 0"), "sets")
    held = sets.select("id", "n", F.explode("elements").alias("element"))
    frequency = held.groupBy("element").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    # The small number keeps shares such as 0.8 * 5 from being rounded up past 4.
    first = F.col("n") - F.ceil(F.col("n") * min_similarity - 1e-9) + 1
    front = (
        held.join(frequency, "element")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "element"))).alias("shared"))
        .withColumn("places", first.cast("int") - (F.col("n") - F.size("shared")))
        .where("places > 0")
        .select("id", "n", F.explode(F.slice("shared.element", F.lit(1), F.col("places"))).alias("element"))
    )
    front = stored(front, "rare-elements")
    side = lambda name: front.select("element", F.col("id").alias(name), F.col("n").alias(f"n_{name}"))
    fits = (F.col("a") < F.col("b")) & (
        F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * min_similarity - 1e-9
    )
    pairs = side("a").join(side("b"), "element").where(fits).select("a", "b").distinct()
    full = lambda name: sets.select(F.col("id").alias(name), F.col("elements").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    compared = pairs.join(full("a"), "a").join(full("b"), "b").select(
        "a", "b", (both / (F.size("set_a") + F.size("set_b") - both)).alias("similarity")
    )
    return compared.where(F.col("similarity") >= min_similarity)
