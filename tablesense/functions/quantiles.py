"""Exact quantiles (linear interpolation at position q * (n - 1)) that scale.

Spark's ``percentile`` keeps a value -> count map per group in the final aggregate, so one
task holds every distinct value of a column: fine for small groups, not for an id column with
billions of values. ``exact_quantiles`` first counts the values per group. Groups up to
``direct_limit`` values use ``percentile`` directly. Of larger groups, equal values are counted
first, so that frequent ones take one row each. The different values are cut into buckets at
approximate quantiles (``percentile_approx``); the rows counted in each bucket give its first
rank (a small prefix sum per group), and only buckets that contain a wanted rank are put in
order. Each holds about ``rows_per_bucket`` different values, however often they occur, so no
task orders a whole column, and the answer is the same as ``percentile``'s.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesense import session
from tablesense.session import stored

# Boundary tables up to this many entries are broadcast; larger ones are shuffled.
BROADCAST_LIMIT = 2_000_000


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    direct_limit: int = 500_000, rows_per_bucket: int = 500_000,
                    max_buckets: int = 20_000) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group of a long table (nulls ignored).

    Returns ``(*keys, q0, q1, ...)`` as doubles, one column per probability.
    """
    keys = list(keys)
    names = [f"q{i}" for i in range(len(probs))]
    vals = long.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    sizes = session.stored(vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "group-sizes")    # most steps ask for them
    big = sizes.where(F.col("_n") > direct_limit)
    info = sizes.agg(F.count_if(F.col("_n") > direct_limit).alias("groups"), F.count(F.lit(1)).alias("all"), F.max("_n").alias("mx")).first()
    small_vals = vals.join(big.select(*keys), keys, "left_anti") if info["groups"] else vals
    direct = small_vals.groupBy(*keys).agg(
        F.percentile("_x", F.array(*[F.lit(float(p)) for p in probs])).alias("_qs"))
    direct = direct.select(*keys, *[F.col("_qs")[i].cast("double").alias(n) for i, n in enumerate(names)])
    if not info["groups"]:
        return direct

    buckets = int(min(max_buckets, max(16, math.ceil(info["mx"] / rows_per_bucket))))
    fractions = [i / buckets for i in range(1, buckets)]
    few = info["groups"] * buckets <= BROADCAST_LIMIT
    # Stored, as the bounds, the bucket sizes and the ranks are all drawn from it.
    values = stored(vals.join(F.broadcast(big.select(*keys)) if few else big.select(*keys), keys, "left_semi")
                    .groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_times")), "counted-values")
    bounds = session.stored(values.groupBy(*keys).agg(F.percentile_approx("_x", fractions, max(10000, 10 * buckets)).alias("_bounds")), "bounds")
    tagged = values.join(F.broadcast(bounds) if few else bounds, keys).withColumn(
        "_b", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_x")))).drop("_bounds")
    counts = tagged.groupBy(*keys, "_b").agg(F.sum("_times").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).join(big, keys)
    # Wanted ranks (0-based): floor and ceil of q * (n - 1) for every probability.
    wanted = offsets.select(
        *keys, "_b", "_off", "_c", "_n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.floor(F.lit(float(p)) * (F.col("_n") - 1)).alias("_r"))
                            for i, p in enumerate(probs)]
                          + [F.struct(F.lit(i).alias("_i"), F.ceil(F.lit(float(p)) * (F.col("_n") - 1)).alias("_r"))
                             for i, p in enumerate(probs)])).alias("_w"))
    wanted = session.stored(wanted.where((F.col("_w._r") >= F.col("_off")) & (F.col("_w._r") < F.col("_off") + F.col("_c"))).select(
        *keys, "_b", "_off", F.col("_w._r").alias("_rank")), "wanted-ranks")
    need = wanted.select(*keys, "_b", "_off").distinct()
    upto = F.sum("_times").over(Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = tagged.join(need, [*keys, "_b"]).withColumn("_end", F.col("_off") + upto).drop("_off")
    picked = ranked.join(wanted.select(*keys, "_b", "_rank").distinct(), [*keys, "_b"]).where(
        (F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_times"))).select(*keys, "_rank", "_x")
    interp = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.max(F.when(F.col("_rank") == F.floor(pos), F.col("_x")))
        hi = F.max(F.when(F.col("_rank") == F.ceil(pos), F.col("_x")))
        interp.append((lo, hi, pos))
    joined = picked.join(big, keys).groupBy(*keys, "_n").agg(
        *[lo.alias(f"_lo{i}") for i, (lo, _hi, _pos) in enumerate(interp)],
        *[hi.alias(f"_hi{i}") for i, (_lo, hi, _pos) in enumerate(interp)])
    out = joined.select(*keys, *[(F.col(f"_lo{i}") + (F.lit(float(p)) * (F.col("_n") - 1)
                                                       - F.floor(F.lit(float(p)) * (F.col("_n") - 1)))
                                  * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(n)
                                 for i, (p, n) in enumerate(zip(probs, names))])
    return direct.unionByName(out) if info["all"] > info["groups"] else out
