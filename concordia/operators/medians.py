"""Exact medians of large groups without sorting any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1000


def positive_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of the positive finite numbers in ``value``; with an even count the mean of the two in the middle.

    Values are first counted in narrow ranges on a logarithmic scale. Only the range
    that holds a middle place is looked at in detail, as counts of distinct values.
    """
    step = F.floor(F.log(value) * STEPS)
    ranges = values.groupBy(*keys, step.alias("_range")).agg(F.count("*").alias("_n"))
    upto, whole = Window.partitionBy(*keys).orderBy("_range"), Window.partitionBy(*keys)
    placed = ranges.select(*keys, "_range", F.sum("_n").over(upto).alias("_end"), "_n", F.sum("_n").over(whole).alias("_all"))
    middle = placed.select("*", F.explode(F.array_distinct(F.array(F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")))).alias("_place"))
    middle = middle.where((F.col("_place") <= F.col("_end")) & (F.col("_place") > F.col("_end") - F.col("_n"))).select(*keys, "_range", (F.col("_place") - F.col("_end") + F.col("_n")).alias("_place"))
    counts = values.withColumn("_range", step).join(middle.select(*keys, "_range").distinct(), [*keys, "_range"], "left_semi").groupBy(*keys, "_range", value).agg(F.count("*").alias("_n"))
    within = Window.partitionBy(*keys, "_range").orderBy(value)
    ends = counts.select(*keys, "_range", value, "_n", F.sum("_n").over(within).alias("_end"))
    found = ends.join(middle, [*keys, "_range"]).where((F.col("_place") <= F.col("_end")) & (F.col("_place") > F.col("_end") - F.col("_n")))
    return found.groupBy(*keys).agg(F.avg(value).alias("median"))
