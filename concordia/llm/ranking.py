"""The best rows for each of many queries, within a task and over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASKS = 1024


class Best:
    """The ``k`` best results of each query so far: highest scores from ``least`` up, ties to smaller ids."""

    def __init__(self, queries: int, k: int, least: int):
        self.k, self.least = k, least
        self.ids, self.scores = ([np.zeros(0, np.int64)] * queries for _ in range(2))
        self.worst = np.full(queries, least)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        hopeful = scores >= self.worst[query]
        ids, scores = np.concatenate([self.ids[query], ids[hopeful]]), np.concatenate([self.scores[query], scores[hopeful]])
        first = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[first], scores[first]
        if len(first) == self.k:
            self.worst[query] = scores[first[-1]]

    def columns(self, queries: np.ndarray) -> list[np.ndarray]:
        """Query id, found id and score of every result."""
        return [np.repeat(queries, [len(x) for x in self.ids]), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.ids, self.scores))]


def best_of_tasks(found: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """``found`` with a column rank, cut to the ``k`` first rows of each group.

    Each task brings a few rows for every group. They are ranked for about a
    thousand tasks at a time first, so no group meets in one place whole.
    """
    tasks = found.withColumn("_tasks", F.expr(f"spark_partition_id() div {TASKS}"))
    for places in ([group, "_tasks"], [group]):
        best = F.row_number().over(Window.partitionBy(*places).orderBy(*order))
        tasks = tasks.withColumn("rank", best).where(F.col("rank") <= k)
    return tasks.drop("_tasks")
