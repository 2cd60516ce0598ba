"""A regression tree for each group of a table, all groups fitted together.

The trees are those of :func:`aquifer.models.tree.fit_tree`: variance impurity, values cut at sampled quantiles. A level of
all trees is grown from one pass over the rows, so the number of Spark jobs does not depend on the number of groups,
and a group may hold much of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifer.session import stage

MAX_BINS = 32
#: Rows of a group from which its cut points are taken, as Spark ML does for one tree.
SAMPLED_ROWS = 10_000
_SHARES = 1 << 30


def cut_points(values: np.ndarray, bins: int = MAX_BINS) -> list[float]:
    """At most ``bins - 1`` values that cut the sorted ``values`` into about equal parts, each halfway between two neighbours."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < bins:
        return middles.tolist()
    upto = np.cumsum(counts).tolist()
    stride = target = len(values) / bins
    found = []
    for middle, before, after in zip(middles.tolist(), upto, upto[1:]):
        if abs(before - target) < abs(after - target):
            found.append(middle)
            target += stride
    return found


@dataclass
class GroupTrees:
    """Fitted trees: ``groups`` has a row per group with its cut points, ``levels`` the splits of each level by group and node."""

    group: str
    features: list[str]
    groups: DataFrame
    levels: list[DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, and ``train_rows`` and ``train_mean`` of the row's group; rows of unknown groups are left out."""
        scored = self._descend(self._binned(df))
        return scored.withColumn("prediction", F.coalesce("prediction", "train_mean")).drop("bins", "node")

    def _binned(self, df: DataFrame) -> DataFrame:
        """Add ``bins``: for each feature the number of cut points below its value, by binary search."""
        # One row per group, a few kilobytes each.
        rows = df.join(F.broadcast(self.groups), self.group)
        steps = F.array(*[F.lit(MAX_BINS >> k) for k in range(1, MAX_BINS.bit_length())])

        def place(value: Column, feature: Column) -> Column:
            cuts = F.get("cuts", feature)
            return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) < value, step).otherwise(0))

        values = F.array(*[F.col(c).cast("double") for c in self.features])
        return rows.withColumn("bins", F.transform(values, place).cast("array<tinyint>")).drop("cuts")

    def _descend(self, binned: DataFrame) -> DataFrame:
        """Add the ``node`` that a row reaches (null behind a leaf) and the ``prediction`` there."""
        rows = binned.withColumns({"node": F.lit(1), "prediction": F.lit(None).cast("double")})
        right = F.get("bins", F.col("feature")) > F.col("bin")
        for splits in self.levels:
            rows = rows.join(F.broadcast(splits), [self.group, "node"], "left").withColumns({
                "node": F.when(right, 2 * F.col("node") + 1).when(~right, 2 * F.col("node")),
                "prediction": F.when(right, F.col("right_mean")).when(~right, F.col("left_mean")).otherwise(F.col("prediction")),
            }).drop("feature", "bin", "left_mean", "right_mean")
        return rows


def fit_group_trees(training: DataFrame, group: str, features: list[str], label: str, max_depth: int = 5) -> GroupTrees:
    """Fit a tree of ``label`` for every ``group`` on its rows, which have all features and the label."""
    rows = training.select(group, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("label"))
    sizes = stage(rows.groupBy(group).agg(F.count(F.lit(1)).alias("train_rows"), F.avg("label").alias("train_mean")), "sizes")
    share = F.pmod(F.xxhash64(*features, "label"), F.lit(_SHARES)) * F.col("train_rows")
    sample = rows.join(F.broadcast(sizes), group).where((F.col("train_rows") <= SAMPLED_ROWS) | (share < SAMPLED_ROWS * _SHARES))

    def cuts_of_group(sampled: pd.DataFrame) -> pd.DataFrame:
        cuts = [cut_points(sampled[c].to_numpy()) for c in features]
        padded = [c + [float("inf")] * (MAX_BINS - 1 - len(c)) for c in cuts]
        return pd.DataFrame({group: [sampled[group].iloc[0]], "cuts": [padded]})

    kind = training.schema[group].dataType.simpleString()
    cuts = sample.select(group, *features).groupBy(group).applyInPandas(cuts_of_group, f"{group} {kind}, cuts array<array<double>>")
    trees = GroupTrees(group, features, stage(sizes.join(cuts, group), "cuts"), [])
    # Rows of a group lie together, so that a task adds up few groups; a large group is spread over several tasks.
    binned = stage(trees._binned(rows).select(group, "bins", "label").hint("rebalance", group), "binned")
    for _ in range(max_depth):
        reached = trees._descend(binned).where(F.col("node").isNotNull())
        trees.levels.append(stage(_best_splits(reached, group), "splits"))
    return trees


def _best_splits(reached: DataFrame, group: str) -> DataFrame:
    """The split of each node that lowers the variance of its rows most, with the mean label on both sides."""
    node = [group, "node"]
    bins = reached.select(*node, "label", F.posexplode("bins").alias("feature", "bin")).groupBy(*node, "feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("s"), F.sum(F.col("label") * F.col("label")).alias("q")
    )
    whole = Window.partitionBy(*node, "feature")
    upto = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    sums = bins.select(*node, "feature", "bin", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in "nsq" for name, w in (("all", whole), ("left", upto))])
    sums = sums.withColumns({f"{c}_right": F.col(f"{c}_all") - F.col(f"{c}_left") for c in "nsq"}).where("n_right > 0")

    def variance(side: str) -> Column:
        n, s, q = (F.col(f"{c}_{side}") for c in "nsq")
        return (q - s * s / n) / n

    weighted = [F.col(f"n_{side}") / F.col("n_all") * variance(side) for side in ("left", "right")]
    split = F.struct("feature", "bin", (F.col("s_left") / F.col("n_left")).alias("left_mean"), (F.col("s_right") / F.col("n_right")).alias("right_mean"))
    # Of equally good splits the first feature's lowest counts.
    order = F.struct("gain", -F.col("feature"), -F.col("bin"))
    gains = sums.withColumn("gain", variance("all") - weighted[0] - weighted[1]).where("gain > 0")
    return gains.groupBy(*node).agg(F.max_by(split, order).alias("best")).select(*node, "best.*")
