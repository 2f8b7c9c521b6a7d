"""Ratings of two sides that meet in matches, such as players and questions.

A side rated P beats one rated Q with chance 1 / (1 + 10^((Q - P) / 400)).  The ratings maximise the likelihood of all
matches with a normal prior on every rating.  That problem is convex.  The matches stay in blocks that hold every match
of a right key, so a block finds the best ratings of its right side for given ones of the left side.  Newton's method
with conjugate gradients then solves for the left side alone: a step sends each block the values of its left keys and
adds up one row per block and left key.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.session import work_dir
from roastline.sources.tables import stored

SCALE = math.log(10) / 400
BLOCK = 250_000


def _best_right(matches: pd.DataFrame, x: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The right side's best values against ``x`` per match, and each match's chance and weight there."""
    j, n, wins = matches["j"].to_numpy(), matches["n"].to_numpy(), matches["wins"].to_numpy()
    y = np.zeros(j.max() + 1)
    while True:
        chance = 1 / (1 + np.exp(y[j] - x))
        weight = n * chance * (1 - chance)
        step = (np.bincount(j, n * chance - wins) - prior * y) / (np.bincount(j, weight) + prior)
        # The last whole step squares an error that is small already.
        y += np.clip(step, -1.5, 1.5)
        if abs(step).max() < 1e-6:
            return y, chance, weight


def _against_right(prior: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Per left key of a block: its pull and stiffness at ``x``, and how the pull yields to a move by ``p``."""
    def run(matches: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        i, j = pd.Index(values["left"]).get_indexer(matches["left"]), matches["j"].to_numpy()
        x, p = values["x"].to_numpy()[i], values["p"].to_numpy()[i]
        _, chance, weight = _best_right(matches, x, prior)
        stiff = np.bincount(j, weight) + prior
        gap = p - (np.bincount(j, weight * p) / stiff)[j]
        sums = {"pull": matches["wins"].to_numpy() - matches["n"].to_numpy() * chance, "stiff": weight * (1 - weight / stiff[j]), "s": weight * gap}
        return pd.DataFrame({"left": values["left"], **{k: np.bincount(i, v, len(values)) for k, v in sums.items()}, "far": abs(gap).max()})
    return run


def _right_ratings(prior: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(matches: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        i = pd.Index(values["left"]).get_indexer(matches["left"])
        y, _, _ = _best_right(matches, values["x"].to_numpy()[i], prior)
        return pd.DataFrame({"block": matches["block"].iloc[0], "j": np.arange(len(y)), "y": y})
    return run


def _in_blocks(matches: DataFrame, near: Column) -> tuple[DataFrame, int]:
    """``matches`` with their ``block``, and the number of blocks.

    Rows that are equal in ``near`` share a block, unless they alone would fill one; then only a right key's rows do.
    """
    count = max(1, math.ceil(matches.count() / BLOCK))
    matches = matches.withColumn("near", near)
    large = matches.groupBy("near").count().where(F.col("count") > BLOCK).select("near", F.lit(True).alias("large"))
    key = F.when(F.col("large"), F.xxhash64("right")).otherwise(F.xxhash64("near"))
    return matches.join(F.broadcast(large), "near", "left").withColumn("block", F.pmod(key, F.lit(count)).cast("int")).drop("near", "large"), count


def rate(matches: DataFrame, mean: float = 1500.0, deviation: float = 350.0, error: float = 0.5, near: str = "right") -> tuple[DataFrame, DataFrame]:
    """(``left``, ``rating``) and (``right``, ``rating``) from ``matches``: ``left``, ``right``, ``n`` and the left side's ``wins``.

    One row per pair that met.  They are read several times, so store them if they are costly.  ``near`` names a part of
    the right key whose matches have many left keys in common; keeping these together means fewer rows to send.
    No rating is further than ``error`` from the exact solution: each row of the problem's matrix exceeds the rest of
    its row by the prior, so the largest entry of the gradient bounds the largest error.
    """
    folder = work_dir(matches.sparkSession, "ratings")
    prior = 1 / (deviation * SCALE) ** 2
    blocks, count = _in_blocks(matches.where("left is not null and right is not null"), F.col(near))
    by_right = Window.partitionBy("block").orderBy("right")
    held = (blocks.repartition(count, "block").withColumn("j", F.dense_rank().over(by_right) - 1)
            .select("block", "left", "j", F.col("n").cast("double").alias("n"), F.col("wins").cast("double").alias("wins")).persist())
    key = f"left {held.schema['left'].dataType.simpleString()}"

    def sent(values: DataFrame, p: Column) -> DataFrame:
        """Each left key's values, once per block that it has matches in."""
        return values.select(F.explode("blocks").alias("block"), "left", "x", p.alias("p"))

    def met(values: DataFrame, p: Column) -> DataFrame:
        return (held.groupBy("block").cogroup(sent(values, p).groupBy("block"))
                .applyInPandas(_against_right(prior), f"{key}, pull double, stiff double, s double, far double"))

    # A first guess from each left key's share of wins.
    x = stored(held.groupBy("left").agg(F.collect_set("block").alias("blocks"), F.log((F.sum("wins") + 1) / (F.sum("n") - F.sum("wins") + 1)).alias("x")),
               os.path.join(folder, "x"))
    turn = 0
    while True:
        at = os.path.join(folder, f"newton{turn}")
        sums = met(x, F.lit(0.0)).groupBy("left").agg(F.sum("pull").alias("pull"), (F.sum("stiff") + prior).alias("stiff"))
        state = stored(x.join(sums, "left").select("left", "blocks", "x", "stiff", F.lit(0.0).alias("d"), (F.col("pull") - prior * F.col("x")).alias("r"))
                       .withColumn("p", F.col("r") / F.col("stiff")), os.path.join(at, "cg0"))
        steepest, start = state.agg(F.max(F.abs("r")), F.sum(F.col("r") * F.col("p"))).first()
        if (steepest or 0.0) / prior <= error * SCALE:
            break
        state = _solve(state, met, start, at, prior, 0.1)
        # A whole step surely improves the fit while no pair's difference moves by more than 1.79; longer ones are shortened.
        far = state.agg(F.greatest(F.max("d"), F.lit(0.0)) - F.least(F.min("d"), F.lit(0.0))).first()[0]
        if far > 1.79:
            far = met(state, F.col("d")).agg(F.max("far")).first()[0]
        share = 1.0 if far <= 1.79 else math.log1p(far) / far
        x = state.select("left", "blocks", (F.col("x") + share * F.col("d")).alias("x"))
        turn += 1
    found = (held.groupBy("block").cogroup(sent(state, F.lit(0.0)).groupBy("block")).applyInPandas(_right_ratings(prior), "block int, j int, y double"))
    names = blocks.select("block", "right").distinct().withColumn("j", F.row_number().over(by_right) - 1)
    right = stored(names.join(found, ["block", "j"]).select("right", (mean + F.col("y") / SCALE).alias("rating")), os.path.join(folder, "right"))
    held.unpersist()
    return state.select("left", (mean + F.col("x") / SCALE).alias("rating")), right


def _solve(state: DataFrame, met: Callable[[DataFrame, Column], DataFrame], start: float, folder: str, prior: float, accuracy: float) -> DataFrame:
    """``state`` with the left side's Newton step in ``d``, to the given relative accuracy."""
    size, turn = start, 0
    while size > accuracy ** 2 * start:
        turn += 1
        sums = met(state, F.col("p")).groupBy("left").agg(F.sum("s").alias("s"))
        moved = stored(state.join(sums, "left").withColumn("s", F.col("s") + prior * F.col("p")), os.path.join(folder, f"cg{turn}"))
        ps, rs, ss = moved.agg(F.sum(F.expr("p * s")), F.sum(F.expr("r * s / stiff")), F.sum(F.expr("s * s / stiff"))).first()
        step = size / ps
        left_over = max(size - 2 * step * rs + step * step * ss, 0.0)
        state = (moved.withColumn("d", F.col("d") + step * F.col("p")).withColumn("r", F.col("r") - step * F.col("s"))
                 .withColumn("p", F.col("r") / F.col("stiff") + left_over / size * F.col("p")).drop("s"))
        size = left_over
    return state
