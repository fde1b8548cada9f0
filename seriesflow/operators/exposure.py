"""Series as values: exposure and risk over scenarios, moves from the base case, and values out of range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.ordered import positions_within_groups

#: The scenario key of a job's base case.
BASE_CASE = 0
#: Percent of scenarios whose exposure the potential future exposure covers.
COVERED = 95
#: Quartile distances beyond which a value is out of range.
FENCE = 3


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def covering_values(values: DataFrame, group: Sequence[str], value: str, percents: Mapping[str, int], **totals: Column) -> DataFrame:
    """For each group the smallest values that at least so many percent of its rows don't exceed, under the names in ``percents``.

    ``totals`` are further aggregates of each group.  Ranks are counted exactly, in a scan that splits very large groups over tasks.
    """
    ranked = positions_within_groups(values, group, [value], "_below")
    counted = ranked.groupBy(*group).agg(F.count("*").alias("_n"), *[c.alias(name) for name, c in totals.items()])
    reached = [F.min(F.when((F.col("_below") + 1) * 100 >= F.col("_n") * percent, F.col(value))).alias(name) for name, percent in percents.items()]
    return counted.join(ranked.join(counted.select(*group, "_n"), list(group)).groupBy(*group).agg(*reached), list(group)).drop("_n")


def exposure_profile(latest: DataFrame, covered: int = COVERED) -> DataFrame:
    """Expected and potential exposure per job, date and place in the vector, over one vector for each scenario.

    ``latest`` has ``job_id``, ``sc``, ``date`` and ``mtms``.  The exposure of a value is its positive part; values that aren't finite are left out.
    ``epe`` is the mean and ``pfe<covered>`` the smallest exposure that at least ``covered`` percent of the scenarios don't exceed.
    """
    group = ["job_id", "date", "pos"]
    values = latest.select("job_id", "date", F.posexplode("mtms").alias("pos", "value")).where(_finite(F.col("value")))
    exposures = values.select(*group, F.when(F.col("value") > 0, F.col("value")).otherwise(0.0).alias("exposure"))
    name = f"pfe{covered}"
    profile = covering_values(exposures, group, "exposure", {name: covered}, scenarios=F.count("*"), epe=F.avg("exposure"))
    return profile.select(*group, "scenarios", "epe", name)


def _with_base(latest: DataFrame, base: int) -> DataFrame:
    """Every scenario but the base case, with the base case's vector of the same job and date, or null.

    A job's base case meets all of its scenarios, so the join is left to adaptive execution, which splits jobs with very many.
    """
    bases = latest.where(F.col("sc") == base).select("job_id", "date", F.col("mtms").alias("base"))
    return latest.where(F.col("sc") != base).join(bases, ["job_id", "date"], "left")


def moves_from_base(latest: DataFrame, base: int = BASE_CASE) -> DataFrame:
    """What each scenario's vector gains or loses against the base case of the same job and date.

    ``moves`` is null without such a base case or if the vectors differ in length.
    """
    moves = F.when(F.size("mtms") == F.size("base"), F.zip_with("mtms", "base", lambda x, y: x - y))
    return _with_base(latest, base).select("job_id", "sc", "date", moves.alias("moves"))


def value_at_risk(latest: DataFrame, percent: int = 99, base: int = BASE_CASE) -> DataFrame:
    """Value at risk and expected shortfall over the scenarios' losses, per date and place in the vector.

    A scenario's loss is what it costs against the base case, over all jobs where both values exist and are finite.  ``var<percent>`` is the
    smallest loss that at least ``percent`` percent of the scenarios don't exceed and ``es<percent>`` the mean of the losses not below it.
    """
    group, var, shortfall = ["date", "pos"], f"var{percent}", f"es{percent}"
    values = _with_base(latest, base).select("sc", "date", "base", F.posexplode("mtms").alias("pos", "value"))
    values = values.withColumn("base", F.get("base", F.col("pos"))).where(_finite(F.col("value")) & _finite(F.col("base")))
    losses = values.groupBy("sc", *group).agg(F.sum(F.col("base") - F.col("value")).alias("loss")).select(*group, "loss").checkpoint()
    risk = covering_values(losses, group, "loss", {var: percent}, scenarios=F.count("*"))
    tail = losses.join(risk.select(*group, var), group).where(F.col("loss") >= F.col(var)).groupBy(*group).agg(F.avg("loss").alias(shortfall))
    return risk.join(tail, group).select(*group, "scenarios", var, shortfall)


def outlying_values(latest: DataFrame, fence: float = FENCE) -> DataFrame:
    """Values more than ``fence`` quartile distances outside the quartiles of all finite values with their date and place in the vector."""
    group = ["date", "pos"]
    values = latest.select("job_id", "sc", "date", F.posexplode("mtms").alias("pos", "value")).where(_finite(F.col("value"))).checkpoint()
    limits = covering_values(values.select(*group, "value"), group, "value", {"q1": 25, "q3": 75})
    reach = (F.col("q3") - F.col("q1")) * fence
    limits = limits.select(*group, (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    found = values.join(limits, group).where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    return found.select("job_id", "sc", *group, "value", "low", "high")
