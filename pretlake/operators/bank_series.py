"""Banks over time: bursts of offers, and months in which a bank changed its price level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretlake.functions import rules

# How far a bank's monthly mean strays without a new price list: other borrowers, other terms.
USUAL_DRIFT = 0.03


def quoting_sessions(offers: DataFrame, pause_seconds: int) -> DataFrame:
    """Each bank's runs of offers that no pause longer than ``pause_seconds`` interrupts.

    Two offers within one stretch of ``pause_seconds`` always belong to one run. So
    every task first reduces a stretch to its first and last time and a count, and
    only these rows are put in order: a bank with very many offers leaves no more of
    them than its years have stretches. Offers without a bank or a date are left out.
    """
    since = "CAST(CAST(date_creation - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(20, 6))"
    stretches = (
        offers.where("partenaire_id IS NOT NULL AND date_creation IS NOT NULL")
        .groupBy("partenaire_id", F.expr(f"floor({since} / {int(pause_seconds)})").alias("_stretch"))
        .agg(F.min("date_creation").alias("_first"), F.max("date_creation").alias("_last"), F.count(F.lit(1)).alias("_offers"))
    )
    in_time = Window.partitionBy("partenaire_id").orderBy("_stretch")
    paused = F.col("_first") - F.lag("_last").over(in_time) > F.make_dt_interval(secs=F.lit(int(pause_seconds)))
    numbered = stretches.withColumn("_new", paused.cast("int")).withColumn("_run", F.sum(F.coalesce("_new", F.lit(0))).over(in_time))
    return (
        numbered.groupBy("partenaire_id", "_run")
        .agg(F.min("_first").alias("debut"), F.max("_last").alias("fin"), F.sum("_offers").alias("nombre_offres"))
        .drop("_run")
    )


def level_starts(values: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """Positions at which the level of a series changes: the split with the least
    weighted squared distance from the levels, each change costing ``penalty``."""
    total = np.concatenate([[0.0], np.cumsum(weights)])
    first = np.concatenate([[0.0], np.cumsum(weights * values)])
    second = np.concatenate([[0.0], np.cumsum(weights * values**2)])
    best, start = np.full(len(values) + 1, -penalty), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        spread = second[end] - second[:end] - (first[end] - first[:end]) ** 2 / (total[end] - total[:end])
        cost = best[:end] + spread + penalty
        start[end] = int(np.argmin(cost))
        best[end] = cost[start[end]]
    found, end = [], len(values)
    while start[end] > 0:
        end = int(start[end])
        found.append(end)
    return found[::-1]


_CHANGES = "partenaire_id string, mois_offre timestamp_ntz, ecart_avant double, ecart_apres double"


def _price_changes(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("mois_offre", ignore_index=True)
    n, spread = months["offers"].to_numpy(float), months["spread"].to_numpy(float)
    within = float((months["within"] * n).sum() / n.sum())
    weights = 1.0 / (within / n + USUAL_DRIFT**2)
    starts = level_starts(spread, weights, penalty=4.0 * math.log(len(months) + 1) + 4.0)
    edges = [0, *starts, len(months)]
    levels = [float(np.average(spread[a:b], weights=weights[a:b])) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({
        "partenaire_id": months["partenaire_id"].iloc[:1].repeat(len(starts)).to_numpy(),
        "mois_offre": months["mois_offre"].iloc[starts].to_numpy(),
        "ecart_avant": levels[:-1],
        "ecart_apres": levels[1:],
    })


def rate_change_points(offers: DataFrame) -> DataFrame:
    """Months from which a bank's nominal rates lay on another level relative to the market.

    The market of a month is the median of the banks' mean rates, which one bank's
    change doesn't move. ``ecart_avant`` and ``ecart_apres`` are the bank's distance
    from it before and after, in percentage points. Months with few offers weigh less.

    Offers are reduced to one row per bank and month in every task before the
    shuffle; a series is thus as long as the bank's history has months.
    """
    rate = F.col("taux_hors_assurance")
    months = (
        offers.where(rate.isNotNull() & F.col("partenaire_id").isNotNull() & F.col("date_creation").isNotNull())
        .groupBy("partenaire_id", rules.month_start(F.col("date_creation")).alias("mois_offre"))
        .agg(F.count(F.lit(1)).alias("offers"), F.avg(rate).alias("mean"), F.var_pop(rate).alias("within"))
    )
    market = F.percentile("mean", F.lit(0.5)).over(Window.partitionBy("mois_offre"))
    spreads = months.select("partenaire_id", "mois_offre", "offers", "within", (F.col("mean") - market).alias("spread"))
    return spreads.groupBy("partenaire_id").applyInPandas(_price_changes, _CHANGES)
