"""Advice for brokers: which offers are worth showing to a client, and which banks to ask next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretlake.functions import rules
from pretlake.operators.analytics import exact_median

BORROWER_GROUP = ["segment_age", "segment_revenus", "segment_emploi"]


def undominated_offers(offers: DataFrame) -> DataFrame:
    """The offers to an application that no other of the same term beats, and how many each beats.

    An offer beats another if neither its nominal nor its insurance rate is
    higher and one is lower; offers equal in both stay side by side. Offers that
    lack an application, a term or a rate take no part.

    Offers are first counted per pair of rates, in every task before the shuffle,
    so an application with very many offers leaves few rows. Two running windows
    then replace the comparison of all pairs:

    * in order of both rates, a pair is beaten once an earlier one has an
      insurance rate as low;
    * so all pairs before an unbeaten one have higher insurance rates, and it
      beats the offers with an insurance rate as high as its own, less those up
      to itself.
    """
    term, rates = ["opportunity_id", "duree_pret_mois"], ["taux_hors_assurance", "taux_assurance"]
    complete = offers.select("proposition_id", "opportunity_id", "partenaire_id", "duree_pret_mois", *rates).dropna(subset=term + rates)
    pairs = complete.groupBy(*term, *rates).agg(F.count(F.lit(1)).alias("_offers"))
    same_term = Window.partitionBy(*term)
    in_order = same_term.orderBy(*rates)
    before = F.min("taux_assurance").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    up_to_here = F.sum("_offers").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    as_high = F.sum("_offers").over(same_term.orderBy(F.desc("taux_assurance")))
    unbeaten = (
        pairs.select(*term, *rates, before.alias("_before"), (as_high - up_to_here).alias("nombre_battues"))
        .where("_before IS NULL OR _before > taux_assurance")
        .drop("_before")
    )
    return complete.join(unbeaten, term + rates).select(*complete.columns, "nombre_battues")


def banks_to_consult(applications: DataFrame, offers: DataFrame, since: str, banks: int = 3, least_offers: int = 3) -> DataFrame:
    """For each open application, the cheapest banks for such borrowers that have not quoted it yet.

    A bank's price for a group of borrowers is the exact median nominal rate of
    its offers to them from ``since`` on, given at least ``least_offers`` of them.
    Equal prices go to the bank with more offers, then to the smaller id.
    ``applications`` holds one enriched row per id.

    The prices are one row per group and bank, whatever the number of offers.
    Each application meets its group's price list as one array, from which its own
    banks are struck out, so no row per application and bank ever exists.
    """
    quoted = offers.where("partenaire_id IS NOT NULL AND opportunity_id IS NOT NULL")
    recent = quoted.where(F.col("taux_hors_assurance").isNotNull() & (F.col("date_creation") >= F.lit(since).cast("timestamp_ntz")))
    prices = (
        recent.select("opportunity_id", "partenaire_id", "taux_hors_assurance")
        .join(applications.select("opportunity_id", *BORROWER_GROUP), "opportunity_id")
        .groupBy(*BORROWER_GROUP, "partenaire_id")
        .agg(F.round(exact_median(F.col("taux_hors_assurance")), 6).alias("taux_median"), F.count(F.lit(1)).alias("nombre_offres"))
        .where(F.col("nombre_offres") >= least_offers)
    )
    price = F.struct("taux_median", (-F.col("nombre_offres")).alias("fewest_last"), "partenaire_id")
    price_lists = prices.groupBy(*BORROWER_GROUP).agg(F.array_sort(F.collect_list(price)).alias("_prices"))
    heard = quoted.groupBy("opportunity_id").agg(F.collect_set("partenaire_id").alias("_heard"))
    new_banks = F.filter("_prices", lambda p: F.col("_heard").isNull() | ~F.array_contains("_heard", p["partenaire_id"]))
    return (
        applications.where(F.col("phase_commerciale").isin(rules.OPEN_PHASES))
        .select("opportunity_id", *BORROWER_GROUP)
        .join(heard, "opportunity_id", "left")
        .join(price_lists, BORROWER_GROUP)
        .select("opportunity_id", F.posexplode(F.slice(new_banks, 1, banks)).alias("_place", "_price"))
        .select(
            "opportunity_id",
            (F.col("_place") + 1).alias("rang"),
            "_price.partenaire_id",
            "_price.taux_median",
            (-F.col("_price.fewest_last")).alias("nombre_offres"),
        )
    )
