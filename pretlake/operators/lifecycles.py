"""Questions that need an application's past: its state at a given time, how long it stayed open.

Both read the versions kept by ``versions``: a version holds from its own
modification time to that of the next one, and a deletion ends the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretlake.functions import parsing
from pretlake.operators.versions import is_deleted

#: What an application's version tells about the borrower when a bank quotes.
STATE_FIELDS = ["StageName", "TotRev__c", "TxEndetApres__c", "MontPretPricip__c", "MontAppPerso__c"]

#: Stages in which an application is closed: lost, won, archived.
CLOSED_PREFIXES = ["6-", "7-", "10-"]

_OFFER_COLUMNS = ["proposition_id", "opportunity_id", "partenaire_id", "taux_hors_assurance", "date_creation"]


def offers_at_application_state(offers: DataFrame, all_versions: DataFrame) -> DataFrame:
    """Each offer with its application as it stood when the offer was made.

    ``all_versions`` comes from ``versions.merge_versions``. Offers made before
    the first known version, after a deletion, without a date or without a known
    application keep null attributes; later versions never change earlier offers.

    Versions and offers are merged in time order per application, so one shuffle
    and one running window serve for the whole join, however many versions an
    application has. Offers that name no application are spread over all tasks.
    """
    at = parsing.to_wallclock("LastModifiedDate")
    known = all_versions.where(at.isNotNull()).select(
        F.col("Id").alias("_id"),
        F.lit(0).alias("_spread"),
        at.alias("_at"),
        F.struct(at.alias("valide_du"), is_deleted(F.col("IsDeleted")).alias("deleted"), *STATE_FIELDS).alias("_state"),
    )
    made = offers.select(
        F.col("opportunity_id").alias("_id"),
        F.when(F.col("opportunity_id").isNull(), F.pmod(F.xxhash64("proposition_id"), F.lit(100_000)).cast("int")).otherwise(0).alias("_spread"),
        F.col("date_creation").alias("_at"),
        F.struct(*_OFFER_COLUMNS).alias("_offer"),
    )
    # At equal times the version comes first: its missing offer sorts before any offer.
    in_time = Window.partitionBy("_id", "_spread").orderBy("_at", F.col("_offer").isNotNull())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.unionByName(made, allowMissingColumns=True).withColumn("_latest", F.last("_state", ignorenulls=True).over(so_far))
    return merged.where(F.col("_offer").isNotNull()).select(
        "_offer.*", *[F.when(~F.col("_latest.deleted"), F.col(f"_latest.{c}")).alias(c) for c in ["valide_du", *STATE_FIELDS]]
    )


def application_survival(history: DataFrame, observed_until: str) -> DataFrame:
    """Share of each channel's applications still open after so many days.

    A product-limit estimate: an application that is still open, or was deleted
    while open, counts among those at risk up to the day it was last seen, then
    leaves without counting as closed. ``history`` comes from
    ``versions.application_history``. Applications without a readable creation
    time, or last seen before it, are left out.

    Applications are counted per channel and number of days first; the running
    figures are computed over those counts, a few thousand rows a channel at most.
    """
    stage = F.col("StageName")
    closed = F.lit(False)
    for prefix in CLOSED_PREFIXES:
        closed = closed | stage.startswith(prefix)
    created = F.when(~parsing.field_is_invalid("CreatedDate", "time"), parsing.to_wallclock("CreatedDate"))
    latest = F.struct(parsing.null_tokens_to_null("Origine__c").alias("origine"), created.alias("start"), "valide_au")
    seen = history.groupBy("Id").agg(
        F.max_by(latest, "valide_du").alias("latest"), F.min(F.when(closed, F.col("valide_du"))).alias("closed_at")
    )
    until = F.lit(observed_until).cast("timestamp_ntz")
    spans = seen.select(
        "latest.origine", "latest.start", F.coalesce("closed_at", "latest.valide_au", until).alias("end"), F.col("closed_at").isNotNull().alias("closed")
    ).where("end >= start")
    days = spans.groupBy("origine", F.expr("CAST(extract(DAY FROM end - start) AS BIGINT)").alias("jours")).agg(
        F.count(F.lit(1)).alias("_seen"), F.count_if("closed").alias("nombre_closes")
    )
    channel = Window.partitionBy("origine")
    at_risk = days.withColumn("nombre_a_risque", F.sum("_seen").over(channel.orderBy(F.desc("jours"))))
    still_open = F.product(1 - F.col("nombre_closes") / F.col("nombre_a_risque")).over(channel.orderBy("jours"))
    return at_risk.where("nombre_closes > 0").select("origine", "jours", "nombre_a_risque", "nombre_closes", still_open.alias("part_ouverte"))
