"""Applications and offers made fit for public files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pretlake.functions import rules
from pretlake.sources.tables import TableStore

#: What the public file tells about a borrower. Each combination must be shared.
PROFILE = ["annee_creation", "segment_age", "segment_revenus", "segment_emploi", "usage_bien"]
LEAST_SHARED = 5
LEAST_SECRET = 16

PUBLIC_APPLICATIONS = "public_applications"
PUBLIC_OFFERS = "public_offers"
WITHHELD = "public_withheld"


def keyed_hash(df: DataFrame, column: str, secret: str) -> Column:
    """A key for each value of ``column`` that can't be told without ``secret``.

    The secret reaches the query as a one-row table, so that it doesn't show in plans and event logs.
    """
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} characters")
    key = df.sparkSession.createDataFrame([(secret,)], "secret string").scalar()
    return F.sha2(F.concat(key, F.sha2(F.concat(key, F.col(column)), 256)), 256)


def publish_extract(store: TableStore, applications: DataFrame, offers: DataFrame, secret: str, version: str) -> DataFrame:
    """Store public tables of applications and their offers; return the applications.

    ``applications`` holds one enriched row per id. Those whose profile fewer than
    five share are withheld, together with their offers; ``public_withheld`` tells
    how many. A random-looking key links both tables. It stays the same as long as
    the secret does, so later files can be joined to earlier ones.

    Profiles are counted in every task first, and only the counts are joined back.
    The offers are matched with the stored keys, not with a second computation.
    """
    sizes = applications.groupBy(*[F.col(c).alias(f"_{c}") for c in PROFILE]).agg(F.count(F.lit(1)).alias("_sharing"))
    per_application = offers.where("opportunity_id IS NOT NULL").groupBy(F.col("opportunity_id").alias("_offer_key")).agg(F.count(F.lit(1)).alias("_offers"))
    same_profile = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    withheld = Observation()
    counted = (
        applications.join(sizes, same_profile)
        .select("opportunity_id", *PROFILE, "is_converted", "_sharing")
        .observe(withheld, F.count_if(F.col("_sharing") < LEAST_SHARED).alias("applications"))
    )
    published = counted.where(F.col("_sharing") >= LEAST_SHARED).join(per_application, F.col("opportunity_id") == F.col("_offer_key"), "left")
    store.replace(
        published.select(
            keyed_hash(published, "opportunity_id", secret).alias("cle_dossier"),
            *PROFILE, "is_converted", F.coalesce("_offers", F.lit(0)).cast("long").alias("nombre_offres"),
        ),
        PUBLIC_APPLICATIONS, version,
    )
    stored = store.read(PUBLIC_APPLICATIONS)
    linked = offers.where("opportunity_id IS NOT NULL").select(
        keyed_hash(offers, "opportunity_id", secret).alias("cle_dossier"),
        "partenaire_id", "taux_hors_assurance", "taux_assurance", "duree_pret_mois",
        rules.month_start(F.col("date_creation")).alias("mois_creation"),
    )
    store.replace(linked.join(stored.select("cle_dossier"), "cle_dossier"), PUBLIC_OFFERS, version)
    report = [(int(withheld.get["applications"] or 0),)]
    store.replace(store.spark.createDataFrame(report, "applications_retenues long"), WITHHELD, version)
    return stored
