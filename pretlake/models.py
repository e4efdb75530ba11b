"""Learned scores over the enriched tables, trained and applied with Spark MLlib.

* ``conversion_propensity`` scores applications by their chance of being won,
  with a logistic regression trained on earlier closed applications;
* ``offer_rate_model`` predicts the nominal rate a bank quotes: a local linear
  market trend over all training months, recent ones weighing more, plus a linear model of each
  bank's, term's and profile's spread around that trend;
* ``offer_choice_model`` tells which of an application's offers the client will pick;
* ``bank_rate_clusters`` groups banks by their pricing spread over calendar
  quarters and borrower segments with k-means.

Training and scoring are distributed MLlib jobs; only model coefficients and
tree structures, whose size does not grow with the data, reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pretlake import jobs
from pretlake.functions import rules
from pretlake.operators import bronze, choice, marts, validate, versions
from pretlake.plans.layers import DEFAULT_LOAD_TIME, Layers
from pretlake.sources import extracts

SEED = 7

# Application columns never used as propensity features: they record the
# outcome itself or follow from it.
OUTCOME_COLUMNS = {
    "etape", "avancement", "proposition_finale", "total_propositions", "a_proposition_banque", "opportunity_id",
}


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a fresh work folder: models read them many times."""
    path = jobs.work_folder(df.sparkSession, name)
    extracts.write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _month_index(ts) -> F.Column:
    return (F.year(ts) - 2000) * 12 + F.month(ts)


def _categorical_stages(columns: list[str], prefix: str, one_hot: bool):
    # One indexer for all columns counts their labels in a single pass.
    indexers = [
        StringIndexer(
            inputCols=columns, outputCols=[f"{prefix}{c}_idx" for c in columns], handleInvalid="keep", stringOrderType="frequencyDesc"
        )
    ]
    if not one_hot:
        return indexers, [f"{prefix}{c}_idx" for c in columns]
    encoder = OneHotEncoder(
        inputCols=[f"{prefix}{c}_idx" for c in columns],
        outputCols=[f"{prefix}{c}_vec" for c in columns],
        handleInvalid="keep",
    )
    return indexers + [encoder], [f"{prefix}{c}_vec" for c in columns]


def _filled(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Numeric features with nulls replaced by -1 and a missing-value flag."""
    out = {}
    for c in numeric:
        out[f"_num_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
        out[f"_nul_{c}"] = F.col(c).isNull().cast("double")
    return df.withColumns(out)


def propensity_frame(bronze_apps: DataFrame) -> DataFrame:
    """Typed current applications with label and split flags."""
    stage = F.col("etape")
    closed = stage.startswith("6-") | stage.startswith("7-") | stage.startswith("10-")
    return bronze_apps.withColumns(
        {
            "_closed": closed,
            "label": F.when(stage.startswith(rules.WON_PREFIX), 1.0).otherwise(0.0),
            "_has_referrer": F.col("web_provider_id").isNotNull().cast("double"),
            "_month": _month_index(F.col("date_creation")).cast("double"),
            "_train": F.col("date_creation") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"),
        }
    )


# Fields that carry the win signal: channel, income, remainder after charges,
# contribution rate, debt ratio and age. Chosen on a cut inside the training
# months: fewer fields score lower there, loan amounts and labels add nothing.
PROPENSITY_CATEGORICAL = ["origine"]
PROPENSITY_NUMERIC = ["total_revenus", "revenu_residuel", "taux_apport", "taux_endettement", "age_emprunteur"]


def conversion_propensity_scores(bronze_apps: DataFrame) -> DataFrame:
    """Win probability of each closed application created from 2024-07-01,
    from a model trained on closed applications created before.

    A regularised logistic regression over standardised numeric fields (with
    missing-value flags) and one-hot channels. The training rows are cached
    for the optimiser's passes and released after fitting.
    """
    frame = _filled(propensity_frame(bronze_apps).where("_closed"), PROPENSITY_NUMERIC)
    cat_stages, cat_cols = _categorical_stages(PROPENSITY_CATEGORICAL, "_c_", one_hot=True)
    dense = [f"_num_{c}" for c in PROPENSITY_NUMERIC] + [f"_nul_{c}" for c in PROPENSITY_NUMERIC]
    raw_numeric = VectorAssembler(inputCols=dense, outputCol="_dense", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_dense", outputCol="_dense_scaled", withMean=True, withStd=True)
    assembler = VectorAssembler(inputCols=cat_cols + ["_dense_scaled"], outputCol="features", handleInvalid="keep")
    logistic = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, elasticNetParam=0.0)
    train = frame.where("_train").persist()
    try:
        model = Pipeline(stages=cat_stages + [raw_numeric, scaler, assembler, logistic]).fit(train)
    finally:
        train.unpersist()
    return frame.where(~F.col("_train")).select("opportunity_id", _win_probability(model, dense).alias("probabilite"))


def _win_probability(model: PipelineModel, numeric: list[str]) -> Column:
    """The fitted model as one expression over channel and numeric fields.

    Plans then hold its coefficients alone, and the scores join to other tables like any column.
    """
    channels, scaler, logistic = model.stages[0], model.stages[-3], model.stages[-1]
    weights = logistic.coefficients.toArray().tolist()
    of_channels = weights[: -len(numeric)]
    labels = channels.labelsArray[0]
    # Null and unknown channels come after the known ones.
    other = F.lit(of_channels[len(labels)] if len(labels) < len(of_channels) else 0.0)
    known = {label: weight for label, weight in zip(labels, of_channels)}
    channel = F.create_map(*(F.lit(v) for pair in known.items() for v in pair))[F.col("origine")] if known else F.lit(None)
    scaled = [
        (F.col(c) - mean) * (weight / deviation)
        for c, mean, deviation, weight in zip(numeric, scaler.mean.toArray().tolist(), scaler.std.toArray().tolist(), weights[-len(numeric) :], strict=True)
        if deviation
    ]
    total = reduce(Column.__add__, scaled, F.coalesce(channel, other) + float(logistic.intercept))
    return 1 / (1 + F.exp(-total))


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    apps = versions.dedupe_opportunities(extracts.extract_table(spark, folder, extracts.APPLICATIONS))
    accepted = validate.accepted_applications(apps)
    return conversion_propensity_scores(bronze.bronze_opportunities(accepted, DEFAULT_LOAD_TIME))


# Offer rates ------------------------------------------------------------------

#: Months after which an observation counts half in the trend.
TREND_HALF_LIFE = 2
RATE_CUTOFF = "2024-10-01 00:00:00"
PROFILE_CATEGORICAL = ["partenaire_id", "type_projet", "usage_bien", "categorie_professionnelle", "contrat_travail",
                       "origine_opportunite", "_term"]
PROFILE_NUMERIC = ["montant_pret_principal", "montant_apport_personnel", "total_revenus", "taux_endettement",
                   "age_emprunteur"]


def _trend(train: DataFrame) -> DataFrame:
    """Least-squares line of rate against month over all training months, as a
    one-row frame (intercept, slope). Weights fall with age, since the line is
    used for the months that follow."""
    last = train.agg(F.max("_month")).scalar()
    weight = F.pow(F.lit(0.5), (last - F.col("_month")) / TREND_HALF_LIFE)
    s = train.withColumn("_w", weight).agg(
        F.sum("_w").alias("n"),
        F.sum(F.col("_w") * F.col("_month")).alias("sx"),
        F.sum(F.col("_w") * F.col("taux_hors_assurance")).alias("sy"),
        F.sum(F.col("_w") * F.col("_month") * F.col("_month")).alias("sxx"),
        F.sum(F.col("_w") * F.col("_month") * F.col("taux_hors_assurance")).alias("sxy"),
    )
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") ** 2)
    return s.select(((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("_a"), slope.alias("_b"))


def offer_rate_predictions(silver_offers: DataFrame) -> DataFrame:
    """Predicted nominal rate for each offer created from 2024-10-01.

    The enriched offers are joined and compared once, then stored with the
    columns that the trend and the model use.
    """
    offers = _stored(
        silver_offers.distinct()
        .where(F.col("taux_hors_assurance") > 0)
        .withColumns(
            {
                "_month": _month_index(F.col("date_creation")).cast("double"),
                "_term": F.coalesce(F.col("duree_pret_mois").cast("string"), F.lit("?")),
                "_train": F.col("date_creation") < F.lit(RATE_CUTOFF).cast("timestamp_ntz"),
            }
        )
        .select("proposition_id", "taux_hors_assurance", "_month", "_train", *PROFILE_CATEGORICAL, *PROFILE_NUMERIC),
        "quoted-rates",
    )
    train = offers.where("_train")
    trend = _trend(train)
    # Market level: the month's mean rate for training months, the trend line
    # extrapolated for later months.
    monthly = train.groupBy(F.col("_month").alias("_m")).agg(F.avg("taux_hors_assurance").alias("_month_mean"))
    # Intercept and slope are scalar subqueries, computed once.
    intercept, slope = trend.select("_a").scalar(), trend.select("_b").scalar()
    with_trend = offers.join(monthly, F.col("_month") == F.col("_m"), "left")
    level = F.coalesce(F.col("_month_mean"), intercept + slope * F.col("_month"))
    with_trend = _filled(
        with_trend.withColumn("_level", level).withColumn(
            "_spread", F.col("taux_hors_assurance") - F.col("_level")
        ),
        PROFILE_NUMERIC,
    )
    cat_stages, cat_cols = _categorical_stages(PROFILE_CATEGORICAL, "_r_", one_hot=True)
    numeric = [f"_num_{c}" for c in PROFILE_NUMERIC] + [f"_nul_{c}" for c in PROFILE_NUMERIC]
    raw_numeric = VectorAssembler(inputCols=numeric, outputCol="_numeric", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_numeric", outputCol="_numeric_scaled", withMean=True, withStd=True)
    assembler = VectorAssembler(inputCols=cat_cols + ["_numeric_scaled"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="_spread", regParam=0.001, elasticNetParam=0.0)
    train_rows = with_trend.where("_train").persist()
    try:
        model = Pipeline(stages=cat_stages + [raw_numeric, scaler, assembler, regression]).fit(train_rows)
    finally:
        train_rows.unpersist()
    scored = model.transform(with_trend.where(~F.col("_train")))
    return scored.select("proposition_id", (F.col("_level") + F.col("prediction")).alias("taux_predit"))


def offer_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    return offer_rate_predictions(Layers.from_folder(spark, folder).silver_offers)


# Chosen offers ----------------------------------------------------------------

# What distinguishes the offers to one application: both rates, years between the
# offer's term and the wanted one, weeks of waiting and whether it was refused.
CHOICE_FEATURES = ["nominal_rate", "insurance_rate", "term_gap", "waiting", "not_eligible"]
CHOICE_SPLIT = "2024-07-01 00:00:00"


def choice_frame(applications: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers with their features, each as its difference from the application's mean.

    ``picked`` tells whether the client took the offer; it is null where that isn't
    known: the application is not won, or its final offer is none of these. A missing
    value counts as the mean. Both tables hold one typed row per id.
    """
    known = applications.select(
        F.col("opportunity_id").alias("_id"), "etape", "proposition_finale", "duree_souhaitee", F.col("date_creation").alias("application_date")
    )
    joined = offers.join(known, F.col("opportunity_id") == F.col("_id"))
    values = {
        "nominal_rate": F.col("taux_hors_assurance"),
        "insurance_rate": F.col("taux_assurance"),
        "term_gap": F.abs(F.col("duree_pret_mois") - F.col("duree_souhaitee")) / 12.0,
        "waiting": F.datediff(F.col("date_creation").cast("date"), F.col("application_date").cast("date")) / 7.0,
        "not_eligible": (rules.offer_eligibility(F.col("etape_source")) == "Non éligible").cast("double"),
    }
    application = Window.partitionBy("opportunity_id")
    taken = F.coalesce(F.col("proposition_id") == F.col("proposition_finale"), F.lit(False))
    decided = F.col("etape").startswith(rules.WON_PREFIX) & F.max(taken).over(application)
    return joined.withColumns(values).select(
        "opportunity_id", "proposition_id", "partenaire_id", "etape", "application_date",
        F.when(decided, taken).alias("picked"),
        *[F.coalesce(F.col(c) - F.avg(c).over(application), F.lit(0.0)).alias(c) for c in CHOICE_FEATURES],
    )


def offer_choice_predictions(applications: DataFrame, offers: DataFrame) -> DataFrame:
    """Chance of each offer to be picked, for applications that are open or were won from 2024-07-01 on.

    The weights come from applications created and won before. ``choisie`` is null while the choice is open.
    """
    frame = choice_frame(applications, offers)
    recent = F.col("application_date") >= F.lit(CHOICE_SPLIT).cast("timestamp_ntz")
    weights = choice.fit_choice(frame.where(F.col("picked").isNotNull() & ~recent), CHOICE_FEATURES)
    is_open = rules.sales_phase(F.col("etape")).isin(rules.OPEN_PHASES)
    scored = choice.choice_chances(frame.where(is_open | (F.col("picked").isNotNull() & recent)), CHOICE_FEATURES, weights)
    return scored.select("opportunity_id", "proposition_id", "partenaire_id", "probabilite", "rang", F.col("picked").cast("int").alias("choisie"))


def offer_choice_model(spark: SparkSession, folder: str) -> DataFrame:
    lay = jobs.current_layers(spark, folder)
    return offer_choice_predictions(lay.bronze_applications, lay.bronze_offers)


# Bank clusters ------------------------------------------------------------------

CLUSTERS = 4


def rate_sums(silver_offers: DataFrame) -> DataFrame:
    """Number and sum of the nominal rates of each bank per month and borrower segments."""
    offers = marts.with_profile_keys(silver_offers).where(F.col("partenaire_id").isNotNull() & F.col("taux_hors_assurance").isNotNull())
    return offers.groupBy("partenaire_id", "mois_creation", "segment_age", "segment_revenus").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("taux_hors_assurance").alias("_total")
    )


def bank_pricing_profile(sums: DataFrame) -> DataFrame:
    """Per bank: mean spread of its nominal rate over the month's market mean,
    for each calendar quarter and each age and income segment, from ``rate_sums``."""
    dated = sums.where(F.col("mois_creation").isNotNull())
    monthly = dated.groupBy("mois_creation").agg((F.sum("_total") / F.sum("_n")).alias("_market"))
    keyed = dated.join(monthly, "mois_creation").select(
        "partenaire_id",
        "_n",
        (F.col("_total") - F.col("_n") * F.col("_market")).alias("_spread"),
        F.array(
            F.concat(F.lit("q"), F.year("mois_creation").cast("string"), F.lit("-"), F.quarter("mois_creation").cast("string")),
            F.concat(F.lit("age:"), F.col("segment_age")),
            F.concat(F.lit("rev:"), F.col("segment_revenus")),
        ).alias("_dims"),
    ).select("partenaire_id", "_n", "_spread", F.explode("_dims").alias("dimension"))
    return keyed.groupBy("partenaire_id", "dimension").agg(
        (F.sum("_spread") / F.sum("_n")).alias("ecart_moyen"), F.sum("_n").alias("nombre_propositions")
    )


def bank_rate_clusters_of(silver_offers: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """One row per bank: its cluster, its overall spread and its offer count.

    The offers are read once, for sums per bank, month and segments; the market,
    the profiles and the passes of k-means all start from those.
    """
    sums = _stored(rate_sums(silver_offers), "bank-rate-sums")
    profile = bank_pricing_profile(sums)
    dims = sorted(r[0] for r in profile.select("dimension").distinct().collect())
    wide = profile.groupBy("partenaire_id").pivot("dimension", dims).agg(F.first("ecart_moyen")).fillna(0.0)
    assembler = VectorAssembler(inputCols=dims, outputCol="features")
    vectors = assembler.transform(wide)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("partenaire_id", F.col("cluster").cast("int").alias("cluster"))
    overall = sums.groupBy("partenaire_id").agg(
        F.sum("_n").alias("nombre_propositions"), (F.sum("_total") / F.sum("_n")).alias("taux_moyen")
    )
    ranked = clustered.join(overall, "partenaire_id")
    order = Window.partitionBy("cluster")
    return ranked.withColumn("taux_moyen_cluster", F.avg("taux_moyen").over(order))


def bank_rate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return bank_rate_clusters_of(Layers.from_folder(spark, folder).silver_offers)
