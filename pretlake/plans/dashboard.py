"""All dashboard figures for one period and one segment choice, from stored marts.

The figures are returned as one long table, ``(figure, dimension, segment,
value)``, so a front end can fetch everything it shows with a single query
over the small marts instead of one round trip per chart.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretlake.operators import reports
from pretlake.sources.tables import TableStore

FIGURE_COLUMNS = ["figure", "dimension", "segment", "value"]


def _rows(df: DataFrame, figure: str, dimension: str, segment: Column | None, values: dict[str, str]) -> DataFrame:
    """Unpivots the named value columns of ``df`` into figure rows."""
    parts = [
        df.select(
            F.lit(f"{figure}.{name}").alias("figure"),
            F.lit(dimension).alias("dimension"),
            (segment if segment is not None else F.lit(None)).cast("string").alias("segment"),
            F.col(column).cast("double").alias("value"),
        )
        for name, column in values.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_figures(
    store: TableStore,
    as_of: str,
    days: int | None = 365,
    segment_age: str = reports.ALL,
    segment_revenus: str = reports.ALL,
    usage_bien: str = reports.ALL,
) -> DataFrame:
    banks = store.read("bank_metrics")
    funnel = reports.trailing_period(store.read("source_performance"), as_of, days)
    profiles = reports.segment_filter(store.read("rates_by_profile"), segment_age, segment_revenus, usage_bien)
    age = reports.age_rollup(profiles)
    income = reports.income_rollup(profiles)
    kpi_values = {c: c for c in ["nombre_banques", "nombre_propositions", "montant_moyen", "taux_moyen_hors_assurance"]}
    rollup_values = {"nombre_propositions": "nombre_propositions", "taux_moyen": "taux_moyen_hors_assurance"}
    parts = [
        _rows(reports.headline_kpis(banks), "headline", "all", None, kpi_values),
        _rows(reports.funnel_totals(funnel), "funnel", "all", None, {c: c for c in ["total_opportunites", "total_converties"]}),
        _rows(reports.term_distribution(banks), "term", "duree", F.col("Durée"), {"nombre": "Nombre"}),
        _rows(age, "age", "segment_age", F.col("segment_age"), rollup_values),
        _rows(income, "income", "segment_revenus", F.col("segment_revenus"), rollup_values),
        _rows(
            reports.segment_shares(age, income), "share", "dimension", F.col("segment"), {"pourcentage": "pourcentage"}
        ),
        _rows(
            reports.project_usage_rollup(profiles),
            "project_usage",
            "type_projet/usage_bien",
            F.concat_ws(" / ", "type_projet", "usage_bien"),
            rollup_values,
        ),
        _rows(
            reports.top_occupations(profiles),
            "top_occupations",
            "categorie_professionnelle",
            F.col("categorie_professionnelle"),
            rollup_values,
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


#: Days of each period that the dashboard offers; None keeps everything.
PERIODS = {"Dernier mois": 30, "Dernier trimestre": 90, "Dernière année": 365, "Toutes les données": None}
#: Segment values that it offers beside all of them.
CHOICES = {
    "segment_age": ["Jeune", "Milieu de vie", "Senior"],
    "segment_revenus": ["Revenus modestes", "Revenus moyens", "Revenus élevés"],
    "usage_bien": ["Résidence principale", "Investissement locatif"],
}


def dashboard_choices(store: TableStore, as_of: str, **chosen: str) -> DataFrame:
    """Funnel totals, offers, mean rate and main occupation for every choice of period and segments.

    ``chosen`` may fix some of them (``periode``, ``segment_age``,
    ``segment_revenus``, ``usage_bien``). A choice without data keeps its row.
    Each profile row counts for its own segments and for all of them together,
    so the marts are read once, however many choices there are.
    """
    offered = {"periode": list(PERIODS)} | {column: [reports.ALL, *values] for column, values in CHOICES.items()}
    unknown = [f"{k}={v}" for k, v in chosen.items() if v not in offered.get(k, [])]
    if unknown:
        raise ValueError(f"the dashboard does not offer {', '.join(unknown)}")
    offered |= {column: [value] for column, value in chosen.items()}
    choices = store.spark.createDataFrame(list(product(*offered.values())), [*offered])

    funnel = store.read("source_performance")
    totals = [
        reports.funnel_totals(reports.trailing_period(funnel, as_of, PERIODS[period])).select(F.lit(period).alias("periode"), "*")
        for period in offered["periode"]
    ]
    profiles = store.read("rates_by_profile")
    for column in CHOICES:
        own = F.array_compact(F.array(F.lit(reports.ALL), F.col(column)))
        profiles = profiles.withColumn(column, F.explode(own)).where(F.col(column).isin(offered[column]))
    rate = F.col("taux_moyen_hors_assurance")
    by_occupation = profiles.groupBy(*CHOICES, "categorie_professionnelle").agg(
        F.sum("nombre_propositions").alias("offers"), F.sum(rate).alias("rates"), F.count(rate).alias("rated")
    )
    named = F.col("categorie_professionnelle").isNotNull()
    first = F.min(F.when(named, F.struct(-F.col("offers"), "categorie_professionnelle")))
    answers = by_occupation.groupBy(*CHOICES).agg(
        F.sum("offers").alias("nombre_propositions"),
        F.try_divide(F.sum("rates"), F.sum("rated")).alias("taux_moyen_hors_assurance"),
        first["categorie_professionnelle"].alias("premiere_profession"),
    )
    found = choices.join(reduce(DataFrame.unionByName, totals), "periode").join(answers, [*CHOICES], "left")
    return found.select(
        *offered, "total_opportunites", "total_converties", F.coalesce("nombre_propositions", F.lit(0)).cast("long").alias("nombre_propositions"),
        "taux_moyen_hors_assurance", "premiere_profession",
    )
