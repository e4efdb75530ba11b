"""Business rules of the enriched layer, each one native column expression.

In every list the first matching rule wins, a null input matches nothing, and
text matching is exact in case, spaces and accents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales stage prefix -> commercial phase (anything else is 'Autre').
PHASES = [
    ("1-", "Découverte"),
    ("2-", "Qualification"),
    ("3-", "Proposition"),
    ("4-", "Négociation"),
    ("5-", "Contractualisation"),
    ("6-", "Perdue"),
    ("7-", "Gagnée"),
]
PHASE_OTHER = "Autre"
OPEN_PHASES = ["Découverte", "Qualification", "Proposition", "Négociation", "Contractualisation"]
WON_PREFIX = "7-"

# Segment labels.
AGE_SEGMENTS = ["Jeune", "Milieu de vie", "Senior", "Non défini"]
INCOME_SEGMENTS = ["Revenus modestes", "Revenus moyens", "Revenus élevés", "Non défini"]
DEBT_SEGMENTS = ["Faible endettement", "Endettement moyen", "Endettement élevé", "Non défini"]
UNDEFINED = "Non défini"

# Accepted property uses.
PROPERTY_USES = ["Résidence principale", "Investissement locatif", "Résidence secondaire"]

# The one project-type spelling rewritten at bronze.
PROJECT_TYPE_REWRITE = ("Acquisition+travaux", "Acquisition + travaux")


def _first_match(pairs: list[tuple[Column, str]], default: str) -> Column:
    expr = None
    for cond, label in pairs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def normalize_project_type(c: Column) -> Column:
    before, after = PROJECT_TYPE_REWRITE
    return F.when(c == before, F.lit(after)).otherwise(c)


def sales_phase(etape: Column) -> Column:
    return _first_match([(etape.startswith(p), label) for p, label in PHASES], PHASE_OTHER)


def total_loan(*amounts: Column) -> Column:
    """Sum of the loan amounts, a missing amount counting as 0; never null."""
    total = None
    for a in amounts:
        term = F.coalesce(a, F.lit(0.0))
        total = term if total is None else total + term
    return total


def age_segment(age: Column) -> Column:
    return _first_match(
        [(age < 30, "Jeune"), (age.between(30, 45), "Milieu de vie"), (age > 45, "Senior")],
        UNDEFINED,
    )


def income_segment(income: Column) -> Column:
    """Income bands; an income strictly between 3000 and 3001 falls in no band."""
    return _first_match(
        [
            (income <= 3000, "Revenus modestes"),
            (income.between(3001, 6000), "Revenus moyens"),
            (income > 6000, "Revenus élevés"),
        ],
        UNDEFINED,
    )


def employment_segment(contract: Column, occupation: Column) -> Column:
    return _first_match(
        [
            (contract.contains("CDI"), "Stable"),
            (contract.contains("CDD"), "Temporaire"),
            (contract.contains("Fonctionnaire"), "Stable"),
            (occupation.contains("indépendant"), "Indépendant"),
        ],
        "Autre",
    )


def debt_segment(ratio: Column) -> Column:
    return _first_match(
        [
            (ratio < 20, "Faible endettement"),
            (ratio.between(20, 33), "Endettement moyen"),
            (ratio > 33, "Endettement élevé"),
        ],
        UNDEFINED,
    )


def converted_flag(etape: Column) -> Column:
    return F.when(etape.startswith(WON_PREFIX), F.lit(1)).otherwise(F.lit(0))


def has_offers_flag(counter: Column) -> Column:
    return F.when(counter > 0, F.lit(1)).otherwise(F.lit(0))


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's month, computed through a date so the
    session time zone plays no part."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def calendar_year(ts: Column) -> Column:
    return F.year(ts).cast("long")


def all_in_rate(nominal: Column, insurance: Column) -> Column:
    """Plain sum of nominal and insurance rates (not an actuarial rate)."""
    return nominal + insurance


def monthly_rate(nominal_percent: Column) -> Column:
    return nominal_percent / 1200.0


def monthly_payment(principal: Column, nominal_percent: Column, months: Column) -> Column:
    """Annuity P*r*g/(g-1), r the monthly rate and g = (1+r)^months.

    Null when an input is null or g = 1 (zero rate or zero term).
    """
    r = monthly_rate(nominal_percent)
    g = F.pow(r + 1.0, months)
    return F.try_divide(principal * r * g, g - 1.0)


def rate_band(nominal: Column) -> Column:
    return _first_match(
        [(nominal <= 3.5, "Bas"), (nominal <= 4.5, "Moyen"), (nominal > 4.5, "Élevé")],
        UNDEFINED,
    )


def offer_source(status: Column) -> Column:
    return _first_match(
        [(status.contains("Source: SICM"), "SICM"), (status.contains("Source: BPI"), "BPI")],
        "Autre",
    )


def offer_eligibility(status: Column) -> Column:
    return _first_match(
        [(status.contains("Non éligible"), "Non éligible"), (status.contains("éligible"), "Éligible")],
        "Indéterminé",
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, null for a zero denominator."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def load_time_key(loaded_at: Column) -> Column:
    """A load time 'yyyy-MM-dd HH:mm:ss' as the number yyyyMMddHHmmss.

    Both sort the same way, and a numeric maximum keeps aggregations on
    Spark's hash-based path, where a maximum over strings would force a
    sort-based aggregation.
    """
    return F.regexp_replace(loaded_at, "[^0-9]", "").cast("long")


def load_time_text(key: Column) -> Column:
    """Inverse of ``load_time_key``."""
    digits = F.lpad(key.cast("string"), 14, "0")

    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length)

    text = F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit(" "),
                    part(9, 2), F.lit(":"), part(11, 2), F.lit(":"), part(13, 2))
    return F.when(key.isNotNull(), text)


def latest_load_time(loaded_at: Column) -> Column:
    """Aggregate: the latest load time, as text."""
    return load_time_text(F.max(load_time_key(loaded_at)))
