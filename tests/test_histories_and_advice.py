"""Histories, advice and public files against loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from comparison import assert_rows_equal, rows_of, sf_dir
from pyspark.sql import functions as F

from pretlake import jobs, schemas
from pretlake.operators import advice, lifecycles, publication, versions
from pretlake.sources.tables import TableStore

FOLDERS = ["sf0.001", "odd"]
OFFER = "proposition_id string, opportunity_id string, partenaire_id string, duree_pret_mois int, taux_hors_assurance double, taux_assurance double, date_creation timestamp_ntz"


def at(text):
    return dt.datetime.fromisoformat(text)


def version_rows(spark, rows):
    """Made-up versions (id, modified, stage, created, channel, deleted), other fields null."""
    fields = ["Id", "LastModifiedDate", "StageName", "CreatedDate", "Origine__c", "IsDeleted"]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    return df.select("*", *[F.lit(None).cast("string").alias(h) for h in schemas.APPLICATION_HEADERS if h not in fields])


@pytest.mark.parametrize("folder", FOLDERS)
def test_offers_show_the_version_valid_when_they_were_made(spark, folder):
    history = defaultdict(list)
    for r in jobs.application_history(spark, sf_dir(folder)).collect():
        history[r.Id].append(r)
    found = jobs.offer_at_application_state(spark, sf_dir(folder)).collect()
    offers = jobs.current_layers(spark, sf_dir(folder)).bronze_offers.collect()
    expected = []
    for o in offers:
        valid = [v for v in history[o.opportunity_id]
                 if o.date_creation and v.valide_du <= o.date_creation and (v.valide_au is None or o.date_creation < v.valide_au)]
        state = [valid[0][c] for c in ["valide_du", *lifecycles.STATE_FIELDS]] if valid else [None] * 6
        expected.append((o.proposition_id, o.opportunity_id, o.partenaire_id, o.taux_hors_assurance, o.date_creation, *state))
    assert_rows_equal([tuple(r) for r in found], expected)


def test_state_at_equal_times_and_after_a_deletion(spark):
    known = version_rows(spark, [
        ("a", "2024-01-10 00:00:00", "1-Projet", None, None, None),
        ("a", "2024-01-20T00:00:00.000+0000", "3-Offre", None, None, "false"),
        ("a", "2024-02-01 00:00:00", "3-Offre", None, None, "True"),
    ])
    days = {"before": "2024-01-09", "first": "2024-01-10", "last": "2024-01-19", "second": "2024-01-20", "deleted": "2024-02-01"}
    rows = [(k, "a", "B", 240, 3.0, 0.1, at(v)) for k, v in days.items()]
    rows += [("undated", "a", "B", 240, 3.0, 0.1, None), ("unnamed", None, "B", 240, 3.0, 0.1, at("2024-01-15")), ("unnamed too", None, None, None, None, None, None)]
    found = lifecycles.offers_at_application_state(spark.createDataFrame(rows, OFFER), known).collect()
    assert {r.proposition_id: r.StageName for r in found} == {
        "before": None, "first": "1-Projet", "last": "1-Projet", "second": "3-Offre", "deleted": None, "undated": None, "unnamed": None, "unnamed too": None}


def test_survival_of_a_hand_worked_channel(spark):
    created = "2024-01-01 12:00:00"
    rows = [
        ("a", "2024-01-11 12:00:00", "6-Perdue", created, "Web", None),       # closed on day 10
        ("b", "2024-01-12 11:59:59", "7-Gagnée", created, "Web", None),       # closed within the 11th day: 10 full days
        ("b", "2024-01-30 00:00:00", "3-Offre", created, "Web", None),        # reopening is ignored
        ("c", "2024-01-02 00:00:00", "3-Offre", created, "Web", None),
        ("c", "2024-01-11 12:00:00", "3-Offre", created, "Web", "true"),      # deleted while open: at risk on day 10
        ("d", "2024-01-02 00:00:00", "60-Autre", created, "Web", None),       # open until the end, day 30
        ("e", "2024-01-21 12:00:00", "10-Archivée", created, "Web", None),    # closed on day 20
        ("f", "2024-01-21 12:00:00", "6-Perdue", "NA", "Web", None),          # no start
        ("g", "2023-12-21 12:00:00", "6-Perdue", created, "Web", None),       # closed before its start
        ("h", "2024-01-01 12:00:00", "6-Perdue", created, "NULL", None),      # a channel of its own, closed at once
    ]
    history = versions.application_history(version_rows(spark, rows))
    found = lifecycles.application_survival(history, "2024-01-31 12:00:00").collect()
    assert_rows_equal([tuple(r) for r in found], [("Web", 10, 5, 2, 0.6), ("Web", 20, 2, 1, 0.3), (None, 0, 1, 1, 0.0)])


def test_survival_over_whole_extracts(spark):
    by_id = defaultdict(list)
    for r in jobs.application_history(spark, sf_dir("sf0.001")).collect():
        by_id[r.Id].append(r)
    spans = defaultdict(list)
    for rows in by_id.values():
        last = max(rows, key=lambda r: r.valide_du)
        closed = [r.valide_du for r in rows if (r.StageName or "").startswith(("6-", "7-", "10-"))]
        start = at(last.CreatedDate[:19].replace("T", " "))
        end = min(closed) if closed else last.valide_au or at(jobs.OBSERVED_UNTIL)
        if end >= start:
            spans[last.Origine__c].append(((end - start).days, bool(closed)))
    expected = []
    for channel, seen in spans.items():
        share = 1.0
        for day in sorted({d for d, closed in seen if closed}):
            risk, closures = sum(d >= day for d, _ in seen), sum(d == day and closed for d, closed in seen)
            share *= 1 - closures / risk
            expected.append((channel, day, risk, closures, share))
    assert_rows_equal(rows_of(jobs.application_survival(spark, sf_dir("sf0.001")).toPandas()), expected)


def test_unbeaten_offers_equal_all_pairs(spark):
    rng = random.Random(3)
    rates = [0.0, 1.0, 1.5, 2.0, 2.5, None]
    rows = [(f"o{i}", rng.choice(["a", "b", "hot", "hot", None]), rng.choice(["B", None]), rng.choice([240, 300, None]), rng.choice(rates), rng.choice(rates), None)
            for i in range(400)]
    # One application whose offers trade one rate for the other, so that many stay.
    rows += [(f"s{i}", "stairs", "B", 240, float(i), 9.0 - i, None) for i in range(10)] + [("s", "stairs", "B", 240, 9.0, 9.0, None)]
    whole = [r for r in rows if None not in (r[1], r[3], r[4], r[5])]

    def beats(a, b):
        return a[1] == b[1] and a[3] == b[3] and a[4] <= b[4] and a[5] <= b[5] and a[4:6] != b[4:6]

    expected = [(*r[:6], sum(beats(r, o) for o in whole)) for r in whole if not any(beats(o, r) for o in whole)]
    assert_rows_equal([tuple(r) for r in advice.undominated_offers(spark.createDataFrame(rows, OFFER)).collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_banks_to_consult_equal_a_search_per_application(spark, folder):
    lay = jobs.current_layers(spark, sf_dir(folder))
    # Fewer offers than usual make a price here, as the small extracts hold few recent ones.
    found = advice.banks_to_consult(lay.silver_applications, lay.bronze_offers, "2024-01-01 00:00:00", least_offers=2).collect()
    apps = {a.opportunity_id: a for a in lay.silver_applications.collect()}
    rates, heard = defaultdict(list), defaultdict(set)
    for o in lay.bronze_offers.collect():
        if o.partenaire_id and o.opportunity_id:
            heard[o.opportunity_id].add(o.partenaire_id)
            if o.opportunity_id in apps and o.taux_hors_assurance is not None and o.date_creation and o.date_creation >= at("2024-01-01"):
                rates[(*(apps[o.opportunity_id][c] for c in advice.BORROWER_GROUP), o.partenaire_id)].append(o.taux_hors_assurance)
    prices = defaultdict(list)
    for (*group, bank), quoted in rates.items():
        if len(quoted) >= 2:
            prices[tuple(group)].append((round(median(quoted), 6), -len(quoted), bank))
    expected = []
    for a in apps.values():
        if (a.etape or "").startswith(("1-", "2-", "3-", "4-", "5-")):
            new = sorted(p for p in prices[tuple(a[c] for c in advice.BORROWER_GROUP)] if p[2] not in heard[a.opportunity_id])
            expected += [(a.opportunity_id, i + 1, bank, rate, -n) for i, (rate, n, bank) in enumerate(new[:3])]
    assert expected
    assert_rows_equal([tuple(r) for r in found], expected)


def test_public_files_hold_shared_profiles_under_lasting_keys(spark, scratch_dir):
    lay = jobs.current_layers(spark, sf_dir("sf0.001"))
    # Secrets made up for the test.
    first, second = "first made-up secret", "second made-up secret"

    def publish(name, secret):
        store = TableStore(spark, f"{scratch_dir}/{name}")
        return store, publication.publish_extract(store, lay.silver_applications, lay.bronze_offers, secret, "v1").collect()

    store, published = publish("a", first)
    applications = lay.silver_applications.collect()
    sharing = Counter(tuple(a[c] for c in publication.PROFILE) for a in applications)
    shown = {a.opportunity_id for a in applications if sharing[tuple(a[c] for c in publication.PROFILE)] >= 5}
    offers = [o for o in lay.bronze_offers.collect() if o.opportunity_id in shown]
    per_application = Counter(o.opportunity_id for o in offers)

    assert 0 < len(published) == len({r.cle_dossier for r in published}) == len(shown) < len(applications)
    assert Counter(tuple(r[1:]) for r in published) == Counter(
        (*(a[c] for c in publication.PROFILE), a.is_converted, per_application[a.opportunity_id]) for a in applications if a.opportunity_id in shown)
    assert store.read(publication.WITHHELD).first()[0] == len(applications) - len(shown)
    public_offers = store.read(publication.PUBLIC_OFFERS).collect()
    assert Counter(r.cle_dossier for r in public_offers) == Counter({r.cle_dossier: r.nombre_offres for r in published if r.nombre_offres})
    assert len(public_offers) == len(offers) and all(r.mois_creation is None or r.mois_creation.day == 1 for r in public_offers)

    assert {r.cle_dossier for r in publish("b", first)[1]} == {r.cle_dossier for r in published}
    assert not {r.cle_dossier for r in publish("c", second)[1]} & {r.cle_dossier for r in published}
    with pytest.raises(ValueError):
        publish("d", "short")


def test_the_secret_stays_out_of_plans(spark):
    ids = spark.createDataFrame([("a",), (None,)], "id string")
    hashed = ids.select(publication.keyed_hash(ids, "id", "a made-up secret for this test"))
    assert "made-up" not in hashed._jdf.queryExecution().toString()
    assert [r[0] is None for r in hashed.collect()] == [False, True]
    assert "made-up" not in hashed._jdf.queryExecution().toString()
