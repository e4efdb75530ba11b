"""A small hand-worked set of applications and offers (made up for the tests),
written as raw extract text, with the values expected from each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pretlake import schemas

APPLICATIONS = {
    "app1": dict(CreatedDate="2024-01-10T09:00:00.000+0000", Origine__c="Web", StageName="7-Gagnée",
                 Age_emprunteur__c="29", TotRev__c="3000", TxEndetApres__c="19.5",
                 TechMail_ContratDeTravailEmprunteur__c="CDI",
                 TechMail_CategorieProfessionnelleEmpru__c="Salarié du privé", TypProj__c="Acquisition+travaux",
                 UsagBien__c="Résidence principale", MontPretPricip__c="200000", MontPretTxZero__c="20000",
                 Esperance_de_gain_plateforme__c="1000", TotalProposition__c="3"),
    "app2": dict(CreatedDate="2024-01-31 23:59:59", Origine__c="Web", StageName="6-Perdue",
                 Age_emprunteur__c="30.0", TotRev__c="3000.5", TxEndetApres__c="20",
                 TechMail_ContratDeTravailEmprunteur__c="CDD",
                 TechMail_CategorieProfessionnelleEmpru__c="Salarié du privé", TypProj__c="Acquisition",
                 UsagBien__c="Investissement locatif", MontPretPricip__c="100000",
                 Esperance_de_gain_plateforme__c="400", TotalProposition__c="2"),
    "app3": dict(CreatedDate="2024-02-01T00:00:00.000Z", Origine__c="Agence", StageName="3-Offre",
                 Age_emprunteur__c="45", TotRev__c="6000", TxEndetApres__c="33",
                 TechMail_ContratDeTravailEmprunteur__c="Fonctionnaire",
                 TechMail_CategorieProfessionnelleEmpru__c="Fonctionnaire", TypProj__c="Acquisition",
                 UsagBien__c="Investissement locatif", MontPretPricip__c="150000",
                 Esperance_de_gain_plateforme__c="600", TotalProposition__c="0"),
    "app4": dict(CreatedDate="2024-02-15T12:00:00.000+0000", Origine__c="Agence", StageName="10-Archive",
                 Age_emprunteur__c="45.7", TotRev__c="6000.5", TxEndetApres__c="33.5",
                 TechMail_CategorieProfessionnelleEmpru__c="Travailleur indépendant", TypProj__c="Construction",
                 UsagBien__c="Résidence secondaire", MontPretPricip__c="NA", TotalProposition__c="null"),
    "app5": dict(CreatedDate=None),
}

OFFERS = {
    "off1": dict(Opportunity__c="app1", Partenaire__c="B1", TXHA__c="3.5", DureePret_Mois__c="240",
                 TauxAss__c="0.25", Etape_Source__c="Dossier éligible - Source: SICM"),
    "off2": dict(Opportunity__c="app1", Partenaire__c="B2", TXHA__c="4.0", DureePret_Mois__c="300",
                 TauxAss__c="0.25", Etape_Source__c="Non éligible - Source: BPI"),
    "off3": dict(Opportunity__c="app1", Partenaire__c="B1", TXHA__c="5.0", DureePret_Mois__c="301.0",
                 Etape_Source__c="Éligible"),
    "off4": dict(Opportunity__c="app3", Partenaire__c="B1", TXHA__c="4.5", DureePret_Mois__c="180",
                 TauxAss__c="0.5", Etape_Source__c="non éligible"),
    "off5": dict(Opportunity__c="app3", Partenaire__c="B2", TXHA__c="0", DureePret_Mois__c="181",
                 TauxAss__c="0.25"),
    "off6": dict(Opportunity__c="app9", Etape_Source__c="En attente"),
}


def _frame(spark: SparkSession, rows: dict[str, dict], headers: list[str], extra: dict) -> DataFrame:
    schema = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    data = []
    for key, values in rows.items():
        row = {h: None for h in headers}
        row.update(extra(key))
        row.update(values)
        data.append(tuple(row[h] for h in headers))
    return spark.createDataFrame(data, schema)


def raw_applications(spark: SparkSession) -> DataFrame:
    return _frame(
        spark,
        APPLICATIONS,
        schemas.APPLICATION_HEADERS,
        lambda k: {"Id": k, "Name": f"Projet {k}", "RecordTypeId": "RT1", "LastModifiedDate": "2024-12-01 00:00:00"},
    )


def raw_offers(spark: SparkSession) -> DataFrame:
    def extra(k: str) -> dict:
        day = int(k[3:])
        return {
            "Id": k,
            "Name": f"PROP-{k}",
            "CreatedDate": f"2024-03-{day:02d}T00:00:00.000+0000",
            "LastModifiedDate": "2024-12-01 00:00:00",
        }

    return _frame(spark, OFFERS, schemas.OFFER_HEADERS, extra)
