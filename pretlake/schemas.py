"""Column names, business names and types of the CRM extracts.

Each mapping lists the extract header, its business (bronze) name and the
kind of value it holds, in bronze output order. Kinds: ``text`` (kept as is),
``number`` (double), ``integer`` (int, half-even rounding), ``flag``
(boolean) and ``time`` (wall-clock timestamp_ntz).
"""

from __future__ import annotations

# Applications extract: header, bronze name, kind (bronze column order).
APPLICATION_COLUMNS = [
    ("Id", "opportunity_id", "text"),
    ("RecordTypeId", "record_type_id", "text"),
    ("Id_ApporteurWeb__c", "web_provider_id", "text"),
    ("Age_emprunteur__c", "age_emprunteur", "integer"),
    ("BanquePrincipaleEmp__c", "banque_principale", "text"),
    ("TechMail_CategorieProfessionnelleEmpru__c", "categorie_professionnelle", "text"),
    ("TechMail_ContratDeTravailEmprunteur__c", "contrat_travail", "text"),
    ("TechMail_CategorieProfessionnelleCoEmpru__c", "categorie_professionnelle_coemprunteur", "text"),
    ("TechMail_ContratDeTravailCoEmprunteur__c", "contrat_travail_coemprunteur", "text"),
    ("SituActu__c", "situation_actuelle", "text"),
    ("TypBien__c", "type_bien", "text"),
    ("TypProj__c", "type_projet", "text"),
    ("UsagBien__c", "usage_bien", "text"),
    ("Deja_souscrit_credit_immo__c", "deja_souscrit_credit", "flag"),
    ("Connaissances_en_immobilier__c", "connaissances_immobilier", "number"),
    ("MontPretPricip__c", "montant_pret_principal", "number"),
    ("MontPretTxZero__c", "montant_ptz", "number"),
    ("MontPretPel__c", "montant_pel", "number"),
    ("MontPretCEL__c", "montant_cel", "number"),
    ("MontPretRel__c", "montant_pret_relais", "number"),
    ("MontAppPerso__c", "montant_apport_personnel", "number"),
    ("MontEstimTravaux__c", "montant_travaux", "number"),
    ("DurSouhaitePret__c", "duree_souhaitee", "number"),
    ("MensuSouhaitePret__c", "mensualite_souhaitee", "number"),
    ("Taux_d_apport__c", "taux_apport", "number"),
    ("TxEndetApres__c", "taux_endettement", "number"),
    ("TotRev__c", "total_revenus", "number"),
    ("TotCharges__c", "total_charges", "number"),
    ("Residuel__c", "revenu_residuel", "number"),
    ("CreatedDate", "date_creation", "time"),
    ("Origine__c", "origine", "text"),
    ("StageName", "etape", "text"),
    ("Avancement__c", "avancement", "number"),
    ("Nombre_de_banques_consultees__c", "nombre_banques_consultees", "number"),
    ("A_une_proposition_de_sa_banque__c", "a_proposition_banque", "flag"),
    ("TotalProposition__c", "total_propositions", "number"),
    ("PropFinal__c", "proposition_finale", "text"),
    ("Points_profil__c", "points_profil", "number"),
    ("Points_profil_initiaux__c", "points_profil_initiaux", "number"),
    ("Points_profil_franchise__c", "points_profil_franchise", "number"),
    ("Points_profil_initiaux_franchise__c", "points_profil_initiaux_franchise", "number"),
    ("Esperance_de_gain_plateforme__c", "esperance_gain_plateforme", "number"),
    ("Esperance_de_gain_plateforme_initiale__c", "esperance_gain_plateforme_initiale", "number"),
    ("Esperance_de_gain_franchise__c", "esperance_gain_franchise", "number"),
    ("Esperance_de_gain_franchise_initiale__c", "esperance_gain_franchise_initiale", "number"),
    ("HonorairMTX__c", "honoraires", "number"),
]

# Offers extract: header, bronze name, kind (bronze column order).
OFFER_COLUMNS = [
    ("Id", "proposition_id", "text"),
    ("Opportunity__c", "opportunity_id", "text"),
    ("Partenaire__c", "partenaire_id", "text"),
    ("TXHA__c", "taux_hors_assurance", "number"),
    ("DureePret_Mois__c", "duree_pret_mois", "integer"),
    ("TauxAss__c", "taux_assurance", "number"),
    ("Etape_Source__c", "etape_source", "text"),
    ("CreatedDate", "date_creation", "time"),
]

# Raw extract headers in export order (the applications extract also carries
# Name, LastModifiedDate and Description, which bronze drops).
APPLICATION_HEADERS = [
    "Id", "Name", "RecordTypeId", "Id_ApporteurWeb__c", "Age_emprunteur__c",
    "BanquePrincipaleEmp__c", "TechMail_CategorieProfessionnelleEmpru__c",
    "TechMail_ContratDeTravailEmprunteur__c", "TechMail_CategorieProfessionnelleCoEmpru__c",
    "TechMail_ContratDeTravailCoEmprunteur__c", "SituActu__c", "TypBien__c", "TypProj__c",
    "UsagBien__c", "Deja_souscrit_credit_immo__c", "Connaissances_en_immobilier__c",
    "MontPretPricip__c", "MontPretTxZero__c", "MontPretPel__c", "MontPretCEL__c",
    "MontPretRel__c", "MontAppPerso__c", "MontEstimTravaux__c", "DurSouhaitePret__c",
    "MensuSouhaitePret__c", "Taux_d_apport__c", "TxEndetApres__c", "TotRev__c",
    "TotCharges__c", "Residuel__c", "CreatedDate", "LastModifiedDate", "Origine__c",
    "StageName", "Avancement__c", "Nombre_de_banques_consultees__c",
    "A_une_proposition_de_sa_banque__c", "TotalProposition__c", "PropFinal__c",
    "Points_profil__c", "Points_profil_initiaux__c", "Points_profil_franchise__c",
    "Points_profil_initiaux_franchise__c", "Esperance_de_gain_plateforme__c",
    "Esperance_de_gain_plateforme_initiale__c", "Esperance_de_gain_franchise__c",
    "Esperance_de_gain_franchise_initiale__c", "HonorairMTX__c", "Description",
]

OFFER_HEADERS = [
    "Id", "Name", "Opportunity__c", "Partenaire__c", "TXHA__c", "DureePret_Mois__c",
    "TauxAss__c", "Etape_Source__c", "CreatedDate", "LastModifiedDate",
]

# Lineage columns stamped on every raw table at load.
LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"
LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

RAW_APPLICATIONS = "raw_opportunites"
RAW_OFFERS = "raw_propositions"

# Silver applications: columns kept from bronze, in output order, before the
# derived columns.
SILVER_APPLICATION_KEPT = [
    "opportunity_id", "date_creation", "origine", "etape", "avancement", "age_emprunteur",
    "banque_principale", "categorie_professionnelle", "contrat_travail", "situation_actuelle",
    "type_bien", "type_projet", "usage_bien", "montant_pret_principal",
    "montant_apport_personnel", "duree_souhaitee", "taux_apport", "taux_endettement",
    "total_revenus", "total_charges", "revenu_residuel", "points_profil",
    "esperance_gain_plateforme", "total_propositions",
]

# Application attributes brought onto each offer, with their silver offer names.
OFFER_APPLICATION_ATTRIBUTES = [
    ("type_projet", "type_projet"),
    ("usage_bien", "usage_bien"),
    ("montant_pret_principal", "montant_pret_principal"),
    ("montant_apport_personnel", "montant_apport_personnel"),
    ("origine", "origine_opportunite"),
    ("categorie_professionnelle", "categorie_professionnelle"),
    ("contrat_travail", "contrat_travail"),
    ("total_revenus", "total_revenus"),
    ("taux_endettement", "taux_endettement"),
    ("age_emprunteur", "age_emprunteur"),
]


def kinds(mapping: list[tuple[str, str, str]]) -> dict[str, str]:
    """Header -> kind for the checked (non-text) fields."""
    return {h: k for h, _, k in mapping if k != "text"}
