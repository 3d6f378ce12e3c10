"""Declared schemas of the raw (bronze) tables, their keys and their source systems.

Every field is nullable so that bad rows reach the cleaning rules instead of failing the read.
Declaring the schema avoids an inference pass over the data and keeps column order stable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw record schemas, in table order, as Spark DDL. `extracted_at` is the landing time of the snapshot.
RAW_DDL: dict[str, str] = {
    "departements": (
        "id BIGINT, nom STRING, code STRING, responsable STRING, budget DOUBLE, "
        "created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    "etudiants": (
        "id BIGINT, matricule STRING, nom STRING, prenom STRING, date_naissance DATE, email STRING, "
        "departement_id BIGINT, annee_etude BIGINT, statut STRING, moyenne_generale DOUBLE, "
        "created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    "enseignants": (
        "id BIGINT, matricule STRING, nom STRING, prenom STRING, email STRING, grade STRING, "
        "departement_id BIGINT, specialite STRING, created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    "cours": (
        "id BIGINT, code STRING, intitule STRING, credits BIGINT, heures_cm BIGINT, heures_td BIGINT, "
        "heures_tp BIGINT, enseignant_id BIGINT, departement_id BIGINT, semestre STRING, "
        "created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    "inscriptions": (
        "id BIGINT, etudiant_id BIGINT, cours_id BIGINT, annee_academique STRING, "
        "date_inscription TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    "notes": (
        "id BIGINT, etudiant_id BIGINT, cours_id BIGINT, note_cc DOUBLE, note_exam DOUBLE, "
        "note_finale DOUBLE, mention STRING, annee_academique STRING, created_at TIMESTAMP_NTZ, "
        "extracted_at TIMESTAMP_NTZ"
    ),
    "feedbacks_cours": (
        "_id STRING, cours_code STRING, cours_intitule STRING, annee_academique STRING, "
        "etudiant_matricule STRING, notes STRUCT<qualite_contenu: BIGINT, clarte_explications: BIGINT, "
        "disponibilite_enseignant: BIGINT, pertinence_tp: BIGINT, difficulte: BIGINT>, "
        "note_globale DOUBLE, commentaire STRING, points_positifs ARRAY<STRING>, "
        "points_amelioration ARRAY<STRING>, recommande BOOLEAN, created_at TIMESTAMP_NTZ, "
        "extracted_at TIMESTAMP_NTZ"
    ),
    "candidatures": (
        "_id STRING, numero STRING, candidat STRUCT<nom: STRING, prenom: STRING, email: STRING, "
        "telephone: STRING, nationalite: STRING, date_naissance: TIMESTAMP_NTZ>, "
        "formation_souhaitee STRING, departement STRING, annee_entree BIGINT, "
        "documents STRUCT<bac: STRUCT<serie: STRING, mention: STRING, annee: BIGINT, etablissement: STRING>, "
        "licence: STRUCT<mention: STRING, annee: BIGINT, etablissement: STRING>, releve_notes: BOOLEAN, "
        "lettre_motivation: BOOLEAN, piece_identite: BOOLEAN, cv: BOOLEAN, visa_etudiant: BOOLEAN>, "
        "scores STRUCT<note_dossier: DOUBLE, test_admission: DOUBLE, entretien: DOUBLE>, statut STRING, "
        "created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    "absences": (
        "id BIGINT, etudiant_matricule STRING, cours_code STRING, date STRING, heure STRING, "
        "justifiee BOOLEAN, motif STRING, extracted_at TIMESTAMP_NTZ"
    ),
    "bourses": (
        "id BIGINT, etudiant_matricule STRING, type_bourse STRING, montant_mensuel BIGINT, duree_mois BIGINT, "
        "annee_academique STRING, source_financement STRING, statut STRING, extracted_at TIMESTAMP_NTZ"
    ),
    "emplois_du_temps": (
        "id BIGINT, cours_code STRING, intitule STRING, enseignant STRING, salle STRING, jour STRING, "
        "heure_debut STRING, heure_fin STRING, type STRING, departement STRING, semaine BIGINT, "
        "extracted_at TIMESTAMP_NTZ"
    ),
}

# Raw tables that are landed and analysed, but have no silver rule.
RAW_DDL |= {
    "salles": (
        "id BIGINT, nom STRING, capacite BIGINT, type STRING, batiment STRING, disponible BOOLEAN, "
        "extracted_at TIMESTAMP_NTZ"
    ),
    "evenements": (
        "_id STRING, titre STRING, type STRING, date_debut TIMESTAMP_NTZ, date_fin TIMESTAMP_NTZ, lieu STRING, "
        "description STRING, organisateur STRUCT<nom: STRING, email: STRING>, participants_attendus BIGINT, "
        "participants_inscrits BIGINT, diplomes_prevus BIGINT, tags ARRAY<STRING>, prix ARRAY<STRING>, "
        "intervenants ARRAY<STRING>, statut STRING, created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
}

# Source system of each raw table, as recorded in snapshot manifests.
SOURCE_OF: dict[str, str] = {
    "departements": "postgresql",
    "etudiants": "postgresql",
    "enseignants": "postgresql",
    "cours": "postgresql",
    "inscriptions": "postgresql",
    "notes": "postgresql",
    "feedbacks_cours": "mongodb",
    "candidatures": "mongodb",
    "absences": "api_rest",
    "bourses": "api_rest",
    "emplois_du_temps": "api_rest",
    "salles": "postgresql",
    "evenements": "mongodb",
}

RELATIONAL_TABLES = ["departements", "etudiants", "enseignants", "cours", "inscriptions", "notes"]
DOCUMENT_TABLES = ["feedbacks_cours", "candidatures"]
REST_TABLES = ["absences", "bourses", "emplois_du_temps"]
RAW_TABLES = RELATIONAL_TABLES + DOCUMENT_TABLES + REST_TABLES
ALL_TABLES = [*RAW_TABLES, "salles", "evenements"]

SNAPSHOT_COLUMN = "extracted_at"


def raw_schema(table: str) -> StructType:
    """Declared schema of a raw table, including its `extracted_at` column."""
    return StructType.fromDDL(RAW_DDL[table])


def record_schema(table: str) -> StructType:
    """Declared schema of a raw table's records, without the snapshot column."""
    return StructType([f for f in raw_schema(table).fields if f.name != SNAPSHOT_COLUMN])


def identity_column(table: str) -> str:
    """The first column, which identifies a record across snapshots (`id`, or `_id` for documents)."""
    return RAW_DDL[table].split(maxsplit=1)[0]
