"""Business thresholds, labels and weights of the records lake, as data.

Labels stay in French: they are values of the data contract read by downstream consumers.
"""

from __future__ import annotations

# Student statuses accepted by the student cleaning rule (exact text).
VALID_STUDENT_STATUSES = ("actif", "suspendu", "diplome")
ACTIVE_STATUS = "actif"

# Study level label of each year of study 1-5; anything else is "Inconnu".
LEVEL_BY_YEAR = {1: "L1", 2: "L2", 3: "L3", 4: "M1", 5: "M2"}
UNKNOWN_LEVEL = "Inconnu"
LEVEL_ORDER = ("L1", "L2", "L3", "M1", "M2", "Inconnu")

# Stored general average from which a student is a potential scholarship holder.
SCHOLARSHIP_AVERAGE = 14.0

# Grades are on 0-20; a grade from the pass mark is a pass.
GRADE_MIN, GRADE_MAX = 0.0, 20.0
PASS_MARK = 10.0

# Honours bands of a final grade: (lowest grade, label), and the label below every band.
HONOURS_BANDS = ((16.0, "Très Bien"), (14.0, "Bien"), (12.0, "Assez Bien"), (10.0, "Passable"))
HONOURS_FAIL = "Ajourné"

# Course feedback ratings are on 0-5; a rating from 3.5 means satisfied.
RATING_MIN, RATING_MAX = 0.0, 5.0
SATISFIED_RATING = 3.5

# Risk score: points per unjustified absence, and grade penalties.
RISK_POINTS_PER_UNJUSTIFIED = 10
RISK_PENALTY_NO_GRADES = 40
RISK_PENALTY_BELOW_PASS = 50  # exact mean below 10
RISK_PENALTY_BELOW_FAIR = 25  # exact mean below 12
RISK_FAIR_MARK = 12.0

# Risk level bands of the score: (lowest score, label), and the label below every band.
RISK_BANDS = ((60, "Critique"), (30, "Élevé"), (10, "Modéré"))
RISK_LOW = "Faible"
AT_RISK_LEVELS = ("Critique", "Élevé")

# Default parameters of the lookups, landing requests and reports.
DEFAULT_SCHOLARSHIP_YEAR = "2024-2025"
DEFAULT_WEEK = 1
DEFAULT_DEPARTMENT = "INF"
WATCHLIST_SIZE = 8
SATISFACTION_TARGET_PCT = 80.0
HISTOGRAM_BINS = 10
