"""Defaults of the cleaning job, overridable in every operator."""

from __future__ import annotations

import math

# Sign a lab writes for a result below the reporting level (a non-detect).
NON_DETECT_SIGN = "<"

# Non-detects are imputed at MRL divided by this value.
IMPUTATION_DIVISOR = math.sqrt(2.0)

# Characters of the ZIP code that form an area.
AREA_PREFIX_LENGTH = 3

# Contaminants the job removes because they were detected fewer than 1,000 times.
EXCLUDED_CONTAMINANTS = (
    "PFDA", "PFUnA", "8:2 FTS", "PFHpS", "NFDHA", "ADONA", "PFDoA", "4:2 FTS",
    "PFMPA", "NMeFOSAA", "PFMBA", "NEtFOSAA", "9Cl-PF3ONS", "PFTrDA",
    "11Cl-PF3OUdS", "PFTA", "PFEESA", "PFPeS", "HFPO-DA", "PFNA", "6:2 FTS",
)

# Territory and tribal-nation codes the job removes.
EXCLUDED_TERRITORIES = ("AS", "GU", "MP", "VI", "PR", "NN")

# Detection-count threshold that the fixed exclusion list stands for.
MIN_DETECTIONS = 1000

# Number of analytes a fully monitored system reports.
FULL_COVERAGE = 29

# Survey answer ranks: a higher rank is more informative; anything else ranks -1.
ANSWER_RANKS = {"Yes": 2, "DK": 1, "No": 0}
UNRANKED = -1

# Survey questions used by the job.
PRIOR_PFAS_QUESTION = "PFASOccurrence"
KNOWN_SOURCES_QUESTION = "PotentialPFASSources"
SOURCE_DETAIL_QUESTION = "PotentialPFASSourcesDetail"
TREATMENT_QUESTION = "PFASTreatment"

# Treatment answer meaning "no PFAS treatment".
UNTREATED_CODE = "NMT"

# Potential PFAS source codes and the flag column each becomes, in output order.
SOURCE_CODES = (
    ("AO", "Src_Airport"),
    ("MB", "Src_MilitaryBase"),
    ("MF", "Src_Manufacturing"),
    ("FT", "Src_FireTraining"),
    ("CW", "Src_ChemicalWaste"),
    ("WM", "Src_WasteMgmt"),
    ("FM", "Src_Farm"),
    ("FP", "Src_FireStation"),
    ("CC", "Src_ChemicalCompany"),
    ("MM", "Src_Mining"),
    ("PC", "Src_PlatingChrome"),
    ("SC", "Src_Semiconductor"),
    ("TA", "Src_TextileApparel"),
    ("HW", "Src_HazardousWaste"),
    ("PR", "Src_PaperRecycling"),
    ("OG", "Src_OilGas"),
    ("PP", "Src_PaperPulp"),
    ("CE", "Src_ChemicalElectronics"),
    ("FF", "Src_FoodProcessing"),
    ("UW", "Src_UpstreamWWTP"),
    ("CT", "Src_CoatingTanning"),
    ("PS", "Src_PFASSpill"),
    ("UT", "Src_UpstreamDischarge"),
    ("OT", "Src_Other"),
)
SOURCE_COLUMNS = tuple(name for _, name in SOURCE_CODES)

# Unit spellings and the divisor that converts each to micrograms per litre.
# U+00B5 (micro sign) and U+03BC (Greek mu) are both used for micro.
UNIT_DIVISORS = (
    ("µg/L", 1.0),
    ("μg/L", 1.0),
    ("ug/L", 1.0),
    ("ng/L", 1000.0),
)
VALID_UNITS = tuple(u for u, _ in UNIT_DIVISORS)

# Valid result signs.
VALID_SIGNS = ("<", "=")

# Results reported this many days after collection are late.
LATE_AFTER_DAYS = 150

# Analytes whose detection marks a system as affected in the risk model.
MAIN_PFAS = ("PFOA", "PFOS", "PFHxS", "PFBS", "PFHxA", "PFBA", "PFPeA", "PFHpA")

# Maximum contaminant levels of the national drinking-water rule for PFAS,
# in micrograms per litre (4.0 ng/L for PFOA and PFOS, 10 ng/L for PFHxS,
# PFNA and HFPO-DA).
MAXIMUM_LEVELS = {"PFOA": 0.004, "PFOS": 0.004, "PFHxS": 0.01, "PFNA": 0.01, "HFPO-DA": 0.01}

# Health-based water concentrations of the national rule's Hazard Index for
# PFAS mixtures, in micrograms per litre (10 ng/L for HFPO-DA, PFNA and PFHxS,
# 2000 ng/L for PFBS); a system exceeds the index when the ratios sum above 1.
HAZARD_INDEX_LEVELS = {"HFPO-DA": 0.01, "PFBS": 2.0, "PFNA": 0.01, "PFHxS": 0.01}

# Default screening thresholds, in micrograms per litre.
DEFAULT_THRESHOLDS = {"PFOA": 0.004, "PFOS": 0.004}

# Text that a delimited reader treats as missing, as pandas does by default.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
