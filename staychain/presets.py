"""Study presets: concept lists, name phrases and category levels.

These values define the study and must stay as they are for results to agree
with earlier runs of the same study. They are plain data; every job takes them
as overridable arguments.
"""

from __future__ import annotations

# Visit concept of an inpatient stay, and the inclusive range of site numbers.
INPATIENT_VISIT_CONCEPT = 9201
SITE_RANGE = (1, 13)

# Default chain and marker parameters.
GAP_HOURS = 6
RATE_MIN_THRESHOLD = 1.0
RATE_RAW_THRESHOLD = 2.0
MIN_TYPES_THRESHOLD = 6

# Intensive-care procedure seeds: domain, vocabularies and lower-case name phrases.
PROCEDURE_DOMAIN = "Procedure"
PROCEDURE_VOCABULARIES = ("SNOMED", "CPT4", "HCPCS")
PROCEDURE_PHRASES = (
    "mechanical ventilation",
    "endotracheal intubation",
    "insertion of arterial line",
    "arterial catheter",
    "central venous catheter",
    "central line insertion",
)

# Vasopressor seeds: RxNorm ingredients found by exact lower-case name.
DRUG_DOMAIN = "Drug"
VASOPRESSOR_VOCABULARY = "RxNorm"
VASOPRESSOR_SEED_CLASS = "Ingredient"
VASOPRESSOR_NAMES = (
    "norepinephrine",
    "noradrenaline",
    "epinephrine",
    "adrenaline",
    "dopamine",
    "phenylephrine",
    "vasopressin",
    "dobutamine",
)
# Drug concept classes kept after expanding the vasopressor seeds.
VASOPRESSOR_CLASSES = (
    "Ingredient",
    "Clinical Drug",
    "Branded Drug",
    "Clinical Dose Group",
    "Branded Dose Group",
)

# Route concepts whose lower-case name contains this text count as intravenous.
ROUTE_DOMAIN = "Route"
IV_ROUTE_PHRASE = "intraven"

# Insulin drug concept ids (24), counted in the first day of a chain.
INSULIN_CONCEPT_IDS = (
    1596977, 19078555, 1550023, 19058398, 1502905, 1567198, 19078557, 19078559,
    46221581, 1361675, 19012678, 35749499, 46234049, 19012266, 1361676, 19090249,
    1590165, 19078554, 1586346, 19012507, 19012679, 19078556, 40166274, 19078552,
)

# Glucose measurement concept ids (15).
GLUCOSE_CONCEPT_IDS = (
    3004501, 3000483, 3031266, 3034962, 44816672, 3044242, 82947,
    4144235, 3014053, 3011424, 3033408, 3004077, 2212359, 3037110, 4149519,
)

# Comorbidity groups: group name -> ancestor concept ids, as the study defines them.
COMORBIDITY_ANCESTORS = {
    "diabetes": (201820, 4193704, 201826),
    "hypertension": (316866, 320128, 4322024, 192680, 35207668, 4339214, 319826, 4013643),
    "heart_failure": (
        315295, 40480603, 44782733, 443587, 40481042, 44782719, 4242669, 319034,
        439846, 4233424, 314378, 44782718, 35207793, 45533456, 37309625, 35207673,
        4014159, 35207670, 35207669, 45576878, 1326606, 1569178, 1326608, 45586587,
    ),
    "cancer": (439847, 443392),
    "copd": (255573, 4110056, 35208025, 35208024),
    "sepsis": (
        132797, 40493038, 40491960, 40487064, 37394658, 35205553, 45577803, 46269946,
        40487059, 40491961, 40489908, 40489910, 40486631, 40493415, 40489912, 40489909,
        40487616, 40489907, 37312594, 45548977, 36716312, 45532833, 45552179, 4102318,
        37163131, 45595586,
    ),
    "malnutrition": (4233565, 4098458, 4156515, 4096196, 35206968, 35206967, 4101278, 436078, 437832),
    "vte": (
        440417, 40481089, 4108356, 45772786, 4327889, 44782732, 4110190, 40479606, 43530605,
        4213731, 45572084, 45768439, 198446, 4170620, 4337373, 432656, 4258295, 4006294,
        193512, 40480461, 1553749, 4274969, 45533441, 45601094, 35207867, 45538453, 45538456,
        375557, 201730,
    ),
    "aki": (197320,),
    "endstage_renal_failure": (4030520,),
    "liver_cirrhosis": (4064161,),
    "ischemic_stroke": (4310996,),
}

# Order of the twelve comorbidity flag columns in outputs.
COMORBIDITY_FLAGS = (
    "diabetes",
    "hypertension",
    "heart_failure",
    "copd",
    "cancer",
    "sepsis",
    "malnutrition",
    "vte",
    "aki",
    "endstage_renal_failure",
    "liver_cirrhosis",
    "ischemic_stroke",
)

# Demographics: the fixed reference year for age and the sex concept ids.
REFERENCE_YEAR = 2025
MALE_CONCEPT = 8507
FEMALE_CONCEPT = 8532
MIN_ADULT_AGE = 18

# Glucose bands (mg/dL) on the time-weighted average and its plausibility range.
GLUCOSE_LOW = 70
GLUCOSE_HIGH = 180
GLUCOSE_QC_LOW = 30
GLUCOSE_QC_HIGH = 1000

# Follow-up horizon of the survival outcome, in days.
HORIZON_DAYS = 28
# Hours counted for first-day exposure and glucose.
FIRST_DAY_HOURS = 24

# Category level orders used when sorting by a category.
INSULIN_LEVELS = ("0", "1-2", "3-5", "6-10", ">10")
GLUCOSE_LEVELS = ("Normal", "Hypoglycemic", "Hyperglycemic")
SEX_LEVELS = ("Male", "Female")
QC_LEVELS = ("Valid", "Low implausible", "High implausible", "Missing")
COMORBIDITY_GROUP_LEVELS = ("0", "1", "2", "3", "4+")
