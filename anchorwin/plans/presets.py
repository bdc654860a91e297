"""Clinical presets: the concept lists and codes behind the first-day features.

These values define what each feature means, so they are stated plainly
here, in one place, and the feature jobs are generated from them.
"""

from __future__ import annotations

# First-day window length in hours.
HORIZON_HOURS = 24

# Vital sign -> lower-cased chart item labels that measure it (exact match).
VITAL_LABELS = {
    "heart_rate": ["heart rate"],
    "sbp": ["non invasive blood pressure systolic", "arterial blood pressure systolic"],
    "dbp": ["non invasive blood pressure diastolic", "arterial blood pressure diastolic"],
    "resp_rate": ["respiratory rate"],
    "temperature": ["temperature celsius", "temperature fahrenheit"],
    "spo2": ["o2 saturation pulseoxymetry", "o2 saturation pulseoxymetry alarm - high",
             "o2 saturation pulseoxymetry alarm - low", "spo2"],
}
VITALS = list(VITAL_LABELS)
VITAL_STATS = ["min", "max", "mean"]

# Only this exact (case-sensitive) label is converted from Fahrenheit.
FAHRENHEIT_LABEL = "Temperature Fahrenheit"

# Valid range of each vital summary, bounds included.
VITAL_BOUNDS = {
    "heart_rate": (20, 250),
    "sbp": (30, 300),
    "dbp": (20, 200),
    "resp_rate": (5, 80),
    "temperature": (30, 43),
    "spo2": (40, 100),
}

# Tolerance of the min <= mean <= max order check.
ORDER_TOLERANCE = 1e-9

# Lab concept rules, in priority order: lower-cased label substring -> code.
LAB_RULES = [
    ("creatinine", "creat"),
    ("urea nitrogen", "bun"),
    ("sodium", "na"),
    ("potassium", "k"),
    ("chloride", "cl"),
    ("bicarbonate", "hco3"),
    ("glucose", "glucose"),
    ("white blood cells", "wbc"),
    ("hemoglobin", "hgb"),
    ("hematocrit", "hct"),
    ("platelet count", "plt"),
    ("lactate", "lactate"),
    ("anion gap", "anion_gap"),
]
LAB_FLUID = "blood"
LAB_NAMES = [code for _, code in LAB_RULES]
LAB_STATS = ["min", "max", "mean", "std", "first", "last", "count"]

# Input order descriptions (lower-cased) -> count column stem.
INPUT_DESCRIPTIONS = [
    ("continuous med", "continuous_med_count"),
    ("continuous iv", "continuous_iv_count"),
    ("bolus", "bolus_count"),
    ("drug push", "drug_push_count"),
    ("non iv meds", "non_iv_med_count"),
]

# Input order categories (lower-cased): code, count stem, ml-sum stem, flag stem.
INPUT_CATEGORIES = [
    ("01-drips", "drips_count", None, "any_drip"),
    ("02-fluids (crystalloids)", "crystalloid_count", "crystalloid_ml", "any_crystalloid"),
    ("03-iv fluid bolus", "iv_fluid_bolus_count", "iv_bolus_ml", "any_iv_bolus"),
    ("04-fluids (colloids)", "colloid_count", "colloid_ml", None),
    ("05-med bolus", "med_bolus_count", None, "any_med_bolus"),
    ("06-insulin (non iv)", "insulin_noniv_count", None, None),
    ("07-blood products", "blood_product_count", "blood_product_ml", "any_blood_product"),
    ("08-antibiotics (iv)", "antibiotic_iv_count", None, "any_antibiotic_iv"),
    ("09-antibiotics (non iv)", "antibiotic_noniv_count", None, None),
    ("10-prophylaxis (iv)", "prophylaxis_iv_count", None, None),
    ("11-prophylaxis (non iv)", "prophylaxis_noniv_count", None, None),
    ("12-parenteral nutrition", "parenteral_nutrition_count", None, "any_parenteral_nutrition"),
    ("13-enteral nutrition", "enteral_nutrition_count", "enteral_ml", "any_enteral_nutrition"),
    ("14-oral/gastric intake", "oral_gastric_count", "oral_gastric_ml", None),
    ("16-pre admission/non-icu", "pre_icu_count", None, None),
]

# Output items with their own volume and count columns.
OUTPUT_ITEMS = [226559, 226560, 226588, 226606, 227510]

# Prescription routes (upper-cased) -> column stem.
RX_ROUTES = [("IV", "iv"), ("PO/NG", "pong"), ("PO", "po"), ("SC", "sc"), ("IV DRIP", "iv_drip")]

# Drugs flagged when the lower-cased drug name contains them.
RX_DRUGS = ["norepinephrine", "vasopressin", "phenylephrine", "epinephrine", "propofol",
            "fentanyl", "dexmedetomidine", "midazolam", "insulin", "heparin", "vancomycin",
            "furosemide", "potassium chloride", "magnesium sulfate"]

# Drug classes: any drug of the list sets the class flag.
RX_CLASSES = {
    "vasopressor": ["norepinephrine", "vasopressin", "phenylephrine", "epinephrine"],
    "sedation": ["propofol", "fentanyl", "dexmedetomidine", "midazolam"],
}

# Procedure order categories (lower-cased) with a count column.
PROC_CATEGORIES = ["procedures", "imaging", "ventilation", "intubation/extubation",
                   "invasive lines", "peripheral lines", "tubes", "dialysis",
                   "communication", "significant events"]

# Procedure presence flags: flag stem -> category.
PROC_FLAGS = [
    ("any_ventilation", "ventilation"),
    ("any_intubation_extubation", "intubation/extubation"),
    ("any_invasive_line", "invasive lines"),
    ("any_peripheral_line", "peripheral lines"),
    ("any_tube", "tubes"),
    ("any_dialysis", "dialysis"),
    ("any_imaging", "imaging"),
]

# Procedure items with their own count and mean-value columns.
PROC_ITEMS = [224275, 225459, 224277, 225402, 225752, 225792]

# Radiology finding flags: column -> regular expression on lower-cased note text.
NOTE_PATTERNS = {
    "rad_ct_24h": r"\bct\b|computed tomography",
    "rad_mri_24h": r"\bmri\b|magnetic resonance",
    "rad_xray_24h": r"x-ray|xray|radiograph|portable chest|pa and lateral|ap portable",
    "rad_ultrasound_24h": r"ultrasound|\bu/s\b|\bus\b|sonograph",
    "kw_hemorrhage_24h": r"hemorrhage|haemorrhage|bleed|hematoma|haematoma",
    "kw_edema_24h": r"edema|oedema|swelling",
    "kw_pneumonia_24h": r"pneumonia|consolidation",
    "kw_effusion_24h": r"effusion",
    "kw_stroke_24h": r"stroke|infarct|ischemi",
    "kw_fracture_24h": r"fracture",
    "kw_postop_24h": r"postop|post-op|post operative|postoperative",
    "kw_intubation_24h": r"intubat|endotracheal tube|ett\b",
    "kw_line_24h": r"central line|picc|catheter|ng tube|enteric tube|chest tube",
}
NOTE_FLAGS = list(NOTE_PATTERNS)

# Separator between a stay's note texts.
NOTE_SEPARATOR = "\n\n"

# Labelled buckets: edges, which side is closed, labels.
LOS_BUCKETS = ([0.0, 1.0, 3.0, 7.0, float("inf")], "left", ["<1 day", "1-3 days", "3-7 days", "7+ days"])
AGE_BUCKETS = ([0.0, 40.0, 60.0, 75.0, 200.0], "left", ["<40", "40-59", "60-74", "75+"])
NOTE_COUNT_BUCKETS = ([-1.0, 0.0, 1.0, 2.0, 100.0], "right", ["0", "1", "2", "3+"])

# Class cuts of the two classification targets, in days.
BINARY_CUT_DAYS = 2.0
THREE_CLASS_CUTS_DAYS = (2.0, 5.0)
BINARY_CLASSES = ["short", "longer"]
THREE_CLASSES = ["short", "medium", "long"]

# Admission context features.
CONTEXT_NUMERIC = ["anchor_age", "hours_from_hosp_admit_to_icu", "ed_length_hours", "icu_admit_hour"]
CAT4 = ["gender", "first_careunit", "admission_type", "admission_location"]
CAT8 = CAT4 + ["insurance", "language", "marital_status", "race"]
