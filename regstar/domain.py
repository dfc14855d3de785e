"""Vehicle-registration vocabulary: record slots, labels, lists and defaults.

Every value that must stay fixed for results to be right lives here, so the
operators can take them as arguments and stay generic.
"""

from __future__ import annotations

# 0-based positions of the used fields in a positional export record.
SLOT_COUNTY = 9
SLOT_CITY = 10
SLOT_STATE = 11
SLOT_ZIP = 12
SLOT_MODEL_YEAR = 13
SLOT_MAKE = 14
SLOT_MODEL = 15
SLOT_EV_TYPE = 16
SLOT_CAFV = 17
SLOT_RANGE = 18
SLOT_MSRP = 19
SLOT_DISTRICT = 20
SLOT_VEHICLE_ID = 21
SLOT_VIN = 8
SLOT_POINT = 22
SLOT_UTILITY = 23
SLOT_TRACT = 24

# Raw slots whose text forms the lineage hash, in hash order: id, VIN, make,
# model, model year, EV type, range, ZIP.
FINGERPRINT_SLOTS = (21, 8, 14, 15, 13, 16, 18, 12)
FINGERPRINT_SEPARATOR = "|"

# Validation rules, in the order they are checked: (raw slot, rejection reason).
REJECTION_RULES = (
    (SLOT_VEHICLE_ID, "NULL DOL_VEHICLE_ID"),
    (SLOT_VIN, "NULL VIN"),
    (SLOT_EV_TYPE, "NULL EV_TYPE"),
)

# Characters after which title-casing starts a new word (besides white space).
TITLE_WORD_BREAKS = "-.,/&()"

# The two accepted EV types.
BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
ACCEPTED_EV_TYPES = (BEV, PHEV)
BEV_PREFIX = "Battery"

# Maker tiers.
TESLA_MAKE = "TESLA"
STARTUP_MAKES = ("RIVIAN", "LUCID", "POLESTAR", "FISKER")

# Region groups of Washington counties.
HOME_STATE = "WA"
METRO_COUNTIES = ("King", "Pierce", "Snohomish", "Kitsap", "Thurston", "Clark")
EASTERN_COUNTIES = ("Spokane", "Yakima", "Benton", "Franklin")
REGION_OUT_OF_STATE = "Out-of-State"
REGION_METRO = "Western WA (Metro)"
REGION_EASTERN = "Eastern WA"
REGION_OTHER = "Western WA (Other)"

# Model-year calendar of the date dimension.
FIRST_MODEL_YEAR = 1999
LAST_MODEL_YEAR = 2026

# Bronze expectations.
EXPECTED_DATASET_NAME = "Registered Plug-in Vehicles - Statewide Extract"
EXPECTED_COLUMN_COUNT = 28
EXPECTED_RECORD_COUNT = 22183
FRESHNESS_HOURS = 24

# Status and audit labels.
STATUS_SUCCESS = "SUCCESS"
RUN_AUDIT_NAME = "EVENT_DRIVEN_PIPELINE_RUN"

# Partner cohort defaults.
COHORT_SIZE = 5000
COHORT_SEED = "42"
COHORT_CAMPAIGN = "CAMPAIGN_2024_Q1"
OVERLAP_MIN_GROUP = 5
PARTNER_VIN_MAX = 10
PARTNER_TEXT_MAX = 50

# Chat intents with their keywords, in tie-break order; a question with no
# keyword hit falls back to the last one.
INTENT_KEYWORDS = (
    ("yoy_growth", ("yoy", "year over year", "growth", "trend", "annual", "growing")),
    ("regional_adoption", ("region", "county", "adoption", "where", "location", "geographic",
                           "area", "king", "snohomish")),
    ("bev_vs_phev", ("bev", "phev", "battery", "plug-in", "hybrid", "penetration", "vehicle type",
                     "type split", "electric type")),
    ("tesla_market_share", ("tesla", "market share", "manufacturer", "brand", "compare", "vs other",
                            "oem")),
    ("cafv_eligibility", ("cafv", "eligible", "incentive", "clean fuel", "alternative fuel",
                          "percentage eligible")),
    ("trending_models", ("model", "trending", "popular", "top", "rank", "model 3", "model y", "leaf",
                         "bolt")),
    ("total_overview", ("total", "how many", "count", "overview", "summary", "all", "registrations",
                        "dataset")),
)
DEFAULT_INTENT = "total_overview"

# The follow-up questions that the chat suggests after each intent.
SUGGESTED_FOLLOWUPS = {
    "yoy_growth": ("regional_adoption", "bev_vs_phev"),
    "regional_adoption": ("tesla_market_share", "yoy_growth"),
    "bev_vs_phev": ("yoy_growth", "cafv_eligibility"),
    "tesla_market_share": ("trending_models", "regional_adoption"),
    "cafv_eligibility": ("bev_vs_phev", "yoy_growth"),
    "trending_models": ("tesla_market_share", "yoy_growth"),
    "total_overview": ("yoy_growth", "regional_adoption"),
}

# Landing-folder listing pattern (SQL LIKE, case-blind).
LANDING_PATTERN = "%ev_population%"
# What the name of a landed export contains.
EXPORT_NAME = "ev_population"
