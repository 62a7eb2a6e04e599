"""Business constants of the aid-flow cube.

Every value here is a rule of the cube definition: names compare exactly (case,
spaces and accents matter), and codes are the ones the lookup tables use.
Operators take these as defaults and accept replacements as arguments.
"""

from __future__ import annotations

# Transaction amounts are reported in millions of constant dollars.
AMOUNT_SCALE = 1_000_000

# Donor class codes of the `bi_multi` column; any other value is bilateral.
MULTILATERAL_CODE = 4
PRIVATE_CODE = 6

# Donors whose private flag is cleared because they report a few rows as private
# by mistake; tested on the raw reported donor name, before names are standardised.
PRIVATE_FLAG_EXEMPT_DONORS = ("Denmark", "Hungary", "Korea")

# Standard donor name that always counts as an EU member.
EU_INSTITUTIONS = "EU Institutions"

# Label of the all-recipients and all-donors subtotal.
WORLD = "World"

# Donor group labels, one per donor class flag.
MULTILATERAL_GROUP = "Multilateral"
EU_GROUP = "EU Members and Institutions"
PRIVATE_GROUP = "Private Donors"
BILATERAL_GROUP = "Bilateral Donors"

# Regional recipients and the region code each one is counted under, whatever the
# country-year lookup says (alphabetical by recipient).
REGIONAL_RECIPIENT_REGIONS = {
    "Africa, regional": "SSA",
    "America, regional": "LAC",
    "Asia, regional": "ASIA",
    "Caribbean & Central America, regional": "LAC",
    "Caribbean, regional": "LAC",
    "Central America, regional": "LAC",
    "Central Asia, regional": "ASIA",
    "Eastern Africa, regional": "SSA",
    "Europe, regional": "E&E",
    "Far East Asia, regional": "ASIA",
    "Melanesia, regional": "OCE",
    "Micronesia, regional": "OCE",
    "Middle Africa, regional": "SSA",
    "Middle East, regional": "MENA",
    "North of Sahara, regional": "MENA",
    "Oceania, regional": "OCE",
    "Polynesia, regional": "OCE",
    "South & Central Asia, regional": "ASIA",
    "South America, regional": "LAC",
    "South Asia, regional": "ASIA",
    "South of Sahara, regional": "SSA",
    "Southern Africa, regional": "SSA",
    "States Ex-Yugoslavia unspecified": "E&E",
    "Western Africa, regional": "SSA",
}

# Recipients that are not countries: they never get a country row, but their money
# reaches the region and World subtotals (alphabetical).
NON_COUNTRY_RECIPIENTS = (
    "Africa, regional",
    "America, regional",
    "Asia, regional",
    "Bilateral, unspecified",
    "Caribbean & Central America, regional",
    "Caribbean, regional",
    "Central America, regional",
    "Central Asia, regional",
    "Eastern Africa, regional",
    "Europe, regional",
    "Far East Asia, regional",
    "Melanesia, regional",
    "Micronesia, regional",
    "Middle Africa, regional",
    "Middle East, regional",
    "Multi-Region",
    "North of Sahara, regional",
    "Oceania, regional",
    "Polynesia, regional",
    "South & Central Asia, regional",
    "South America, regional",
    "South Asia, regional",
    "South of Sahara, regional",
    "Southern Africa, regional",
    "States Ex-Yugoslavia unspecified",
    "Western Africa, regional",
)

# Display names of region codes in the cube. E&E is deliberately absent: it is
# shown as the code itself.
REGION_DISPLAY_NAMES = {
    "ASIA": "Asia",
    "LAC": "Latin America and the Caribbean",
    "MENA": "Middle East and North Africa",
    "NAM": "North America",
    "OCE": "Oceania",
    "SSA": "Sub-Saharan Africa",
    "World": "World",
}

# Top-sector bands of three-digit sector codes: (first code, last code, band).
SECTOR_BANDS = (
    (100, 199, "Social Infrastructure & Services"),
    (200, 299, "Economic Infrastructure & Services"),
    (300, 399, "Production Sectors"),
    (400, 499, "Multi-Sector/Cross-Cutting"),
    (500, 699, "Budget, Debt, or Food Assistance"),
    (700, 899, "Humanitarian Aid"),
)
# Band of every other non-NULL sector code.
OTHER_SECTOR_BAND = "Other and Administrative Costs"

# Display ranks pinned ahead of every single donor.
PINNED_DONOR_RANKS = {
    "World": -5,
    "Multilateral": -4,
    "Bilateral Donors": -3,
    "Private Donors": -2,
}

# Five-class "Blues" map palette, lightest first, and the colour of shapes without data.
MAP_COLORS = ("#EFF3FF", "#BDD7E7", "#6BAED6", "#3182BD", "#08519C")
NO_DATA_COLOR = "lightgray"

# Quantile levels of the map class breaks.
BREAK_PROBABILITIES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

# Selection value meaning "no condition" in the flow and sector lists.
ALL = "All"

# Only aid years after this one reach the cube.
YEAR_FLOOR = 1999
