"""The indicators, flows and measures that make up the accounts."""

# Indicator codes for population, GDP at current prices and GDP at constant prices.
POPULATION = "SP.POP.TOTL"
GDP = "NY.GDP.MKTP.CD"
CONSTANT_PRICE_GDP = "NY.GDP.MKTP.KD"

# Weight indicators used to impute missing values, keyed by column name.
WEIGHTS = {"population": POPULATION, "gdp": GDP}

SIDES = ("paid", "rec")

# (paid, received) indicator codes for each flow in the indicator panel.
PANEL_FLOWS = {
    "primary_income": ("BM.GSR.FCTY.CD", "BX.GSR.FCTY.CD"),
    "remittances": ("BM.TRF.PWKR.CD.DT", "BX.TRF.PWKR.CD.DT"),
    "aid": ("DC.ODA.TOTL.CD", "DT.ODA.ODAT.CD"),
}
FLOW_INDICATORS = tuple(code for codes in PANEL_FLOWS.values() for code in codes)
ACCOUNT_INDICATORS = (POPULATION, GDP, *FLOW_INDICATORS)

# Balance-of-payments codes: the entry code for each side, and the items in use.
BOP_ENTRIES = {"paid": "DB_T", "rec": "CD_T"}
COMPENSATION_TITLE = "Compensation of employees"
COMPENSATION_ITEM = "D1"
PRIMARY_INCOME_ITEM = "PI0"

FLOWS = ("compensation", *PANEL_FLOWS)

# Each account is a signed sum of flows. Primary income covers both labour and capital, so
# investment income is primary income minus compensation of employees.
ACCOUNTS = {
    "remittances": {"remittances": 1},
    "investment": {"primary_income": 1, "compensation": -1},
    "aid": {"aid": 1},
}

# Published measures, each mapped to its (account, side).
MEASURES = {
    "RemPaid": ("remittances", "paid"),
    "RemRec": ("remittances", "rec"),
    "InvPaid": ("investment", "paid"),
    "InvRec": ("investment", "rec"),
    "AidPaid": ("aid", "paid"),
    "AidRec": ("aid", "rec"),
}

# Years for which accounts are published, and the current classification version.
BENCHMARK_YEARS = (2004, 2007, 2011, 2014, 2017, 2019, 2023)
LATEST_YEAR = BENCHMARK_YEARS[-1]
LATEST_VERSION = "v12"

# The year that revisions may add beyond the end of the panel.
UPCOMING_YEAR = 2025
