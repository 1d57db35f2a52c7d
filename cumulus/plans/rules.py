"""Business rules and fixed values of the case-feed reports."""

# A row is a cruise ship when its province or country contains one of these
# texts (case-sensitive).
SHIP_PATTERNS = {
    "province": ["Grand Princess", "Diamond Princess"],
    "country": ["Diamond Princess", "MS Zaandam"],
}

# Whole-value country aliases applied by cleaning.
COUNTRY_ALIASES = {"Mainland China": "China"}

# Populations that replace the lookup value for these feed country names.
# The two Congos carry their own figures (Brazzaville the smaller).
POPULATION_OVERRIDES = {
    "Burma": 54409800,
    "Congo (Brazzaville)": 5518087,
    "Congo (Kinshasa)": 89561403,
    "Cote d'Ivoire": 26378274,
    "Czechia": 10708981,
    "Kosovo": 1793000,
    "Saint Kitts and Nevis": 53109,
    "Saint Vincent and the Grenadines": 110854,
    "Taiwan*": 23806638,
    "US": 330541757,
    "West Bank and Gaza": 4543126,
}

# Label of the current outbreak and its years in the epidemic comparison.
CURRENT_EPIDEMIC = ("COVID-19", 2019, 2020)

# Earlier epidemics: name, start year, end year, confirmed cases, deaths.
EARLIER_EPIDEMICS = [
    ("SARS", 2003, 2004, 8096, 774),
    ("EBOLA", 2014, 2016, 28646, 11323),
    ("MERS", 2012, 2017, 2494, 858),
    ("H1N1", 2009, 2010, 6724149, 19654),
]

# Rankings of the country scorecard: metric and the guard a country must pass.
LEADERBOARD_METRICS = [
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "deaths_per_100_cases",
    "recovered_per_100_cases",
    "new_cases",
    "cases_per_million",
    "week_change",
    "week_pct_increase",
]
MIN_POPULATION_FOR_PER_CAPITA = 1_000_000
MIN_CONFIRMED_FOR_WEEK_PCT = 100
TOP_K = 15
LOOKBACK_DAYS = 7
