"""Rule tables and default parameters of the cleaning and analysis steps.

Every table is an ordered tuple; the first matching rule wins. Callers may
pass their own tables to the functions that use them.
"""

from __future__ import annotations

# Role-family rules: (family, keywords). A title matches when it contains any
# keyword, ignoring case, anywhere (inside words too). Unmatched titles are
# Data Analyst.
JOB_FAMILY_RULES = (
    ("Data Architect", ("architect", "warehouse")),
    ("Data Quality Assurance Analyst", ("quality",)),
    ("Data Visualization Analyst", ("visualization analyst", "data viz", "visualization specialist")),
    ("Data Analytics Manager", ("analytics manager",)),
    ("Business Analyst", ("business analyst", "ba", "business analysis")),
    ("Data Scientist", ("scientist", "science")),
    ("Data Engineer", ("engineer",)),
    ("Machine Learning Engineer", ("machine learning", "ml")),
    ("Business Intelligence Analyst", ("tableau", "looker", "intelligence", "bi")),
    ("Business Systems Analyst", ("systems analyst", "systems analytics")),
    ("Financial Data Analyst", ("finance", "financial", "quant", "stock")),
    ("Analytics Consultant", ("consult",)),
    ("Software Engineer", ("programmer", "coder")),
)
DEFAULT_JOB_FAMILY = "Data Analyst"

# Seniority rules matched like the family rules, case-insensitive, anywhere.
JOB_LEVEL_RULES = (
    ("Intern", ("intern", "co-op", "coop")),
    ("Senior", ("sr", "senior")),
    ("Entry-Level", ("entry level", "entry-level")),
    ("Junior", ("junior",)),
    ("Associate", ("associate",)),
    ("Lead", ("lead",)),
    ("Principal", ("principal",)),
    ("Manager", ("manager",)),
    ("Director", ("director",)),
    ("Vice President", ("vice president", "vp")),
)
# Then titles that are exactly a roman numeral with one space on each side,
# compared case-sensitively.
JOB_LEVEL_EXACT_TITLES = ((" I ", "I"), (" II ", "II"), (" III ", "III"))

# Career order of levels, used for pay progression and the state-level matrix.
LEVEL_ORDER = (
    "Intern", "Entry-Level", "Junior", "Associate", "Senior", "Lead", "Manager",
    "Principal", "Director", "Vice President",
)
JUNIOR_LEVELS = ("Intern", "Entry-Level", "Associate", "Junior")

# Two-letter state codes recognised after the last comma of a location.
STATE_NAMES = (
    ("AR", "Arkansas"), ("CA", "California"), ("CO", "Colorado"), ("KS", "Kansas"),
    ("MO", "Missouri"), ("NE", "Nebraska"), ("NJ", "New Jersey"), ("NM", "New Mexico"),
    ("OK", "Oklahoma"), ("TX", "Texas"), ("UT", "Utah"), ("VA", "Virginia"),
    ("WV", "West Virginia"), ("WY", "Wyoming"),
)

# Location text that marks a remote posting (a null location is filled with it).
REMOTE_LOCATION = "Anywhere"

# Inclusive salary bands of the distribution report, lowest first.
SALARY_BANDS = (
    (15080, 102069), (102070, 189058), (189059, 276047), (276048, 363036),
    (363037, 450025), (450026, 537014), (537015, 624000),
)

# Named companies and boards of the platform reports.
FOCUS_COMPANIES = ("Upwork", "Cox Enterprises", "Talentify.io", "Insight Global, Inc.", "Walmart")
FOCUS_PLATFORMS = (
    "Upwork", "LinkedIn", "ZipRecruiter", "Indeed", "Snagajob", "BeBee", "Built In",
    "aijobs.net", "The Elite Job", "Ladders",
)
TREND_PLATFORMS = ("Upwork", "LinkedIn", "ZipRecruiter", "Indeed")
TREND_SKILLS = ("sql", "excel", "tableau", "power_bi", "python")

DEFAULT_FAMILY = "Data Analyst"
DEFAULT_YEARS = (2023, 2024)
