"""Study constants: cycles, eras, labels, crosswalks, thresholds and layouts.

Everything specific to the coronary-heart-disease study lives here, so the
operators in the rest of the package stay general (they take column names and
code lists as arguments).
"""

from __future__ import annotations

# Cycle label -> era label, in survey order (legacy wave first).
CYCLE_ERAS = {
    "1988-1994": "Era1_1988-1994",
    "1999-2000": "Era2_1999-2006",
    "2001-2002": "Era2_1999-2006",
    "2003-2004": "Era2_1999-2006",
    "2005-2006": "Era2_1999-2006",
    "2007-2008": "Era3_2007-2014",
    "2009-2010": "Era3_2007-2014",
    "2011-2012": "Era3_2007-2014",
    "2013-2014": "Era3_2007-2014",
    "2015-2016": "Era4a_2015-2020",
    "2017-2020": "Era4a_2015-2020",
    "2021-2023": "Era4b_2021-2023",
}
UNKNOWN_ERA = "Unknown"

LEGACY_CYCLE = "1988-1994"
LEGACY_ERA = "Era1_1988-1994"

# The five analysis eras in order; their position (1-5) is the trend variable.
ERAS = [
    "Era1_1988-1994",
    "Era2_1999-2006",
    "Era3_2007-2014",
    "Era4a_2015-2020",
    "Era4b_2021-2023",
]
ERA_LABELS = {
    "Era1_1988-1994": "1988-1994",
    "Era2_1999-2006": "1999-2006",
    "Era3_2007-2014": "2007-2014",
    "Era4a_2015-2020": "2015-March 2020",
    "Era4b_2021-2023": "Aug 2021-Aug 2023",
}
ERA_NUM = {era: i + 1 for i, era in enumerate(ERAS)}

# Eras that pool four two-year cycles; their weights are divided by this
# factor when several eras are pooled into one estimate.
POOLED_CYCLE_FACTORS = {"Era2_1999-2006": 4, "Era3_2007-2014": 4}

SEX_LABELS = {1: "Male", 2: "Female"}
RACE_LABELS = {
    1: "Mexican American",
    2: "Other Hispanic",
    3: "Non-Hispanic White",
    4: "Non-Hispanic Black",
    5: "Other/Multi-racial",
}
SMOKING_LABELS = {1: "current", 2: "former", 3: "never"}

# Ten-year age bands, left-closed, from 20; the last band is open above in
# the design-based reports and closed at 120 in the simple reports.
AGE_BREAKS = [20, 30, 40, 50, 60, 70, 80]
AGE_BAND_LABELS = ["20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+"]
SIMPLE_AGE_UPPER = 120.0

# Standard population weights per age band (before rescaling; they sum to 0.6279).
STANDARD_POPULATION = {
    "20-29": 0.1318,
    "30-39": 0.1342,
    "40-49": 0.1354,
    "50-59": 0.0933,
    "60-69": 0.0640,
    "70-79": 0.0463,
    "80+": 0.0229,
}
STANDARD_POPULATION_TOTAL = 0.6279

# 95% normal quantiles: the simple reports use 1.96, the design-based ones
# the exact quantile.
Z95_SIMPLE = 1.96
Z95 = 1.959963984540054

# Minimum cell sizes: a cell is kept only when its row count is strictly over these.
MIN_BAND_ROWS = 30
MIN_SUBGROUP_ROWS = 50
MIN_STANDARDIZED_ERA_ROWS = 100
MIN_SEX_CELL_ROWS = 50
MIN_RACE_CELL_ROWS = 30

# Crosswalk: canonical name -> source variables, first present wins.
COMPONENT_CROSSWALK = {
    "chd": ["MCQ160C"],
    "angina": ["MCQ160D"],
    "mi": ["MCQ160E"],
    "sbp1": ["BPXSY1", "BPXOSY1"],
    "sbp2": ["BPXSY2", "BPXOSY2"],
    "sbp3": ["BPXSY3", "BPXOSY3"],
    "dbp1": ["BPXDI1", "BPXODI1"],
    "dbp2": ["BPXDI2", "BPXODI2"],
    "dbp3": ["BPXDI3", "BPXODI3"],
    "bp_med": ["BPQ040A"],
    "diabetes_told": ["DIQ010"],
    "insulin_use": ["DIQ050"],
    "oral_dm_med": ["DIQ070"],
    "hba1c": ["LBXGH"],
    "glucose": ["LBXGLU"],
    "tchol": ["LBXTC"],
    "hdl": ["LBDHDD", "LBDHDL", "LBXHDD"],
    "trigly": ["LBXTR"],
    "bmi": ["BMXBMI"],
    "body_weight": ["BMXWT"],
    "height": ["BMXHT"],
    "smoke_100": ["SMQ020"],
    "smoke_now": ["SMQ040"],
}

# Demographics: canonical name -> source column.
DEMO_CROSSWALK = {
    "age": "RIDAGEYR",
    "sex": "RIAGENDR",
    "race_eth": "RIDRETH1",
    "pir": "INDFMPIR",
    "strata": "SDMVSTRA",
    "psu": "SDMVPSU",
}
# Demographics that the full-period table leaves out: canonical name -> source columns, first present wins.
COVARIATE_CROSSWALK = {
    "education": ["DMDEDUC2"],
    "race_detailed": ["RIDRETH3"],
    "weight_interview": ["WTINT2YR", "WTINTPRP"],
}
EDUCATION_CODES = [1, 2, 3, 4, 5]
RACE_DETAILED_CODES = [1, 2, 3, 4, 6, 7]
# Legacy code of an unknown income ratio.
LEGACY_UNKNOWN_PIR = 888888.0

# Physical activity: canonical name -> (variable, valid codes).
ACTIVITY_ANSWERS = {
    "vigorous_work": ("PAQ605", [1, 2]),
    "moderate_work": ("PAQ620", [1, 2]),
    "vigorous_rec": ("PAQ650", [1, 2]),
    "moderate_rec": ("PAQ665", [1, 2]),
    "vigorous_activity": ("PAQ100", [1, 2]),
    "moderate_activity": ("PAQ180", [1, 2, 3, 4]),
}
# Activities with minutes: canonical name -> (days a week, minutes a day).
ACTIVITY_TIMES = {
    "vigorous_work": ("PAQ610", "PAD615"),
    "moderate_work": ("PAQ625", "PAD630"),
    "vigorous_rec": ("PAQ655", "PAD660"),
    "moderate_rec": ("PAQ670", "PAD675"),
}
DAYS_A_WEEK = 7
MINUTES_A_DAY = 1440
# Exam weight columns in order of preference (the 2017-2020 file names it differently).
EXAM_WEIGHT_COLUMNS = ["WTMEC2YR", "WTMECPRP"]

# Demographics columns as stored in the raw release table.
DEMO_COLUMNS = [
    "SEQN", "cycle", "file_name", "RIDAGEYR", "RIAGENDR", "RIDRETH1", "RIDRETH3",
    "DMDEDUC2", "INDFMPIR", "WTINT2YR", "WTMEC2YR", "WTINTPRP", "WTMECPRP",
    "SDMVPSU", "SDMVSTRA", "released_at",
]

# Clinical thresholds of the derived indicators.
LDL_MAX_TRIGLY = 400.0
SBP_HIGH = 130.0
DBP_HIGH = 80.0
HBA1C_HIGH = 6.5
GLUCOSE_HIGH = 126.0
TCHOL_HIGH = 200.0
LDL_HIGH = 130.0
BMI_OBESE = 30.0

# Codes meaning refused or don't know, by field width.
SPECIAL_CODES = [7, 9, 77, 99, 777, 999, 7777, 9999]

# Legacy adult file: field -> (start, end), 1-based and inclusive.
LEGACY_FIELDS = {
    "SEQN": (1, 5),
    "DMARETHN": (12, 12),
    "HSSEX": (15, 15),
    "HSAGEIR": (18, 19),
    "DMPPIR": (36, 41),
    "SDPPSU6": (43, 43),
    "SDPSTRA6": (44, 45),
    "WTPFEX6": (61, 69),
    "HAD1": (1561, 1561),
    "HAD2": (1562, 1562),
    "HAD3": (1563, 1563),
    "HFA8R": (1200, 1201),
    "HAR1": (1707, 1707),
    "HAR3": (1712, 1712),
}
# Legacy race code -> continuous race code; other codes become missing.
LEGACY_RACE_RECODE = {1: 3, 2: 4, 3: 1, 4: 5}
LEGACY_ADULT_LAYOUT = "layouts/adult.sas"
LEGACY_MIN_WEIGHT_END = 69

# Components read per cycle, in the order they are merged onto demographics.
COMPONENTS = [
    "DEMO", "MCQ", "BPX", "BPQ", "DIQ", "GHB", "GLU", "TCHOL", "HDL", "TRIGLY",
    "BMX", "SMQ", "PAQ",
]
# Base names of the data files worth fetching from listing pages.
NEEDED_FILES = [
    "DEMO", "MCQ", "BPQ", "DIQ", "SMQ", "PAQ", "BMX", "BPX", "GHB", "GLU",
    "TCHOL", "HDL", "TRIGLY",
]
DEFAULT_HOST = "https://files.example-survey.org"
MIN_PAYLOAD_BYTES = 50_000
RAW_ROOT = "data/raw"
