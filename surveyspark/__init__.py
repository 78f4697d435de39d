"""surveyspark: complex-survey analytics on Spark DataFrames.

Harmonizes raw survey releases into a person-level table, derives clinical
indicators, and computes weighted, age-standardized and design-based
prevalence with strata- and cluster-aware standard errors and survey-weighted
logistic trend tests.
"""

__version__ = "0.1.0"
