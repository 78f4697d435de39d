"""DataFrame operators: harmonization, cohorts, design-based estimation, models, catalogs, quality checks."""
