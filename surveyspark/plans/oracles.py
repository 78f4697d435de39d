"""Reference SQL for DuckDB over the raw tables (registered as views under their names).

Each statement restates what one query returns, independently of the Spark
plan, so tests can compare the two.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from surveyspark.operators import catalog as C
    from surveyspark.operators import legacy as L
    from surveyspark.plans import activity as AC
    from surveyspark.plans import covariates as CO
    from surveyspark.plans import design_reports as DR
    from surveyspark.plans import harmonization as HZ
    from surveyspark.plans import run as RUN
    from surveyspark.plans import reports as RP
    from surveyspark.plans import trends as TR
    from surveyspark.streaming import jobs as ST

    return {
        "harmonize_continuous": HZ.HARMONIZE_CONTINUOUS_SQL,
        "derive_clinical_flags": HZ.DERIVE_CLINICAL_FLAGS_SQL,
        "merge_components": HZ.MERGE_COMPONENTS_SQL,
        "pool_cycle_weights": HZ.POOL_CYCLE_WEIGHTS_SQL,
        "harmonize_legacy": HZ.HARMONIZE_LEGACY_SQL,
        "build_full_period": HZ.BUILD_FULL_PERIOD_SQL,
        "extract_layouts": HZ.EXTRACT_LAYOUTS_SQL,
        "prevalence_by_era": RP.PREVALENCE_BY_ERA_SQL,
        "age_specific_prevalence": RP.AGE_SPECIFIC_PREVALENCE_SQL,
        "risk_factors_by_era": RP.RISK_FACTORS_BY_ERA_SQL,
        "prevalence_by_sex": RP.PREVALENCE_BY_SEX_SQL,
        "prevalence_by_race": RP.PREVALENCE_BY_RACE_SQL,
        "smoking_status_by_era": RP.SMOKING_STATUS_BY_ERA_SQL,
        "sample_sizes": RP.SAMPLE_SIZES_SQL,
        "case_summary": RP.CASE_SUMMARY_SQL,
        "cohort_attrition": RP.COHORT_ATTRITION_SQL,
        "survey_prevalence_by_era": DR.SURVEY_PREVALENCE_BY_ERA_SQL,
        "survey_age_standardized_by_era": DR.SURVEY_AGE_STANDARDIZED_BY_ERA_SQL,
        "survey_age_specific_prevalence": DR.SURVEY_AGE_SPECIFIC_PREVALENCE_SQL,
        "survey_prevalence_by_sex": DR.SURVEY_PREVALENCE_BY_SEX_SQL,
        "survey_prevalence_by_race": DR.SURVEY_PREVALENCE_BY_RACE_SQL,
        "survey_domain_prevalence_by_sex": DR.SURVEY_DOMAIN_PREVALENCE_BY_SEX_SQL,
        "survey_prevalence_by_cycle": DR.SURVEY_PREVALENCE_BY_CYCLE_SQL,
        "overall_prevalence": DR.OVERALL_PREVALENCE_SQL,
        "overall_prevalence_pooled_weights": DR.OVERALL_PREVALENCE_POOLED_WEIGHTS_SQL,
        "aging_decomposition": DR.AGING_DECOMPOSITION_SQL,
        "design_summary": DR.DESIGN_SUMMARY_SQL,
        "design_effects": DR.DESIGN_EFFECTS_SQL,
        "weighted_age_distribution": DR.WEIGHTED_AGE_DISTRIBUTION_SQL,
        "survey_means_of_measures": DR.SURVEY_MEANS_OF_MEASURES_SQL,
        "survey_risk_factor_prevalence": DR.SURVEY_RISK_FACTOR_PREVALENCE_SQL,
        "build_model_frame": TR.BUILD_MODEL_FRAME_SQL,
        "validate_payloads": C.VALIDATE_PAYLOADS_SQL,
        "accept_fetches": C.ACCEPT_FETCHES_SQL,
        "validate_legacy_lines": L.VALIDATE_LEGACY_LINES_SQL,
        "extract_links": C.EXTRACT_LINKS_SQL,
        "select_links": C.SELECT_LINKS_SQL,
        "dedupe_links": C.DEDUPE_LINKS_SQL,
        "plan_downloads": C.PLAN_DOWNLOADS_SQL,
        "reconcile_catalog": C.RECONCILE_CATALOG_SQL,
        "discover_component_files": C.DISCOVER_COMPONENT_FILES_SQL,
        "build_manifest": C.BUILD_MANIFEST_SQL,
        "pending_files": C.PENDING_FILES_SQL,
        "format_report_rows": RUN.FORMAT_REPORT_ROWS_SQL,
        "survey_age_standardized_by_sex": DR.SURVEY_AGE_STANDARDIZED_BY_SEX_SQL,
        "harmonize_activity": AC.HARMONIZE_ACTIVITY_SQL,
        "survey_activity_by_era": AC.SURVEY_ACTIVITY_BY_ERA_SQL,
        "build_covariates": CO.BUILD_COVARIATES_SQL,
        "survey_smoking_full_period": CO.SURVEY_SMOKING_FULL_PERIOD_SQL,
        "survey_prevalence_by_social_group": CO.SURVEY_PREVALENCE_BY_SOCIAL_GROUP_SQL,
        "outcome_sensitivity": CO.OUTCOME_SENSITIVITY_SQL,
        "merge_new_releases": HZ.HARMONIZE_CONTINUOUS_SQL,
        "resume_harmonization": HZ.HARMONIZE_CONTINUOUS_SQL,
        "stream_fetch_status": C.ACCEPT_FETCHES_SQL,
        "stream_latest_values": ST.STREAM_LATEST_VALUES_SQL,
        "stream_variable_counts": ST.STREAM_VARIABLE_COUNTS_SQL,
        "stream_latest_demographics": ST.STREAM_LATEST_DEMOGRAPHICS_SQL,
        "stream_quarantine_orphans": ST.STREAM_QUARANTINE_ORPHANS_SQL,
    }
