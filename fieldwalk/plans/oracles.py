"""The DuckDB statements that state exactly what a job returns, by job name."""

from fieldwalk.plans import modelling_sql, routing_sql, zoning_sql

ORACLE_SQL = {
    "exclude_known_clients": zoning_sql.EXCLUDE_KNOWN_CLIENTS_SQL,
    "assign_zone": zoning_sql.ASSIGN_ZONE_SQL,
    "zone_prospects": zoning_sql.ZONE_PROSPECTS_SQL,
    "zone_label_counts": zoning_sql.ZONE_LABEL_COUNTS_SQL,
    "zone_fee_summary": zoning_sql.ZONE_FEE_SUMMARY_SQL,
    "known_client_share_by_zone": zoning_sql.KNOWN_CLIENT_SHARE_BY_ZONE_SQL,
    "multi_zone_prospects": zoning_sql.MULTI_ZONE_PROSPECTS_SQL,
    "unmatched_history_ids": zoning_sql.UNMATCHED_HISTORY_IDS_SQL,
    "zone_preview": zoning_sql.ZONE_PREVIEW_SQL,
    "zone_extract": zoning_sql.ZONE_EXTRACT_SQL,
    "prospect_density_cells": zoning_sql.PROSPECT_DENSITY_CELLS_SQL,
    "nearest_zone_for_starts": routing_sql.NEAREST_ZONE_FOR_STARTS_SQL,
    "start_box_vs_nearest_zone": routing_sql.START_BOX_VS_NEAREST_ZONE_SQL,
    "reachable_prospects": routing_sql.REACHABLE_PROSPECTS_SQL,
    "best_first_stop": routing_sql.BEST_FIRST_STOP_SQL,
    "plan_routes": routing_sql.PLAN_ROUTES_SQL,
    "route_stops_csv": routing_sql.PLAN_ROUTES_SQL,
    "routes_by_plan_day": routing_sql.ROUTES_BY_PLAN_DAY_SQL,
    "route_summary": routing_sql.ROUTE_SUMMARY_SQL,
    "route_legs": routing_sql.ROUTE_LEGS_SQL,
    "shared_route_stops": routing_sql.SHARED_ROUTE_STOPS_SQL,
    "route_coverage_by_zone": routing_sql.ROUTE_COVERAGE_BY_ZONE_SQL,
    "skipped_starts": routing_sql.SKIPPED_STARTS_SQL,
    "unrouted_value_by_zone": routing_sql.UNROUTED_VALUE_BY_ZONE_SQL,
    "route_budget_sweep": routing_sql.ROUTE_BUDGET_SWEEP_SQL,
    "upsert_zoned_prospects": zoning_sql.LATEST_KEPT_ROWS_SQL,
    "delivery_changes": zoning_sql.DELIVERY_CHANGES_SQL,
    "export_zone_csv": zoning_sql.ZONE_PROSPECTS_SQL,
    "latest_prospect_versions": modelling_sql.LATEST_VERSIONS_SQL,
    "split_prospects": modelling_sql.SPLIT_SQL,
    "split_prospects_stratified": modelling_sql.STRATIFIED_SPLIT_SQL,
    "drop_incomplete_prospects": modelling_sql.COMPLETE_ROWS_SQL,
    "validate_prospects": modelling_sql.PROSPECT_PROBLEMS_SQL,
    "encode_category_index": modelling_sql.CATEGORY_INDEX_SQL,
    "standard_scale_features": modelling_sql.STANDARD_SCALED_SQL,
    "minmax_scale_features": modelling_sql.MINMAX_SCALED_SQL,
    "drop_fee_outliers": modelling_sql.FEE_WITHIN_FENCES_SQL,
    "undersample_signed": modelling_sql.UNDERSAMPLED_SQL,
    "oversample_signed": modelling_sql.OVERSAMPLED_SQL,
    "classification_report": modelling_sql.FEE_RULE_REPORT_SQL,
    "regression_metrics": modelling_sql.FLOOR_AREA_RULE_ERRORS_SQL,
    "roc_curve_signed": modelling_sql.FEE_ROC_SQL,
}
