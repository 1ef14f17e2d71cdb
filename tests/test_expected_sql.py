"""Each job with expected-result SQL returns exactly the SQL's rows (DuckDB over the same Parquet tables)."""

from __future__ import annotations

import pytest

from starload.plans import calendar_jobs as C
from starload.plans import fact_jobs as FJ
from starload.plans import history_jobs as H
from starload.plans import insight_jobs as I
from starload.plans import report_jobs as RP
from starload.plans import source_jobs as S
from starload.streaming import rental_feed as R
from tests.sql_expectations import duckdb_rows, normalized, spark_rows

CASES = {
    "extract_full_snapshot": (S.extract_full_snapshot, S.CUSTOMER_EXTRACT_SQL),
    "extract_rental_day": (S.extract_rental_day, S.RENTAL_DAY_SQL),
    "conform_customer_types": (S.conform_customer_types, S.CONFORMED_CUSTOMER_SQL),
    "flatten_customer_address": (S.flatten_customer_address, S.CUSTOMER_GEOGRAPHY_SQL),
    "flatten_store_manager": (S.flatten_store_manager, S.STORE_MANAGER_SQL),
    "expand_film_categories": (S.expand_film_categories, S.FILM_GENRE_LINKS_SQL),
    "film_category_flags": (S.film_category_flags, S.FILM_GENRE_FLAGS_SQL),
    "distinct_film_actor_links": (S.distinct_film_actor_links, S.FILM_ACTOR_LINKS_SQL),
    "dedupe_snapshot_rows": (S.dedupe_snapshot_rows, S.FILM_ACTOR_COPIES_SQL),
    "content_hash_keys": (S.content_hash_keys, S.STAFF_CONTENT_KEYS_SQL),
    "check_required_columns": (S.check_required_columns, S.ADDRESS_NULLS_SQL),
    "validate_snapshot_keys": (S.validate_snapshot_keys, S.SNAPSHOT_KEY_PROFILE_SQL),
    "rental_temporal_keys": (FJ.rental_temporal_keys, FJ.RENTAL_TEMPORAL_KEYS_SQL),
    "rental_count_measures": (FJ.rental_count_measures, FJ.RENTAL_MEASURES_SQL),
    "rental_value_anomalies": (FJ.rental_value_anomalies, FJ.RENTAL_ANOMALIES_SQL),
    "rental_inventory_lookup": (FJ.rental_inventory_lookup, FJ.RENTAL_INVENTORY_SQL),
    "outstanding_rentals": (FJ.outstanding_rentals, FJ.OUTSTANDING_RENTALS_SQL),
    "top_renting_customers": (FJ.top_renting_customers, FJ.TOP_RENTERS_SQL),
    "date_series": (C.date_series, C.RENTAL_DAY_SPAN_SQL),
    "minute_series": (C.minute_series, C.RENTALS_PER_MINUTE_SQL),
    "dim_date_calendar": (C.dim_date_calendar, C.CALENDAR_SQL),
    "dim_time_clock": (C.dim_time_clock, C.CLOCK_SQL),
    "diff_actor_snapshot": (H.diff_actor_snapshot, H.ACTOR_CHANGES_SQL),
    "diff_customer_snapshot": (H.diff_customer_snapshot, H.CUSTOMER_CHANGES_SQL),
    "dim_actor_history": (H.dim_actor_history, H.ACTOR_HISTORY_SQL),
    "dim_staff_history": (H.dim_staff_history, H.STAFF_HISTORY_SQL),
    "dim_customer_history": (H.dim_customer_history, H.CUSTOMER_HISTORY_SQL),
    "open_rows": (H.open_rows, H.OPEN_ACTORS_SQL),
    "untracked_only_changes": (H.untracked_only_changes, H.UNTRACKED_CUSTOMER_CHANGES_SQL),
    "city_rename_impact": (H.city_rename_impact, H.CITY_RENAMES_SQL),
    "stream_rental_changes": (R.stream_rental_changes, R.RENTAL_VERSIONS_BY_DAY_SQL),
    "stream_rental_latest_state": (R.stream_rental_latest_state, R.LATEST_RENTAL_STATE_SQL),
    "stream_daily_rental_counts": (R.stream_daily_rental_counts, R.DAILY_RENTAL_COUNTS_SQL),
    "fact_rental_loads": (FJ.fact_rental_loads, FJ.FACT_ROWS_SQL),
    "fact_reject_summary": (FJ.fact_reject_summary, FJ.FACT_REJECTS_SQL),
    "lookup_fact_keys": (FJ.lookup_fact_keys, FJ.FACT_KEYS_SQL),
    "daily_rentals_by_store": (FJ.daily_rentals_by_store, FJ.RENTALS_BY_STORE_SQL),
    "rentals_by_genre": (FJ.rentals_by_genre, FJ.RENTALS_BY_GENRE_SQL),
    "dim_film_history": (H.dim_film_history, H.FILM_HISTORY_SQL),
    "dim_store_history": (H.dim_store_history, H.STORE_HISTORY_SQL),
    "customer_version_counts": (H.customer_version_counts, H.CUSTOMER_VERSION_COUNTS_SQL),
    "dimension_as_of_date": (H.dimension_as_of_date, H.CUSTOMERS_AS_OF_SQL),
    "rollback_history": (H.rollback_history, H.CUSTOMER_HISTORY_BEFORE_SQL),
    "snapshot_change_summary": (H.snapshot_change_summary, H.CHANGE_SUMMARY_SQL),
    "compare_key_styles": (H.compare_key_styles, H.KEY_STYLE_COUNTS_SQL),
    "align_snapshot_open_rows": (H.align_snapshot_open_rows, H.ACTOR_ALIGNMENT_SQL),
    "select_change_rows": (H.select_change_rows, H.ACTOR_CHANGE_ACTIONS_SQL),
    "open_versions": (H.open_versions, H.NEW_ACTOR_VERSIONS_SQL),
    "close_versions": (H.close_versions, H.CLOSED_ACTOR_VERSIONS_SQL),
    "merge_day_changes": (H.merge_day_changes, H.ACTOR_HISTORY_0105_SQL),
    "match_rows_to_close": (H.match_rows_to_close, H.ACTOR_ROWS_TO_CLOSE_SQL),
    "film_catalogue": (RP.film_catalogue, RP.FILM_CATALOGUE_SQL),
    "daily_loan_balance": (RP.daily_loan_balance, RP.LOAN_BALANCE_SQL),
    "payment_rental_reconciliation": (RP.payment_rental_reconciliation, RP.RECONCILIATION_SQL),
    "revenue_by_store_and_genre": (RP.revenue_by_store_and_genre, RP.REVENUE_SQL),
    "film_stock_utilisation": (I.film_stock_utilisation, I.STOCK_UTILISATION_SQL),
    "films_rented_together": (I.films_rented_together, I.RENTED_TOGETHER_SQL),
    "customer_contact_groups": (I.customer_contact_groups, I.CONTACT_GROUPS_SQL),
    "resolve_link_parent_keys": (H.resolve_link_parent_keys, H.LINK_PARENT_KEYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, small, name):
    job, sql = CASES[name]
    cols, got = spark_rows(job(spark, small))
    want_cols, want = duckdb_rows(small, sql)
    assert cols == want_cols
    assert len(got) == len(want)
    assert normalized(got) == normalized(want)
