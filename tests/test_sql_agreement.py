"""Every job with a SQL statement returns exactly the statement's rows.

Runs on the smallest table folder and on the folder of odd rows (nulls,
repeated rows and repeated keys).
"""

import pytest

from tillhouse.plans import jobs
from tillhouse.plans import warehouse_sql as sql

from .sqlcheck import assert_same

# (job, statement, rows in a fixed order)
CASES = {
    "ingest_products": (jobs.run_ingest_products, sql.INGEST_PRODUCTS_SQL, False),
    "product_rejects": (jobs.run_product_rejects, sql.PRODUCT_REJECTS_SQL, False),
    "clean_prices": (jobs.run_clean_prices, sql.CLEAN_PRICES_SQL, False),
    "ingest_customers": (jobs.run_ingest_customers, sql.INGEST_CUSTOMERS_SQL, False),
    "customer_rejects": (jobs.run_customer_rejects, sql.CUSTOMER_REJECTS_SQL, False),
    "load_master_data": (jobs.run_load_master_data, sql.LOAD_MASTER_DATA_SQL, False),
    "stage_transactions": (jobs.run_stage_transactions, sql.STAGE_TRANSACTIONS_SQL, False),
    "parse_transaction_times": (jobs.run_parse_transaction_times,
                                sql.PARSE_TRANSACTION_TIMES_SQL, False),
    "transaction_rejects": (jobs.run_transaction_rejects, sql.TRANSACTION_REJECTS_SQL, False),
    "unmatched_transactions": (jobs.run_unmatched_transactions,
                               sql.UNMATCHED_TRANSACTIONS_SQL, False),
    "enriched_transactions": (jobs.run_enriched_transactions,
                              sql.ENRICHED_TRANSACTIONS_SQL, False),
    "dedup_transactions": (jobs.run_dedup_transactions, sql.DEDUP_TRANSACTIONS_SQL, False),
    "fact_sales": (jobs.run_fact_sales, sql.FACT_SALES_SQL, False),
    "dim_product": (jobs.run_dim_product, sql.DIM_PRODUCT_SQL, False),
    "dim_customer": (jobs.run_dim_customer, sql.DIM_CUSTOMER_SQL, False),
    "dim_supplier": (jobs.run_dim_supplier, sql.DIM_SUPPLIER_SQL, False),
    "dim_store": (jobs.run_dim_store, sql.DIM_STORE_SQL, False),
    "dim_time": (jobs.run_dim_time, sql.DIM_TIME_SQL, False),
    "build_warehouse": (jobs.run_build_warehouse, sql.BUILD_WAREHOUSE_SQL, False),
    "load_audit": (jobs.run_load_audit, sql.LOAD_AUDIT_SQL, False),
    "reload_warehouse": (jobs.run_reload_warehouse, sql.RELOAD_WAREHOUSE_SQL, False),
    "sales_in_year": (jobs.run_sales_in_year, sql.SALES_IN_YEAR_SQL, False),
    "wide_sales": (jobs.run_wide_sales, sql.WIDE_SALES_SQL, False),
    "basket_pairs": (jobs.run_basket_pairs, sql.BASKET_PAIRS_SQL, False),
    "product_affinity_by_id": (jobs.run_product_affinity_by_id,
                               sql.PRODUCT_AFFINITY_BY_ID_SQL, False),
    "top_products": (jobs.run_top_products, sql.TOP_PRODUCTS_SQL, True),
    "store_quarterly_revenue": (jobs.run_store_quarterly_revenue,
                                sql.STORE_QUARTERLY_REVENUE_SQL, True),
    "supplier_contribution": (jobs.run_supplier_contribution, sql.SUPPLIER_CONTRIBUTION_SQL, True),
    "seasonal_product_sales": (jobs.run_seasonal_product_sales,
                               sql.SEASONAL_PRODUCT_SALES_SQL, True),
    "revenue_volatility": (jobs.run_revenue_volatility, sql.REVENUE_VOLATILITY_SQL, True),
    "product_affinity": (jobs.run_product_affinity, sql.PRODUCT_AFFINITY_SQL, True),
    "revenue_rollup": (jobs.run_revenue_rollup, sql.REVENUE_ROLLUP_SQL, True),
    "half_year_product_sales": (jobs.run_half_year_product_sales,
                                sql.HALF_YEAR_PRODUCT_SALES_SQL, True),
    "sales_spikes": (jobs.run_sales_spikes, sql.SALES_SPIKES_SQL, False),
    "daily_sales_spikes": (jobs.run_daily_sales_spikes, sql.DAILY_SALES_SPIKES_SQL, False),
    "store_quarterly_sales_view": (jobs.run_store_quarterly_sales_view,
                                   sql.STORE_QUARTERLY_SALES_VIEW_SQL, True),
    "latest_transactions": (jobs.run_latest_transactions, sql.LATEST_TRANSACTIONS_SQL, True),
    "column_violations": (jobs.run_column_violations, sql.COLUMN_VIOLATIONS_SQL, False),
    "foreign_key_violations": (jobs.run_foreign_key_violations,
                               sql.FOREIGN_KEY_VIOLATIONS_SQL, False),
    "repeated_customer_ids": (jobs.run_repeated_customer_ids, sql.REPEATED_CUSTOMER_IDS_SQL, False),
    "repeated_sale_keys": (jobs.run_repeated_sale_keys, sql.REPEATED_SALE_KEYS_SQL, False),
    "sale_key_conflicts": (jobs.run_sale_key_conflicts, sql.SALE_KEY_CONFLICTS_SQL, False),
    "supplier_name_conflicts": (jobs.run_supplier_name_conflicts,
                                sql.SUPPLIER_NAME_CONFLICTS_SQL, False),
    "store_name_conflicts": (jobs.run_store_name_conflicts, sql.STORE_NAME_CONFLICTS_SQL, False),
    "mixed_date_orders": (jobs.run_mixed_date_orders, sql.MIXED_DATE_ORDERS_SQL, False),
    "refresh_product_master": (jobs.run_refresh_product_master,
                               sql.REFRESH_PRODUCT_MASTER_SQL, False),
    "product_key_repeats": (jobs.run_product_key_repeats, sql.PRODUCT_KEY_REPEATS_SQL, False),
    "price_changes": (jobs.run_price_changes, sql.PRICE_CHANGES_SQL, False),
    "insert_new_products": (jobs.run_insert_new_products, sql.INSERT_NEW_PRODUCTS_SQL, False),
    "incremental_load": (jobs.run_incremental_load, sql.INCREMENTAL_LOAD_SQL, False),
    "load_reconciliation": (jobs.run_load_reconciliation, sql.LOAD_RECONCILIATION_SQL, True),
    "withdraw_load": (jobs.run_withdraw_load, sql.WITHDRAWN_LOAD_SQL, False),
    "recover_rejected_sales": (jobs.run_recover_rejected_sales, sql.RECOVERED_SALES_SQL, False),
    "quarterly_revenue_changes": (jobs.run_quarterly_revenue_changes, sql.REVENUE_CHANGES_SQL, False),
    "quarter_restatement": (jobs.run_quarter_restatement, sql.QUARTER_RESTATEMENT_SQL, False),
    "compare_warehouses": (jobs.run_compare_warehouses, sql.COMPARED_WAREHOUSES_SQL, False),
    "consolidate_suppliers": (jobs.run_consolidate_suppliers, sql.CONSOLIDATED_SUPPLIERS_SQL, False),
    "upsert_sales": (jobs.run_upsert_sales, sql.UPSERT_SALES_SQL, False),
    "frequent_product_sets": (jobs.run_frequent_product_sets, sql.FREQUENT_PRODUCT_SETS_SQL, False),
    "association_rules": (jobs.run_association_rules, sql.ASSOCIATION_RULES_SQL, False),
    "reload_with_master_refresh": (jobs.run_reload_with_master_refresh,
                                   sql.RELOAD_WITH_MASTER_REFRESH_SQL, False),
    "store_daily_revenue": (jobs.run_store_daily_revenue, sql.STORE_DAILY_REVENUE_SQL, True),
    "customer_purchase_summary": (jobs.run_customer_purchase_summary,
                                  sql.CUSTOMER_PURCHASE_SUMMARY_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, statement, ordered = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same(job(spark, tables_dir), tables_dir, statement, ordered=ordered)
