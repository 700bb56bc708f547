"""Every report with a SQL statement agrees with DuckDB running that statement."""

import pytest

from tests.helpers import assert_same_rows, duckdb_over
from tillroll.plans import basics, files, invoices, order_feeds, orders, pricing, revenue, text, trends

CASES = {
    "order_cities": (basics.run_order_cities, basics.ORDER_CITIES_SQL),
    "unit_prices": (basics.run_unit_prices, basics.UNIT_PRICES_SQL),
    "order_line_labels": (basics.run_order_line_labels, basics.ORDER_LINE_LABELS_SQL),
    "line_amounts": (basics.run_line_amounts, basics.LINE_AMOUNTS_SQL),
    "line_promo": (basics.run_line_promo, basics.LINE_PROMO_SQL),
    "bulk_lines": (basics.run_bulk_lines, basics.BULK_LINES_SQL),
    "key_day_lines": (basics.run_key_day_lines, basics.KEY_DAY_LINES_SQL),
    "middle_tier_lines": (basics.run_middle_tier_lines, basics.MIDDLE_TIER_LINES_SQL),
    "rounded_prices": (basics.run_rounded_prices, basics.ROUNDED_PRICES_SQL),
    "ship_days": (basics.run_ship_days, basics.SHIP_DAYS_SQL),
    "lines_with_city": (basics.run_lines_with_city, basics.LINES_WITH_CITY_SQL),
    "order_line_count": (basics.run_order_line_count, basics.ORDER_LINE_COUNT_SQL),
    "city_revenue": (revenue.run_city_revenue, revenue.CITY_REVENUE_SQL),
    "city_revenue_sql": (revenue.run_city_revenue_sql, revenue.CITY_REVENUE_SQL),
    "state_city_revenue": (revenue.run_state_city_revenue, revenue.STATE_CITY_REVENUE_SQL),
    "campaign_revenue": (revenue.run_campaign_revenue, revenue.CAMPAIGN_REVENUE_SQL),
    "payment_type_revenue": (revenue.run_payment_type_revenue, revenue.PAYMENT_TYPE_REVENUE_SQL),
    "customer_revenue": (revenue.run_customer_revenue, revenue.CUSTOMER_REVENUE_SQL),
    "product_revenue": (revenue.run_product_revenue, revenue.PRODUCT_REVENUE_SQL),
    "state_city_order_value": (revenue.run_state_city_order_value, revenue.STATE_CITY_ORDER_VALUE_SQL),
    "order_line_reconciliation": (revenue.run_order_line_reconciliation, revenue.ORDER_LINE_RECONCILIATION_SQL),
    "priced_order_lines": (pricing.run_priced_order_lines, pricing.PRICED_ORDER_LINES_SQL),
    "filtered_city_totals": (pricing.run_filtered_city_totals, pricing.FILTERED_CITY_TOTALS_SQL),
    "filtered_lines_with_city": (pricing.run_filtered_lines_with_city, pricing.FILTERED_LINES_WITH_CITY_SQL),
    "city_bill_totals": (pricing.run_city_bill_totals, pricing.CITY_BILL_TOTALS_SQL),
    "promo_tier_summary": (pricing.run_promo_tier_summary, pricing.PROMO_TIER_SUMMARY_SQL),
    "ship_day_line_counts": (pricing.run_ship_day_line_counts, pricing.SHIP_DAY_LINE_COUNTS_SQL),
    "num_units_doubled": (pricing.run_num_units_doubled, pricing.NUM_UNITS_DOUBLED_SQL),
    "text_tokens": (text.run_text_tokens, text.TEXT_TOKENS_SQL),
    "text_token_count": (text.run_text_token_count, text.TEXT_TOKEN_COUNT_SQL),
    "token_frequency": (text.run_token_frequency, text.TOKEN_FREQUENCY_SQL),
    "token_regex_groups": (text.run_token_regex_groups, text.TOKEN_REGEX_GROUPS_SQL),
    "line_word_at": (text.run_line_word_at, text.LINE_WORD_AT_SQL),
    "line_tokens_mapped": (text.run_line_tokens_mapped, text.LINE_TOKENS_MAPPED_SQL),
    "line_tokens_matching": (text.run_line_tokens_matching, text.LINE_TOKENS_MATCHING_SQL),
    "zip_code_suffix": (orders.run_zip_code_suffix, orders.ZIP_CODE_SUFFIX_SQL),
    "city_label_format": (orders.run_city_label_format, orders.CITY_LABEL_FORMAT_SQL),
    "city_count_if": (orders.run_city_count_if, orders.CITY_COUNT_IF_SQL),
    "expected_order_line_numbers": (orders.run_expected_order_line_numbers, orders.EXPECTED_ORDER_LINE_NUMBERS_SQL),
    "order_attribute_lookup": (orders.run_order_attribute_lookup, orders.ORDER_ATTRIBUTE_LOOKUP_SQL),
    "order_attribute_keys_values": (orders.run_order_attribute_keys_values, orders.ORDER_ATTRIBUTE_KEYS_VALUES_SQL),
    "order_place_values_flat": (orders.run_order_place_values_flat, orders.ORDER_PLACE_VALUES_FLAT_SQL),
    "invoice_billing": (invoices.run_invoice_billing, invoices.INVOICE_BILLING_SQL),
    "invoice_client_taxes": (invoices.run_invoice_client_taxes, invoices.INVOICE_CLIENT_TAXES_SQL),
    "orderline_tsv_scan": (files.run_orderline_tsv_scan, files.ORDERLINE_TSV_SCAN_SQL),
    "orders_tsv_scan": (files.run_orders_tsv_scan, files.ORDERS_TSV_SCAN_SQL),
    "order_line_file_validation": (files.run_order_line_file_validation, files.ORDER_LINE_FILE_VALIDATION_SQL),
    "order_file_validation": (files.run_order_file_validation, files.ORDER_FILE_VALIDATION_SQL),
    "city_revenue_from_files": (files.run_city_revenue_from_files, files.CITY_REVENUE_FROM_FILES_SQL),
    "order_line_file_valid_rows": (files.run_order_line_file_valid_rows, files.ORDER_LINE_FILE_VALID_ROWS_SQL),
    "order_file_valid_rows": (files.run_order_file_valid_rows, files.ORDER_FILE_VALID_ROWS_SQL),
    "order_table_upsert": (order_feeds.run_order_table_upsert, order_feeds.ORDER_TABLE_UPSERT_SQL),
    "order_history": (order_feeds.run_order_history, order_feeds.ORDER_HISTORY_SQL),
    "order_feed_comparison": (order_feeds.run_order_feed_comparison, order_feeds.ORDER_FEED_COMPARISON_SQL),
    "product_companions": (trends.run_product_companions, trends.PRODUCT_COMPANIONS_SQL),
    "customer_cohort_revenue": (trends.run_customer_cohort_revenue, trends.CUSTOMER_COHORT_REVENUE_SQL),
    "state_monthly_revenue": (trends.run_state_monthly_revenue, trends.STATE_MONTHLY_REVENUE_SQL),
    "warehouse_table_load": (files.run_warehouse_table_load, files.WAREHOUSE_TABLE_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    run, sql = CASES[name]
    root = f"{data_root}/{folder}"
    actual = run(spark, root).collect()
    expected = duckdb_over(root).sql(sql).fetchall()
    assert_same_rows(actual, expected, f"{name} on {folder}")
