"""Command-line runner: ``python -m tillroll <report> <root> [--output PATH] [--format FMT]``.

``root`` is the folder holding the tables (one ``<table>.parquet`` each).
Without ``--output`` the first rows are shown; with it the whole result is
written (overwriting) as Parquet, ORC, CSV or JSON.  ``python -m tillroll
list`` prints the report names.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import basics, city_names, exports, files, invoices, order_feeds, orders, pricing, revenue, text, trends
from tillroll.session import build_session
from tillroll.sinks.files import overwrite

REPORTS = {
    "city_revenue": revenue.run_city_revenue,
    "city_revenue_sql": revenue.run_city_revenue_sql,
    "city_revenue_normalized": city_names.run_city_revenue_normalized,
    "state_monthly_revenue": trends.run_state_monthly_revenue,
    "customer_cohort_revenue": trends.run_customer_cohort_revenue,
    "product_companions": trends.run_product_companions,
    "order_table_upsert": order_feeds.run_order_table_upsert,
    "order_history": order_feeds.run_order_history,
    "order_feed_comparison": order_feeds.run_order_feed_comparison,
    "state_city_revenue": revenue.run_state_city_revenue,
    "campaign_revenue": revenue.run_campaign_revenue,
    "payment_type_revenue": revenue.run_payment_type_revenue,
    "customer_revenue": revenue.run_customer_revenue,
    "product_revenue": revenue.run_product_revenue,
    "state_city_order_value": revenue.run_state_city_order_value,
    "order_line_reconciliation": revenue.run_order_line_reconciliation,
    "priced_order_lines": pricing.run_priced_order_lines,
    "filtered_lines_with_city": pricing.run_filtered_lines_with_city,
    "filtered_city_totals": pricing.run_filtered_city_totals,
    "city_bill_totals": pricing.run_city_bill_totals,
    "promo_tier_summary": pricing.run_promo_tier_summary,
    "order_line_preview": pricing.run_order_line_preview,
    "ship_day_line_counts": pricing.run_ship_day_line_counts,
    "num_units_doubled": pricing.run_num_units_doubled,
    "orderline_tsv_scan": files.run_orderline_tsv_scan,
    "orders_tsv_scan": files.run_orders_tsv_scan,
    "order_line_file_validation": files.run_order_line_file_validation,
    "order_file_validation": files.run_order_file_validation,
    "order_line_file_valid_rows": files.run_order_line_file_valid_rows,
    "order_file_valid_rows": files.run_order_file_valid_rows,
    "city_revenue_from_files": files.run_city_revenue_from_files,
    "warehouse_table_load": files.run_warehouse_table_load,
    "export_datasets": exports.run_export_datasets,
    "orc_parquet_round_trip": exports.run_orc_parquet_round_trip,
    "text_tokens": text.run_text_tokens,
    "text_token_count": text.run_text_token_count,
    "token_frequency": text.run_token_frequency,
    "token_regex_groups": text.run_token_regex_groups,
    "row_side_effect_count": text.run_row_side_effect_count,
    "line_word_at": text.run_line_word_at,
    "line_tokens_mapped": text.run_line_tokens_mapped,
    "line_tokens_matching": text.run_line_tokens_matching,
    "zip_code_suffix": orders.run_zip_code_suffix,
    "city_label_format": orders.run_city_label_format,
    "city_count_if": orders.run_city_count_if,
    "expected_order_line_numbers": orders.run_expected_order_line_numbers,
    "order_summary_struct": orders.run_order_summary_struct,
    "order_attribute_lookup": orders.run_order_attribute_lookup,
    "order_attribute_keys_values": orders.run_order_attribute_keys_values,
    "order_place_values_flat": orders.run_order_place_values_flat,
    "invoice_billing": invoices.run_invoice_billing,
    "invoice_order_records": invoices.run_invoice_order_records,
    "invoice_client_taxes": invoices.run_invoice_client_taxes,
    "order_cities": basics.run_order_cities,
    "unit_prices": basics.run_unit_prices,
    "order_line_labels": basics.run_order_line_labels,
    "line_amounts": basics.run_line_amounts,
    "line_promo": basics.run_line_promo,
    "bulk_lines": basics.run_bulk_lines,
    "key_day_lines": basics.run_key_day_lines,
    "middle_tier_lines": basics.run_middle_tier_lines,
    "rounded_prices": basics.run_rounded_prices,
    "ship_days": basics.run_ship_days,
    "lines_with_city": basics.run_lines_with_city,
    "order_line_count": basics.run_order_line_count,
}


def main(argv: list[str] | None = None) -> int:
    """Run one report named on the command line; return the exit status."""
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the tables")
    parser.add_argument("--output", help="write the whole result here instead of showing rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; default: from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    if args.report == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.root:
        parser.error(f"unknown report or missing root; known reports: {', '.join(sorted(REPORTS))}")

    spark = build_session(args.master)
    result = REPORTS[args.report](spark, args.root)
    if args.output:
        writer = overwrite(result.write)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
