"""Plan shapes: pruning, pushdown, no Python evaluation, no Cartesian products."""

import pytest

from tillroll.plans import files, invoices, orders, pricing, revenue, text

PLANS = {
    "city_revenue": revenue.run_city_revenue,
    "state_city_revenue": revenue.run_state_city_revenue,
    "customer_revenue": revenue.run_customer_revenue,
    "product_revenue": revenue.run_product_revenue,
    "order_line_reconciliation": revenue.run_order_line_reconciliation,
    "filtered_city_totals": pricing.run_filtered_city_totals,
    "filtered_lines_with_city": pricing.run_filtered_lines_with_city,
    "city_bill_totals": pricing.run_city_bill_totals,
    "priced_order_lines": pricing.run_priced_order_lines,
    "text_tokens": text.run_text_tokens,
    "token_frequency": text.run_token_frequency,
    "token_regex_groups": text.run_token_regex_groups,
    "invoice_client_taxes": invoices.run_invoice_client_taxes,
    "expected_order_line_numbers": orders.run_expected_order_line_numbers,
    "city_revenue_from_files": files.run_city_revenue_from_files,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(PLANS[name](spark, f"{data_root}/sf0.001"))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, f"{name} uses {node}"


def test_city_revenue_prunes_columns(spark, data_root):
    plan = _plan(revenue.run_city_revenue(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<OrderId:bigint,TotalPrice:double>" in plan
    assert "ReadSchema: struct<OrderId:bigint,City:string>" in plan
    assert "PushedFilters: [IsNotNull(OrderId)]" in plan


def test_city_revenue_aggregates_lines_before_the_join(spark, data_root):
    plan = revenue.run_city_revenue(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [OrderId" in plan[join_at:]


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(pricing.run_filtered_city_totals(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(NumUnits), GreaterThan(NumUnits,2)" in plan


@pytest.mark.parametrize("name", ["filtered_lines_with_city", "order_line_reconciliation"])
def test_copies_are_collapsed_before_the_join(spark, data_root, name):
    plan = PLANS[name](spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join "):]
    assert "Aggregate [OrderId" in below_join
    assert "Generate explode" in plan
