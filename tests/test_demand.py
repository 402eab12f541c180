from datetime import date

from wholesail.plans import forecast


def test_daily_demand_counts_distinct_values(spark):
    day, measures = date(2024, 5, 1), (2, 10.0, 8.0, 4.0, 4.0, 1, 1)
    rows = [(day, "P1", "Peas", *who, *measures) for who in (
        ("C1", "CH1", "S1"), ("C1", "CH2", "S1"), ("C2", "CH1", "S1"), (None, "CH1", None))]
    # The same product and day under another name is a group of its own.
    rows += [(day, "P1", None, "C1", "CH1", None, *measures)] * 2
    overview = spark.createDataFrame(
        rows, "order_date date, product_id string, product_name string, customer_id string, channel_id string, "
              "salesperson_id string, quantity_sold bigint, gross_sales_amount double, net_sales_amount double, "
              "total_cost_amount double, gross_margin_amount double, line_count bigint, order_count bigint"
    ).selectExpr("*", "'Vegetables' AS category", "'Fresh' AS brand", "string(null) AS product_status")
    demand = {r.product_name: (r.customer_count, r.channel_count, r.salesperson_count, r.quantity_sold)
              for r in forecast.daily_product_demand(overview).collect()}
    assert demand == {"Peas": (2, 2, 1, 8), None: (1, 1, 0, 4)}
