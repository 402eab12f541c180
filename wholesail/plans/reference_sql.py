"""Reference SQL for DuckDB: what the main queries return, stated independently
of the Spark plans, over the raw feeds registered as views under their names.

The statements are composed from common table expressions, one per layer, so
each query's text is self-contained. DuckDB is more lenient than the feeds'
contract in date and integer parsing, so those parses are guarded by full-match
patterns.
"""

from __future__ import annotations

from wholesail.sources.tables import FEED_DOMAINS

# Date formats as (strptime format, full-match pattern), in the order tried.
_ISO = ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")
_SLASH_YMD = ("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}")
_SLASH_DMY = ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")
_DASH_DMY = ("%d-%m-%Y", r"\d{2}-\d{2}-\d{4}")
CRM = (_ISO, _SLASH_YMD, _SLASH_DMY)
ERP = (_ISO, _DASH_DMY, _SLASH_DMY)
ALL = (_ISO, _SLASH_YMD, _SLASH_DMY, _DASH_DMY)


def clean(c: str) -> str:
    return f"NULLIF(TRIM({c}), '')"


def pdate(c: str, formats) -> str:
    parts = [f"CASE WHEN regexp_full_match({c}, '{rx}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) END"
             for fmt, rx in formats]
    return f"COALESCE({', '.join(parts)})"


def strict_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(TRIM({c}), '[+-]?[0-9]+') THEN TRY_CAST(TRIM({c}) AS INTEGER) END"


def money(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(18,4))"


LINEAGE = "load_date, CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp, source_file"

CLEAN_ORDER_LINES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {clean('line_id')} AS line_id, {clean('order_id')} AS order_id, {clean('product_id')} AS product_id,
    CAST(TRY_CAST(quantity AS DECIMAL(38,4)) AS INTEGER) AS quantity,
    {money('unit_list_price')} AS unit_list_price, {money('unit_discount')} AS unit_discount,
    {money('unit_sale_price')} AS unit_sale_price, {money('unit_cost')} AS unit_cost,
    {clean('supplier_lot')} AS supplier_lot, TRY_CAST(TRIM(is_promotion) AS BOOLEAN) AS is_promotion,
    {clean('line_note')} AS line_note, {LINEAGE},
    row_number() OVER (PARTITION BY {clean('line_id')}
                       ORDER BY ingestion_timestamp DESC, load_date DESC, source_file DESC) AS rn
  FROM erp_order_lines) WHERE rn = 1
"""

_ORDERS_SELECT = f"""{clean('order_id')} AS order_id, {pdate('order_date', ALL)} AS order_date,
  {clean('customer_id')} AS customer_id, {clean('channel_id')} AS channel_id,
  {clean('salesperson_id')} AS salesperson_id, {clean('delivery_city')} AS delivery_city,
  {clean('order_status')} AS order_status, {strict_int('delivery_days')} AS delivery_days,
  {clean('order_note')} AS order_note, {clean('source_system')} AS source_system,
  {clean('last_editor')} AS last_editor, {LINEAGE}
FROM erp_orders"""
CLEAN_ORDERS = f"SELECT DISTINCT {_ORDERS_SELECT}"
CLEAN_ORDERS_ALL = f"SELECT {_ORDERS_SELECT}"

CLEAN_CUSTOMERS = f"""
SELECT DISTINCT {clean('customer_id')} AS customer_id, {clean('customer_name')} AS customer_name,
  {clean('customer_type')} AS customer_type, {clean('tax_number')} AS tax_number,
  {pdate('registered_on', CRM)} AS registered_on, {clean('city')} AS city, {clean('district')} AS district,
  {clean('acquisition_channel')} AS acquisition_channel, TRY_CAST(activity_score AS DOUBLE) AS activity_score,
  {clean('sales_note')} AS sales_note, {LINEAGE}
FROM crm_customers
"""

CLEAN_SEGMENTS = f"""
SELECT DISTINCT {clean('customer_id')} AS customer_id, {clean('segment')} AS segment,
  {clean('value_potential')} AS value_potential, {clean('commercial_cluster')} AS commercial_cluster, {LINEAGE}
FROM crm_segments
"""

CLEAN_STATUSES = f"""
SELECT DISTINCT {clean('customer_id')} AS customer_id, {clean('customer_status')} AS customer_status,
  {pdate('status_date', CRM)} AS status_date, {clean('status_reason')} AS status_reason, {LINEAGE}
FROM crm_statuses
"""

CLEAN_PRODUCTS = f"""
SELECT DISTINCT {clean('product_id')} AS product_id, {clean('product_name')} AS product_name,
  {clean('category')} AS category, {clean('brand')} AS brand, {strict_int('weight_grams')} AS weight_grams,
  {money('list_price')} AS list_price, {money('base_cost')} AS base_cost, {clean('supplier_id')} AS supplier_id,
  {pdate('launched_on', ERP)} AS launched_on, {pdate('ended_on', ERP)} AS ended_on,
  {clean('product_status')} AS product_status, TRY_CAST(popularity AS DOUBLE) AS popularity,
  TRY_CAST(promo_sensitivity AS DOUBLE) AS promo_sensitivity, TRY_CAST(seasonal_factor AS DOUBLE) AS seasonal_factor,
  CAST(barcode AS VARCHAR) AS barcode, {clean('product_note')} AS product_note, {LINEAGE}
FROM erp_products
"""

CLEAN_CHANNELS = f"""
SELECT DISTINCT {clean('channel_id')} AS channel_id, {clean('channel_name')} AS channel_name,
  {clean('channel_description')} AS channel_description, {LINEAGE}
FROM ref_channels
"""

CLEAN_CALENDAR = f"""
SELECT DISTINCT {pdate('calendar_date', ALL)} AS calendar_date, {strict_int('year')} AS year,
  {strict_int('month')} AS month, {strict_int('day')} AS day, {strict_int('quarter')} AS quarter,
  {clean('month_name')} AS month_name, {strict_int('day_of_week')} AS day_of_week, {clean('day_name')} AS day_name,
  TRY_CAST(TRIM(is_weekend) AS BOOLEAN) AS is_weekend, TRY_CAST(TRIM(is_month_start) AS BOOLEAN) AS is_month_start,
  TRY_CAST(TRIM(is_month_end) AS BOOLEAN) AS is_month_end, {LINEAGE}
FROM ref_calendar
"""

CLEAN_WEATHER = f"""
SELECT DISTINCT {pdate('weather_date', ALL)} AS weather_date, {clean('city')} AS city,
  {money('avg_temperature')} AS avg_temperature, {money('min_temperature')} AS min_temperature,
  {money('max_temperature')} AS max_temperature, {strict_int('did_rain')} AS did_rain,
  {money('precipitation_mm')} AS precipitation_mm, {money('avg_humidity')} AS avg_humidity,
  {money('wind_kmh')} AS wind_kmh, {clean('weather_source')} AS weather_source, {LINEAGE}
FROM weather_daily
"""

_ORDER_SCORE = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in (
    "order_date", "customer_id", "channel_id", "salesperson_id", "delivery_city", "order_status", "delivery_days",
    "order_note", "source_system"))
_ORDER_REST = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "order_date", "customer_id", "channel_id", "salesperson_id", "delivery_city", "order_status", "delivery_days",
    "order_note", "source_system", "load_date"))

INTEGRATE_ORDERS_CUSTOMERS = f"""
SELECT o.order_id, o.order_date, o.customer_id, o.channel_id, o.salesperson_id, o.delivery_city, o.order_status,
  o.delivery_days, o.order_note, o.last_editor, c.customer_name, c.customer_type, c.city AS customer_city,
  c.district, s.segment, s.value_potential, s.commercial_cluster, t.customer_status
FROM (
  SELECT * FROM clean_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER_SCORE} DESC,
    ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST, last_editor DESC NULLS LAST, {_ORDER_REST}) = 1
) o
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
LEFT JOIN clean_segments s ON o.customer_id = s.customer_id
LEFT JOIN clean_statuses t ON o.customer_id = t.customer_id
"""

FACT_SALES = """
SELECT l.line_id, l.order_id, o.order_date, o.customer_id, l.product_id, o.channel_id,
  COALESCE(o.salesperson_id, 'UNKNOWN') AS salesperson_id, p.supplier_id, p.product_name, p.category, p.brand,
  p.product_status, ch.channel_name, cal.year, cal.quarter, cal.month, cal.month_name, o.customer_type,
  o.customer_city, o.district, o.segment, o.commercial_cluster, o.customer_status,
  l.quantity AS quantity_sold,
  CAST(l.quantity * l.unit_list_price AS DECIMAL(29,4)) AS gross_sales_amount,
  CAST(l.quantity * l.unit_sale_price AS DECIMAL(29,4)) AS net_sales_amount,
  CAST(l.quantity * l.unit_cost AS DECIMAL(29,4)) AS total_cost_amount,
  CAST(l.quantity * l.unit_sale_price - l.quantity * l.unit_cost AS DECIMAL(30,4)) AS gross_margin_amount,
  1 AS line_count,
  CAST(SUM(l.quantity * l.unit_sale_price) OVER (PARTITION BY l.order_id) AS DECIMAL(38,4)) AS order_total_amount
FROM clean_order_lines l
JOIN integrate_orders_customers o ON l.order_id = o.order_id
LEFT JOIN clean_products p ON l.product_id = p.product_id
LEFT JOIN clean_channels ch ON o.channel_id = ch.channel_id
LEFT JOIN clean_calendar cal ON o.order_date = cal.calendar_date
WHERE l.product_id IS NOT NULL
"""

_MEASURES = """
  CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold,
  CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales_amount,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales_amount,
  CAST(SUM(total_cost_amount) AS DECIMAL(38,4)) AS total_cost_amount,
  CAST(SUM(gross_margin_amount) AS DECIMAL(38,4)) AS gross_margin_amount,
  CAST(SUM(line_count) AS BIGINT) AS line_count,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count"""

MART_CUSTOMER_SALES = f"""
SELECT order_date, customer_id, channel_id, {_MEASURES},
  CAST(AVG(order_total_amount) AS DECIMAL(38,8)) AS avg_order_total_amount
FROM fact_sales GROUP BY order_date, customer_id, channel_id
"""

SALES_OVERVIEW = f"""
SELECT order_date, customer_id, product_id, channel_id, salesperson_id, year, quarter, month, month_name,
  customer_type, customer_city, segment, commercial_cluster, product_name, category, brand, product_status,
  channel_name, {_MEASURES}
FROM fact_sales
GROUP BY order_date, customer_id, product_id, channel_id, salesperson_id, year, quarter, month, month_name,
  customer_type, customer_city, segment, commercial_cluster, product_name, category, brand, product_status,
  channel_name
"""

SALES_KPIS = """
SELECT CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_revenue,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(SUM(net_sales_amount) / NULLIF(COUNT(DISTINCT order_id), 0) AS DECIMAL(38,6)) AS average_ticket
FROM fact_sales
"""

DAILY_SALES = f"SELECT order_date, {_MEASURES} FROM fact_sales GROUP BY order_date"

TOP_PRODUCTS_NET = """
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, product_id, product_name) AS INTEGER) AS rank, *
FROM (SELECT product_id, product_name, CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_revenue,
        CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold
      FROM fact_sales GROUP BY product_id, product_name)
ORDER BY net_revenue DESC, product_id, product_name LIMIT 5
"""

_PERIOD = "order_date >= DATE '2021-01-11' AND order_date < DATE '2026-01-26'"

DASHBOARD_KPIS = f"""
SELECT CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales,
  CAST(SUM(gross_margin_amount) AS DECIMAL(38,4)) AS margin,
  CAST(SUM(gross_margin_amount) AS DOUBLE) / NULLIF(CAST(SUM(net_sales_amount) AS DOUBLE), 0) AS margin_pct
FROM sales_overview WHERE {_PERIOD}
"""

MONTHLY_SALES_TREND = f"""
SELECT year, month, CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales
FROM sales_overview WHERE {_PERIOD} GROUP BY year, month
"""

TOP_CUSTOMERS_GROSS = f"""
SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC, customer_id) AS INTEGER) AS rank, customer_id, gross_sales
FROM (SELECT customer_id, CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales
      FROM sales_overview WHERE {_PERIOD} GROUP BY customer_id)
ORDER BY gross_sales DESC, customer_id LIMIT 20
"""

SALESPERSON_BY_CHANNEL = f"""
SELECT channel_name, salesperson_id, CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales
FROM sales_overview WHERE {_PERIOD} AND salesperson_id <> 'UNKNOWN' GROUP BY channel_name, salesperson_id
"""

PRODUCT_RULES = """
SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE product_status NOT IN ('Ativo', 'Inativo')) AS BIGINT) AS status_domain,
  CAST(COUNT(*) FILTER (WHERE list_price <= 0) AS BIGINT) AS price_positive,
  CAST(COUNT(*) FILTER (WHERE base_cost <= 0) AS BIGINT) AS cost_positive,
  CAST(COUNT(*) FILTER (WHERE weight_grams <= 0) AS BIGINT) AS weight_positive,
  CAST(COUNT(*) FILTER (WHERE list_price < base_cost) AS BIGINT) AS price_covers_cost,
  CAST(COUNT(*) FILTER (WHERE ended_on < launched_on) AS BIGINT) AS end_after_launch
FROM clean_products) UNPIVOT (violations FOR rule_name IN (status_domain, price_positive, cost_positive,
  weight_positive, price_covers_cost, end_after_launch))
"""

WEATHER_RULES = """
SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE did_rain NOT IN (0, 1)) AS BIGINT) AS rain_flag,
  CAST(COUNT(*) FILTER (WHERE NOT (avg_humidity BETWEEN 0 AND 100)) AS BIGINT) AS humidity_range,
  CAST(COUNT(*) FILTER (WHERE precipitation_mm < 0) AS BIGINT) AS rain_nonnegative,
  CAST(COUNT(*) FILTER (WHERE wind_kmh < 0) AS BIGINT) AS wind_nonnegative,
  CAST(COUNT(*) FILTER (WHERE min_temperature > avg_temperature) AS BIGINT) AS min_le_mean,
  CAST(COUNT(*) FILTER (WHERE avg_temperature > max_temperature) AS BIGINT) AS mean_le_max,
  CAST(COUNT(*) FILTER (WHERE city <> 'Porto') AS BIGINT) AS expected_city
FROM clean_weather) UNPIVOT (violations FOR rule_name IN (rain_flag, humidity_range, rain_nonnegative,
  wind_nonnegative, min_le_mean, mean_le_max, expected_city))
"""

ORDER_KEY_PROFILE = """
SELECT CAST(SUM(n) AS BIGINT) AS row_count,
  CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL) AS BIGINT) AS distinct_keys,
  CAST(COALESCE(SUM(n) FILTER (WHERE order_id IS NULL), 0) AS BIGINT) AS null_keys,
  CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS BIGINT) AS duplicated_keys,
  CAST(COALESCE(SUM(n - 1) FILTER (WHERE order_id IS NOT NULL), 0) AS BIGINT) AS surplus_rows,
  COALESCE(SUM(n) FILTER (WHERE order_id IS NULL), 0) = 0
    AND COUNT(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) = 0 AS is_primary_key
FROM (SELECT order_id, COUNT(*) AS n FROM clean_orders GROUP BY order_id)
"""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT DISTINCT customer_id FROM clean_customers WHERE customer_id IS NOT NULL
EXCEPT SELECT customer_id FROM clean_orders WHERE customer_id IS NOT NULL
"""

MISSING_PRODUCT_IMPACT = """
SELECT CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS missing_lines,
  CAST(COUNT(*) AS BIGINT) AS total_lines,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE product_id IS NULL), 0) AS BIGINT) AS missing_quantity,
  CAST(COALESCE(SUM(quantity * unit_sale_price) FILTER (WHERE product_id IS NULL), 0) AS DECIMAL(38,4)) AS missing_net,
  CAST(COALESCE(SUM(quantity * unit_cost) FILTER (WHERE product_id IS NULL), 0) AS DECIMAL(38,4)) AS missing_cost,
  COALESCE(ROUND(100.0 * COUNT(*) FILTER (WHERE product_id IS NULL) / NULLIF(COUNT(*), 0), 4), 0) AS line_share,
  COALESCE(ROUND(100.0 * COALESCE(SUM(quantity) FILTER (WHERE product_id IS NULL), 0)
    / NULLIF(SUM(quantity), 0), 4), 0) AS quantity_share,
  COALESCE(ROUND(100.0 * CAST(COALESCE(SUM(quantity * unit_sale_price) FILTER (WHERE product_id IS NULL), 0) AS DOUBLE)
    / NULLIF(CAST(SUM(quantity * unit_sale_price) AS DOUBLE), 0), 4), 0) AS net_share,
  COALESCE(ROUND(100.0 * CAST(COALESCE(SUM(quantity * unit_cost) FILTER (WHERE product_id IS NULL), 0) AS DOUBLE)
    / NULLIF(CAST(SUM(quantity * unit_cost) AS DOUBLE), 0), 4), 0) AS cost_share
FROM clean_order_lines
"""

CLEAN_SALESPERSONS = f"""
SELECT DISTINCT {clean('salesperson_id')} AS salesperson_id, {clean('salesperson_name')} AS salesperson_name,
  {strict_int('age')} AS age, {clean('marital_status')} AS marital_status, {strict_int('has_children')} AS has_children,
  {clean('home_city')} AS home_city, {pdate('hired_on', ERP)} AS hired_on, {pdate('left_on', ERP)} AS left_on,
  {clean('salesperson_status')} AS salesperson_status, {clean('team')} AS team, {clean('seniority')} AS seniority,
  {money('performance_score')} AS performance_score, {clean('staff_note')} AS staff_note,
  {clean('phone_extension')} AS phone_extension, {LINEAGE}
FROM erp_salespersons
"""

CLEAN_SUPPLIERS = f"""
SELECT DISTINCT {clean('supplier_id')} AS supplier_id, {clean('supplier_name')} AS supplier_name,
  {clean('country')} AS country, {clean('supplier_status')} AS supplier_status, {clean('legacy_code')} AS legacy_code,
  TRY_CAST(synced_at AS TIMESTAMP) AS synced_at, {LINEAGE}
FROM erp_suppliers
"""


def pstamp(c: str, formats) -> str:
    parts = [f"CASE WHEN regexp_full_match({c}, '{rx} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
             f"THEN try_strptime({c}, '{fmt} %H:%M:%S') END" for fmt, rx in formats]
    return f"COALESCE({', '.join(parts)})"


_EVENT_SCORED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in (
    "customer_id", "visitor_id", "product_id", "search_term", "browser", "tracking_batch_id"))
_EVENT_REST = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "event_time", "session_id", "customer_id", "visitor_id", "product_id", "event_type", "search_term", "device",
    "traffic_source", "browser", "load_date", "source_file"))

CLEAN_WEB_EVENTS = f"""
SELECT * FROM (
  SELECT TRY_CAST(event_id AS BIGINT) AS event_id, {pstamp('event_time', ALL)} AS event_time,
    {clean('session_id')} AS session_id, {clean('customer_id')} AS customer_id, {clean('visitor_id')} AS visitor_id,
    {clean('product_id')} AS product_id, {clean('event_type')} AS event_type, {clean('search_term')} AS search_term,
    {clean('device')} AS device, {clean('traffic_source')} AS traffic_source, {clean('browser')} AS browser,
    {clean('tracking_batch_id')} AS tracking_batch_id, {LINEAGE}
  FROM web_event_logs)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_EVENT_SCORED} DESC,
  ingestion_timestamp DESC NULLS LAST, tracking_batch_id DESC NULLS LAST, {_EVENT_REST}) = 1
"""

DIM_CUSTOMER = """
SELECT DISTINCT customer_id, customer_type, customer_city, district, segment, value_potential, commercial_cluster,
  customer_status
FROM integrate_orders_customers
"""

DIM_PRODUCT = """
SELECT p.product_id, p.product_name, p.category, p.brand, p.weight_grams, p.list_price, p.base_cost, p.supplier_id,
  p.launched_on, p.ended_on, p.product_status, p.popularity, p.promo_sensitivity, p.seasonal_factor
FROM clean_products p
WHERE p.product_id IN (SELECT product_id FROM clean_order_lines WHERE product_id IS NOT NULL)
"""

MART_SALES_PERFORMANCE = f"""
SELECT order_date, product_id, channel_id, year, quarter, month, month_name, product_name, category, brand,
  product_status, channel_name, supplier_id, {_MEASURES},
  CAST(AVG(order_total_amount) AS DECIMAL(38,8)) AS avg_order_total_amount
FROM fact_sales
GROUP BY order_date, product_id, channel_id, year, quarter, month, month_name, product_name, category, brand,
  product_status, channel_name, supplier_id
"""

MART_CUSTOMER_PRODUCT_MIX = f"""
SELECT order_date, customer_id, product_id, customer_type, customer_city, district, segment, commercial_cluster,
  product_name, category, brand, {_MEASURES},
  CAST(AVG(order_total_amount) AS DECIMAL(38,8)) AS avg_order_total_amount
FROM fact_sales
GROUP BY order_date, customer_id, product_id, customer_type, customer_city, district, segment, commercial_cluster,
  product_name, category, brand
"""

_BREAKDOWN = """CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales_amount,
  CAST(ROUND(SUM(gross_margin_amount), 2) AS DECIMAL(38,2)) AS gross_margin_amount,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count"""

CUSTOMER_BREAKDOWN = f"""
SELECT 'segment' AS dimension, segment AS value, {_BREAKDOWN} FROM fact_sales GROUP BY segment
UNION ALL SELECT 'customer_type', customer_type, {_BREAKDOWN} FROM fact_sales GROUP BY customer_type
UNION ALL SELECT 'district', district, {_BREAKDOWN} FROM fact_sales GROUP BY district
"""

PRODUCT_CHANNEL_BREAKDOWN = f"""
SELECT 'channel' AS level, channel_name, NULL AS product_id, NULL AS customer_id, {_BREAKDOWN}
FROM fact_sales GROUP BY channel_name
UNION ALL SELECT 'product', NULL, product_id, NULL, {_BREAKDOWN} FROM fact_sales GROUP BY product_id
UNION ALL SELECT 'customer_product', NULL, product_id, customer_id, {_BREAKDOWN}
FROM fact_sales GROUP BY customer_id, product_id
"""

TOP_CUSTOMERS_NET = """
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS INTEGER) AS rank, *
FROM (SELECT customer_id, CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_revenue,
        CAST(SUM(gross_margin_amount) AS DECIMAL(38,4)) AS gross_margin_amount,
        CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
      FROM fact_sales GROUP BY customer_id)
ORDER BY net_revenue DESC, customer_id LIMIT 5
"""

TOP_COMBINATIONS = """
SELECT * FROM (
  SELECT 'customer_product_channel' AS level,
    CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id, product_id, channel_name) AS INTEGER) AS rank,
    customer_id, product_id, channel_name, net_revenue
  FROM (SELECT customer_id, product_id, channel_name, CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_revenue
        FROM fact_sales GROUP BY customer_id, product_id, channel_name))
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'customer_product' AS level,
    CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id, product_id) AS INTEGER) AS rank,
    customer_id, product_id, NULL AS channel_name, net_revenue
  FROM (SELECT customer_id, product_id, CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_revenue
        FROM fact_sales GROUP BY customer_id, product_id))
WHERE rank <= 5
"""

KPI_CONSISTENCY = """
SELECT 'fact_sales' AS source, CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_revenue,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(SUM(net_sales_amount) / NULLIF(COUNT(DISTINCT order_id), 0) AS DECIMAL(38,6)) AS average_ticket
FROM fact_sales
UNION ALL
SELECT 'mart_customer_sales', CAST(SUM(net_sales_amount) AS DECIMAL(38,4)), CAST(SUM(order_count) AS BIGINT),
  CAST(SUM(net_sales_amount) / NULLIF(SUM(order_count), 0) AS DECIMAL(38,6))
FROM (SELECT SUM(net_sales_amount) AS net_sales_amount, COUNT(DISTINCT order_id) AS order_count
      FROM fact_sales GROUP BY order_date, customer_id, channel_id)
UNION ALL
SELECT 'mart_sales_performance', CAST(SUM(net_sales_amount) AS DECIMAL(38,4)), CAST(SUM(order_count) AS BIGINT),
  CAST(SUM(net_sales_amount) / NULLIF(SUM(order_count), 0) AS DECIMAL(38,6))
FROM (SELECT SUM(net_sales_amount) AS net_sales_amount, COUNT(DISTINCT order_id) AS order_count
      FROM fact_sales GROUP BY order_date, product_id, channel_id)
UNION ALL
SELECT 'mart_customer_product_mix', CAST(SUM(net_sales_amount) AS DECIMAL(38,4)), CAST(SUM(order_count) AS BIGINT),
  CAST(SUM(net_sales_amount) / NULLIF(SUM(order_count), 0) AS DECIMAL(38,6))
FROM (SELECT SUM(net_sales_amount) AS net_sales_amount, COUNT(DISTINCT order_id) AS order_count
      FROM fact_sales GROUP BY order_date, customer_id, product_id)
"""

_PERIOD_ROWS = f"(SELECT * FROM sales_overview WHERE {_PERIOD})"
_GROSS = "CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales"

SALES_BY_CHANNEL = f"SELECT channel_name, {_GROSS} FROM {_PERIOD_ROWS} GROUP BY channel_name"

SALESPERSON_RANKING = f"""
SELECT salesperson_id, {_GROSS} FROM {_PERIOD_ROWS} WHERE salesperson_id <> 'UNKNOWN' GROUP BY salesperson_id
"""

SALESPERSON_BY_YEAR = f"""
SELECT year, salesperson_id, {_GROSS} FROM {_PERIOD_ROWS} WHERE salesperson_id <> 'UNKNOWN'
GROUP BY year, salesperson_id
"""

_ASSIGNED = f"(SELECT * FROM {_PERIOD_ROWS} WHERE salesperson_id <> 'UNKNOWN')"
SALESPERSON_TOP_PRODUCTS = f"""
SELECT product_name, salesperson_id, {_GROSS} FROM {_ASSIGNED}
WHERE product_name IN (SELECT product_name FROM {_ASSIGNED} GROUP BY product_name
                       ORDER BY SUM(gross_sales_amount) DESC, product_name LIMIT 10)
GROUP BY product_name, salesperson_id
"""

_RANKED_NAMES = (f"(SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC, product_name) AS INTEGER) AS rank, * "
                 f"FROM (SELECT product_name, {_GROSS} FROM {_PERIOD_ROWS} GROUP BY product_name))")
TOP_PRODUCTS_GROSS = f"""
SELECT 5 AS top_n, rank, product_name, gross_sales FROM {_RANKED_NAMES} WHERE rank <= 5
UNION ALL SELECT 20, rank, product_name, gross_sales FROM {_RANKED_NAMES} WHERE rank <= 20
"""


def _mix_sql(dims) -> str:
    parts = [f"SELECT '{d}' AS dimension, {d} AS value, {_GROSS} FROM {_PERIOD_ROWS} GROUP BY {d}" for d in dims]
    return (f"SELECT dimension, value, gross_sales, CAST(gross_sales AS DOUBLE) / "
            f"NULLIF(CAST(SUM(gross_sales) OVER (PARTITION BY dimension) AS DOUBLE), 0) AS share "
            f"FROM ({' UNION ALL '.join(parts)})")


PRODUCT_MIX = _mix_sql(("category", "brand"))
CUSTOMER_MIX = _mix_sql(("customer_city", "segment", "commercial_cluster"))

_MONTHS_PT = "['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', " \
             "'Outubro', 'Novembro', 'Dezembro']"

DATE_HIERARCHY = f"""
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  'Qtr ' || quarter(d) AS quarter_label, CAST(month(d) AS INTEGER) AS month,
  {_MONTHS_PT}[month(d)] AS month_name, CAST(day(d) AS INTEGER) AS day
FROM (SELECT unnest(generate_series(make_date(year(MIN(order_date)), 1, 1), make_date(year(MAX(order_date)), 12, 31),
                                    INTERVAL 1 DAY)) AS d FROM sales_overview)
"""

DAILY_PRODUCT_DEMAND = """
SELECT order_date, product_id, CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold,
  CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales_amount,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales_amount,
  CAST(SUM(total_cost_amount) AS DECIMAL(38,4)) AS total_cost_amount,
  CAST(SUM(gross_margin_amount) AS DECIMAL(38,4)) AS gross_margin_amount,
  CAST(SUM(line_count) AS BIGINT) AS line_count, CAST(SUM(order_count) AS BIGINT) AS order_count,
  product_name, category, brand, product_status,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count,
  CAST(COUNT(DISTINCT channel_id) AS BIGINT) AS channel_count,
  CAST(COUNT(DISTINCT salesperson_id) AS BIGINT) AS salesperson_count,
  CAST(SUM(net_sales_amount) / NULLIF(SUM(quantity_sold), 0) AS DECIMAL(38,6)) AS net_per_unit,
  CAST(SUM(gross_sales_amount) / NULLIF(SUM(quantity_sold), 0) AS DECIMAL(38,6)) AS gross_per_unit,
  CAST(SUM(total_cost_amount) / NULLIF(SUM(quantity_sold), 0) AS DECIMAL(38,6)) AS cost_per_unit,
  CAST(SUM(gross_margin_amount) / NULLIF(SUM(quantity_sold), 0) AS DECIMAL(38,6)) AS margin_per_unit
FROM sales_overview
GROUP BY order_date, product_id, product_name, category, brand, product_status
"""

PRODUCT_COVERAGE = """
SELECT product_id, MIN(order_date) AS first_date, MAX(order_date) AS last_date,
  CAST(COUNT(*) AS BIGINT) AS active_days, CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity,
  AVG(quantity_sold) AS mean_quantity, CAST(MAX(quantity_sold) AS BIGINT) AS peak_quantity,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS total_net,
  COUNT(*) / (SELECT COUNT(DISTINCT order_date) FROM daily_product_demand) AS coverage_ratio,
  CAST((SELECT COUNT(DISTINCT order_date) FROM daily_product_demand) - COUNT(*) AS BIGINT) AS inactive_days
FROM daily_product_demand GROUP BY product_id
"""

GLOBAL_DAILY_DEMAND = """
SELECT order_date, CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales_amount, CAST(COUNT(*) AS BIGINT) AS active_products
FROM daily_product_demand GROUP BY order_date
"""

DEMAND_SEASONALITY = """
SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday,
  CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity, AVG(quantity_sold) AS mean_quantity,
  CAST(COUNT(DISTINCT order_date) AS BIGINT) AS date_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count
FROM daily_product_demand GROUP BY 1, 2
"""

COMPLETE_DEMAND_SERIES = """
SELECT d.order_date, p.product_id, COALESCE(x.quantity_sold, 0) AS quantity_sold,
  COALESCE(x.net_sales_amount, 0) AS net_sales_amount, COALESCE(x.gross_sales_amount, 0) AS gross_sales_amount,
  COALESCE(x.line_count, 0) AS line_count, COALESCE(x.order_count, 0) AS order_count,
  COALESCE(x.customer_count, 0) AS customer_count, x.net_per_unit, p.category, p.brand
FROM (SELECT DISTINCT order_date FROM daily_product_demand) d
CROSS JOIN (SELECT DISTINCT product_id, category, brand FROM daily_product_demand) p
LEFT JOIN daily_product_demand x ON x.order_date = d.order_date AND x.product_id = p.product_id
"""

DEMAND_SPARSITY = """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS total_days,
  CAST(COUNT(*) FILTER (WHERE quantity_sold > 0) AS BIGINT) AS active_days,
  CAST(COUNT(*) - COUNT(*) FILTER (WHERE quantity_sold > 0) AS BIGINT) AS zero_days,
  COUNT(*) FILTER (WHERE quantity_sold > 0) / COUNT(*) AS active_ratio,
  (COUNT(*) - COUNT(*) FILTER (WHERE quantity_sold > 0)) / COUNT(*) AS zero_ratio,
  CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity, CAST(MAX(quantity_sold) AS BIGINT) AS peak_quantity,
  AVG(quantity_sold) AS mean_quantity, AVG(quantity_sold) FILTER (WHERE quantity_sold > 0) AS mean_active_quantity
FROM complete_demand_series GROUP BY product_id
"""

_W = "OVER (PARTITION BY product_id ORDER BY order_date"
TRAINING_FEATURES = f"""
SELECT * FROM (
  SELECT order_date, product_id, quantity_sold,
    lag(quantity_sold, 1) {_W}) AS lag_1, lag(quantity_sold, 7) {_W}) AS lag_7,
    lag(quantity_sold, 30) {_W}) AS lag_30, lag(quantity_sold, 90) {_W}) AS lag_90,
    lag(quantity_sold, 365) {_W}) AS lag_365,
    AVG(quantity_sold) {_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_7,
    AVG(quantity_sold) {_W} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_30,
    AVG(quantity_sold) {_W} ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS roll_90,
    CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    CAST(day(order_date) AS INTEGER) AS day, CAST(quarter(order_date) AS INTEGER) AS quarter,
    CAST(weekofyear(order_date) AS INTEGER) AS week_of_year, CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday,
    CAST(dayofweek(order_date) IN (0, 6) AS INTEGER) AS is_weekend
  FROM complete_demand_series
  WHERE product_id IN (SELECT product_id FROM complete_demand_series GROUP BY product_id
                       HAVING COUNT(*) FILTER (WHERE quantity_sold > 0) / COUNT(*) >= 0.5))
WHERE lag_365 IS NOT NULL
"""

TEMPORAL_SPLIT = """
SELECT order_date, product_id,
  CASE WHEN order_date >= (SELECT MAX(order_date) FROM training_features) - INTERVAL 89 DAY THEN 'test'
       WHEN order_date >= (SELECT MAX(order_date) FROM training_features) - INTERVAL 179 DAY THEN 'validation'
       ELSE 'train' END AS split
FROM training_features
"""

BASELINE_FORECAST_ERRORS = """
SELECT model, AVG(ABS(quantity_sold - prediction)) AS mae, SQRT(AVG(POWER(quantity_sold - prediction, 2))) AS rmse
FROM (SELECT quantity_sold, 'lag_1' AS model, GREATEST(CAST(lag_1 AS DOUBLE), 0) AS prediction FROM validation_features
      UNION ALL SELECT quantity_sold, 'rolling_mean_7', GREATEST(roll_7, 0) FROM validation_features
      UNION ALL SELECT quantity_sold, 'rolling_mean_30', GREATEST(roll_30, 0) FROM validation_features
      UNION ALL SELECT quantity_sold, 'rolling_mean_90', GREATEST(roll_90, 0) FROM validation_features)
GROUP BY model
"""

_NORM = "trim(regexp_replace(lower(COALESCE({c}, '')), '[^a-zA-Z0-9À-ÿ ]', ' ', 'g'))"


def norm(c: str) -> str:
    return _NORM.format(c=c)


RECOVERY_CONTEXT = f"""
SELECT l.line_id, l.unit_sale_price, l.unit_cost,
  trim(concat_ws(' ', {norm('l.line_note')}, {norm('o.order_note')})) AS context
FROM clean_order_lines l LEFT JOIN integrate_orders_customers o ON l.order_id = o.order_id
WHERE l.product_id IS NULL
"""

RECOVERY_PAIRS = f"""
SELECT line_id, product_id,
  COALESCE(unit_sale_price = list_price, false) AS price, COALESCE(unit_cost = base_cost, false) AS cost,
  length(n) >= 4 AND strpos(context, n) > 0 AS name, length(b) >= 3 AND strpos(context, b) > 0 AS brand,
  length(c) >= 3 AND strpos(context, c) > 0 AS category
FROM recovery_context
CROSS JOIN (SELECT product_id, list_price, base_cost, {norm('product_name')} AS n, {norm('brand')} AS b,
              {norm('category')} AS c FROM clean_products)
"""

SCORE_PRODUCT_CANDIDATES = """
SELECT line_id, product_id,
  CAST(CASE WHEN price AND cost THEN 100 ELSE 0 END + CASE WHEN price THEN 40 ELSE 0 END
       + CASE WHEN cost THEN 30 ELSE 0 END + CASE WHEN name THEN 25 ELSE 0 END
       + CASE WHEN brand THEN 10 ELSE 0 END + CASE WHEN category THEN 5 ELSE 0 END AS INTEGER) AS score,
  CASE WHEN price AND cost AND name THEN 'EXACT_PRICE_COST + NAME'
       WHEN price AND cost AND brand THEN 'EXACT_PRICE_COST + BRAND'
       WHEN price AND cost THEN 'EXACT_PRICE_COST'
       WHEN price AND name THEN 'PRICE + NAME'
       WHEN cost AND name THEN 'COST + NAME'
       WHEN name THEN 'NAME ONLY'
       WHEN brand THEN 'BRAND ONLY'
       ELSE 'NO RELEVANT MATCH' END AS label
FROM recovery_pairs
WHERE price OR cost OR name OR brand OR category
"""

RECOVER_MISSING_PRODUCTS = """
SELECT line_id, product_id AS best_product_id, score AS best_score, CAST(tied AS BIGINT) AS tied_count,
  label AS best_label,
  CASE WHEN tied > 1 THEN 'AMBIGUOUS' WHEN score >= 100 THEN 'HIGH CONFIDENCE'
       WHEN score >= 65 THEN 'MEDIUM CONFIDENCE' ELSE 'NO SAFE RECOVERY' END AS status
FROM (SELECT *, COUNT(*) FILTER (WHERE score = best) OVER (PARTITION BY line_id) AS tied,
        row_number() OVER (PARTITION BY line_id ORDER BY score DESC, product_id) AS rn
      FROM (SELECT *, MAX(score) OVER (PARTITION BY line_id) AS best FROM score_product_candidates))
WHERE rn = 1
"""

RECOVERY_SUMMARY = """
SELECT status, best_label, CAST(COUNT(*) AS BIGINT) AS line_count FROM recover_missing_products GROUP BY 1, 2
UNION ALL
SELECT 'NO CANDIDATE', NULL, CAST(COUNT(*) AS BIGINT) FROM clean_order_lines
WHERE product_id IS NULL AND line_id NOT IN (SELECT line_id FROM recover_missing_products)
"""

WEB_EVENT_RULES = """
SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE event_type NOT IN ('view', 'search', 'add_to_cart', 'purchase')) AS BIGINT)
    AS event_type_domain,
  CAST(COUNT(*) FILTER (WHERE device NOT IN ('Desktop', 'Mobile', 'Tablet')) AS BIGINT) AS device_domain,
  CAST(COUNT(*) FILTER (WHERE traffic_source NOT IN ('Orgânico', 'Anúncio', 'Direto', 'Email', 'Social')) AS BIGINT)
    AS traffic_source_domain,
  CAST(COUNT(*) FILTER (WHERE browser NOT IN ('Chrome', 'Edge', 'Firefox', 'Safari')) AS BIGINT) AS browser_domain,
  CAST(COUNT(*) FILTER (WHERE (event_type = 'search' AND search_term IS NULL)
                          OR (event_type <> 'search' AND search_term IS NOT NULL)) AS BIGINT) AS search_term_iff_search,
  CAST(COUNT(*) FILTER (WHERE customer_id IS NULL AND visitor_id IS NULL) AS BIGINT) AS identity_present,
  CAST(COUNT(*) FILTER (WHERE event_id <= 0) AS BIGINT) AS id_positive
FROM clean_web_events) UNPIVOT (violations FOR rule_name IN (event_type_domain, device_domain, traffic_source_domain,
  browser_domain, search_term_iff_search, identity_present, id_positive))
"""

SALESPERSON_RULES = """
SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE salesperson_status NOT IN ('Ativo', 'Inativo')) AS BIGINT) AS status_domain,
  CAST(COUNT(*) FILTER (WHERE age <= 18) AS BIGINT) AS adult,
  CAST(COUNT(*) FILTER (WHERE has_children NOT IN (0, 1)) AS BIGINT) AS children_flag,
  CAST(COUNT(*) FILTER (WHERE performance_score <= 0) AS BIGINT) AS score_positive,
  CAST(COUNT(*) FILTER (WHERE salesperson_status = 'Ativo' AND left_on IS NOT NULL) AS BIGINT) AS active_without_exit,
  CAST(COUNT(*) FILTER (WHERE salesperson_status = 'Inativo' AND left_on IS NULL) AS BIGINT) AS inactive_with_exit,
  CAST(COUNT(*) FILTER (WHERE left_on < hired_on) AS BIGINT) AS exit_after_hire
FROM clean_salespersons) UNPIVOT (violations FOR rule_name IN (status_domain, adult, children_flag, score_positive,
  active_without_exit, inactive_with_exit, exit_after_hire))
"""

SALESPERSON_ACTIVE_DAYS = """
SELECT c.calendar_date, s.salesperson_id
FROM (SELECT DISTINCT calendar_date FROM clean_calendar WHERE calendar_date IS NOT NULL) c
JOIN clean_salespersons s ON s.hired_on <= c.calendar_date AND (s.left_on IS NULL OR c.calendar_date <= s.left_on)
WHERE s.hired_on IS NOT NULL AND (s.left_on IS NULL OR s.left_on >= s.hired_on)
"""

WEATHER_PROFILE = """
SELECT city, CAST(ROUND(AVG(avg_temperature), 2) AS DECIMAL(38,2)) AS mean_temperature,
  CAST(ROUND(MIN(min_temperature), 2) AS DECIMAL(38,2)) AS lowest_temperature,
  CAST(ROUND(MAX(max_temperature), 2) AS DECIMAL(38,2)) AS highest_temperature,
  CAST(ROUND(AVG(precipitation_mm), 2) AS DECIMAL(38,2)) AS mean_precipitation_mm,
  CAST(ROUND(AVG(avg_humidity), 2) AS DECIMAL(38,2)) AS mean_humidity,
  CAST(ROUND(AVG(wind_kmh), 2) AS DECIMAL(38,2)) AS mean_wind_kmh
FROM clean_weather GROUP BY city
"""

DUPLICATE_ORDER_GROUPS = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS row_count FROM clean_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) > 1
"""

_L = "(SELECT DISTINCT customer_id FROM clean_orders WHERE customer_id IS NOT NULL)"
_R = "(SELECT DISTINCT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)"
ORDER_CUSTOMER_KEY_COVERAGE = f"""
SELECT CAST((SELECT COUNT(*) FROM {_L}) AS BIGINT) AS left_keys, CAST((SELECT COUNT(*) FROM {_R}) AS BIGINT) AS right_keys,
  CAST((SELECT COUNT(*) FROM {_L} WHERE customer_id NOT IN (SELECT customer_id FROM {_R})) AS BIGINT) AS left_only,
  CAST((SELECT COUNT(*) FROM {_R} WHERE customer_id NOT IN (SELECT customer_id FROM {_L})) AS BIGINT) AS right_only,
  CAST((SELECT COUNT(*) FROM {_L} WHERE customer_id IN (SELECT customer_id FROM {_R})) AS BIGINT) AS shared,
  COALESCE(100.0 * (SELECT COUNT(*) FROM {_L} WHERE customer_id IN (SELECT customer_id FROM {_R}))
           / NULLIF((SELECT COUNT(*) FROM {_L}), 0), 0) AS match_rate
"""

CHECK_FACT_ORPHANS = """
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS product_name_null,
  CAST(COUNT(*) FILTER (WHERE channel_name IS NULL) AS BIGINT) AS channel_name_null,
  CAST(COUNT(*) FILTER (WHERE year IS NULL) AS BIGINT) AS year_null,
  CAST(COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS BIGINT) AS salesperson_null
FROM fact_sales) UNPIVOT (violations FOR check_name IN (product_name_null, channel_name_null, year_null,
  salesperson_null)))
"""

CHECK_ORDER_TOTALS = """
SELECT line_id, order_id, CAST(order_total_amount AS DECIMAL(38,4)) AS order_total_amount,
  CAST(recomputed AS DECIMAL(38,4)) AS recomputed_total
FROM (SELECT *, SUM(net_sales_amount) OVER (PARTITION BY order_id) AS recomputed FROM fact_sales)
WHERE ABS(order_total_amount - recomputed) > 0.01
"""

DIM_CALENDAR = """
SELECT calendar_date, year, month, day, quarter, month_name, day_of_week, day_name, is_weekend, is_month_start,
  is_month_end
FROM clean_calendar
"""

DIM_WEATHER = """
SELECT weather_date, city, avg_temperature, min_temperature, max_temperature, did_rain, precipitation_mm,
  avg_humidity, wind_kmh, weather_source
FROM clean_weather
"""

CALENDAR_RULES = """
SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE NOT (month BETWEEN 1 AND 12)) AS BIGINT) AS month_range,
  CAST(COUNT(*) FILTER (WHERE NOT (day BETWEEN 1 AND 31)) AS BIGINT) AS day_range,
  CAST(COUNT(*) FILTER (WHERE NOT (quarter BETWEEN 1 AND 4)) AS BIGINT) AS quarter_range,
  CAST(COUNT(*) FILTER (WHERE year <> year(calendar_date)) AS BIGINT) AS year_matches,
  CAST(COUNT(*) FILTER (WHERE month <> month(calendar_date)) AS BIGINT) AS month_matches,
  CAST(COUNT(*) FILTER (WHERE day <> day(calendar_date)) AS BIGINT) AS day_matches
FROM clean_calendar) UNPIVOT (violations FOR rule_name IN (month_range, day_range, quarter_range, year_matches,
  month_matches, day_matches))
"""

RECONCILE_FACT_ROWS = """
SELECT 'fact_vs_lines' AS check_name,
  CAST(COUNT(*) FILTER (WHERE product_id IS NOT NULL) AS BIGINT) AS source_rows,
  CAST((SELECT COUNT(*) FROM fact_sales) AS BIGINT) AS target_rows,
  CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS excluded_rows,
  COALESCE(COUNT(*) FILTER (WHERE product_id IS NULL) / NULLIF(COUNT(*), 0), 0) AS excluded_share,
  CASE WHEN COUNT(*) FILTER (WHERE product_id IS NOT NULL) = (SELECT COUNT(*) FROM fact_sales)
       THEN 'PASS' ELSE 'FAIL' END AS status
FROM clean_order_lines
UNION ALL
SELECT 'integrated_vs_orders', CAST(COUNT(DISTINCT order_id) AS BIGINT),
  CAST((SELECT COUNT(*) FROM integrate_orders_customers) AS BIGINT), CAST(0 AS BIGINT), 0.0,
  CASE WHEN COUNT(DISTINCT order_id) = (SELECT COUNT(*) FROM integrate_orders_customers) THEN 'PASS' ELSE 'FAIL' END
FROM clean_orders
"""

_SIX = ("quantity_sold", "gross_sales_amount", "net_sales_amount", "total_cost_amount", "gross_margin_amount",
        "line_count")


def _totals_sql(rel: str, exprs) -> str:
    cols = ", ".join(f"CAST(COALESCE(SUM({e}), 0) AS DECIMAL(38,4)) AS {m}" for m, e in zip(_SIX, exprs))
    return f"(SELECT * FROM (SELECT {cols} FROM {rel}) UNPIVOT (total FOR measure IN ({', '.join(_SIX)})))"


_LINE_EXPRS = ("quantity", "quantity * unit_list_price", "quantity * unit_sale_price", "quantity * unit_cost",
               "quantity * unit_sale_price - quantity * unit_cost", "1")


def _reconcile_sql(name: str, source: str, target: str) -> str:
    return (f"SELECT '{name}' AS comparison, s.measure, s.total AS source_total, t.total AS target_total, "
            f"CAST(ABS(s.total - t.total) AS DECIMAL(38,4)) AS difference, "
            f"CASE WHEN ABS(s.total - t.total) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status "
            f"FROM {source} s JOIN {target} t USING (measure)")


RECONCILE_FACT_MEASURES = (
    _reconcile_sql("lines_vs_fact", _totals_sql("(SELECT * FROM clean_order_lines WHERE product_id IS NOT NULL)",
                                                _LINE_EXPRS), _totals_sql("fact_sales", _SIX))
    + "\nUNION ALL\n"
    + _reconcile_sql("fact_vs_overview", _totals_sql("fact_sales", _SIX), _totals_sql("sales_overview", _SIX)))

_GRAIN_A = "order_date, customer_id, product_id, channel_id"
GRAIN_CHANGE_IMPACT = f"""
SELECT a.measure, CAST(a.n AS BIGINT) AS rows_a, CAST(b.n AS BIGINT) AS rows_b, a.total AS total_a,
  b.total AS total_b, a.total = b.total AS equal
FROM (SELECT * FROM (SELECT COUNT(*) AS n, {', '.join(f'CAST(SUM({m}) AS DECIMAL(38,4)) AS {m}' for m in _SIX)}
        FROM (SELECT {_GRAIN_A}, {', '.join(f'SUM({m}) AS {m}' for m in _SIX)} FROM fact_sales GROUP BY {_GRAIN_A}))
      UNPIVOT (total FOR measure IN ({', '.join(_SIX)}))) a
JOIN (SELECT * FROM (SELECT COUNT(*) AS n, {', '.join(f'CAST(SUM({m}) AS DECIMAL(38,4)) AS {m}' for m in _SIX)}
        FROM (SELECT {_GRAIN_A}, salesperson_id, {', '.join(f'SUM({m}) AS {m}' for m in _SIX)} FROM fact_sales
              GROUP BY {_GRAIN_A}, salesperson_id))
      UNPIVOT (total FOR measure IN ({', '.join(_SIX)}))) b USING (measure)
"""

_UNIQUE_ORDERS = f"""(SELECT * FROM clean_orders_all
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER_SCORE} DESC,
    ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST, last_editor DESC NULLS LAST,
    {_ORDER_REST}) = 1)"""


def _fanout(name: str, lookup: str) -> str:
    return (f"SELECT '{name}' AS lookup, CAST((SELECT COUNT(*) FROM {_UNIQUE_ORDERS}) AS BIGINT) AS rows_before, "
            f"CAST((SELECT COUNT(*) FROM {_UNIQUE_ORDERS} o LEFT JOIN {lookup} k ON o.customer_id = k.customer_id) "
            f"AS BIGINT) AS rows_after, "
            f"CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM {lookup} WHERE customer_id IS NOT NULL "
            f"GROUP BY customer_id HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_keys")


ORDER_JOIN_FANOUT = "\nUNION ALL\n".join(
    _fanout(n, t) for n, t in (("customers", "clean_customers"), ("segments", "clean_segments"),
                               ("statuses", "clean_statuses")))

_LINE_COLUMNS = ("line_id", "order_id", "product_id", "quantity", "unit_list_price", "unit_discount",
                 "unit_sale_price", "unit_cost", "supplier_lot", "is_promotion", "line_note", "load_date",
                 "ingestion_timestamp", "source_file")
ORDER_LINES_NULL_PROFILE = f"""
SELECT column_name, null_count,
  COALESCE(ROUND(100.0 * null_count / NULLIF((SELECT COUNT(*) FROM clean_order_lines), 0), 4), 0) AS null_pct
FROM (SELECT {', '.join(f'CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}' for c in _LINE_COLUMNS)}
      FROM clean_order_lines) UNPIVOT (null_count FOR column_name IN ({', '.join(_LINE_COLUMNS)}))
"""

_MISSING = """(SELECT o.channel_id, o.customer_id, CAST(year(o.order_date) AS VARCHAR) AS order_year
  FROM clean_order_lines l JOIN integrate_orders_customers o ON l.order_id = o.order_id
  WHERE l.product_id IS NULL)"""
MISSING_PRODUCT_DISTRIBUTION = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS value, CAST(COUNT(*) AS BIGINT) AS missing_lines, "
    f"CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers_affected FROM {_MISSING} GROUP BY {d}"
    for d in ("channel_id", "customer_id", "order_year"))

DEMAND_SUMMARY = """
SELECT MIN(order_date) AS first_date, MAX(order_date) AS last_date,
  CAST(COUNT(DISTINCT order_date) AS BIGINT) AS date_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count,
  CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity, CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS total_net,
  AVG(quantity_sold) AS mean_quantity, CAST(MAX(quantity_sold) AS BIGINT) AS max_quantity
FROM daily_product_demand
"""

MONTHLY_CHANNEL_MARGIN = """
SELECT year, month, channel_name, CAST(SUM(gross_sales_amount) AS DECIMAL(38,4)) AS gross_sales,
  CAST(SUM(net_sales_amount) AS DECIMAL(38,4)) AS net_sales, CAST(SUM(gross_margin_amount) AS DECIMAL(38,4)) AS margin,
  CAST(SUM(gross_margin_amount) AS DOUBLE) / NULLIF(CAST(SUM(net_sales_amount) AS DOUBLE), 0) AS margin_pct
FROM sales_overview GROUP BY year, month, channel_name
"""

DIM_CHANNEL = "SELECT channel_id, channel_name, channel_description FROM clean_channels"

DIM_SUPPLIER = """
SELECT supplier_id, supplier_name, country, supplier_status, legacy_code, synced_at, load_date, ingestion_timestamp,
  source_file
FROM clean_suppliers
"""

DEMAND_SPARSITY_OVERVIEW = """
SELECT AVG(zero_ratio) AS mean_zero_ratio, MIN(zero_ratio) AS min_zero_ratio, MAX(zero_ratio) AS max_zero_ratio,
  CAST(COUNT(*) FILTER (WHERE zero_ratio >= 0.5) AS BIGINT) AS products_zero_ge_50,
  CAST(COUNT(*) FILTER (WHERE zero_ratio >= 0.7) AS BIGINT) AS products_zero_ge_70
FROM demand_sparsity
"""

_LANDED = " UNION ALL ".join(
    f"SELECT DISTINCT source_file, CAST(ingestion_timestamp AS TIMESTAMP) AS arrived_at FROM {t}" for t in FEED_DOMAINS)
_DOMAIN_CASE = "CASE dataset " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FEED_DOMAINS.items()) + " END"
ROUTE_LANDING_FILES = f"""
SELECT file_name, arrived_at, source_file, CASE WHEN accepted THEN dataset END AS dataset, accepted,
  CASE WHEN accepted
       THEN domain || '/' || dataset || '/load_date=' || strftime(arrived_at, '%Y-%m-%d') || '/' || dataset || '_'
            || strftime(arrived_at, '%Y%m%dT%H%M%S') || 'Z.csv'
       ELSE '_rejected/load_date=' || strftime(arrived_at, '%Y-%m-%d') || '/' || base || '_'
            || strftime(arrived_at, '%Y%m%dT%H%M%S') || 'Z.csv' END AS target_path,
  CASE WHEN accepted THEN NULL WHEN NOT file_name LIKE '%.csv' THEN 'not a CSV file'
       ELSE 'file name not supported' END AS reason
FROM (SELECT *, file_name LIKE '%.csv' AND domain IS NOT NULL AS accepted
      FROM (SELECT *, {_DOMAIN_CASE} AS domain
            FROM (SELECT *, regexp_replace(base, '_[0-9]{{8}}T[0-9]{{6}}Z(_s[0-9]+)?$', '') AS dataset
                  FROM (SELECT *, regexp_replace(file_name, '[.]csv$', '') AS base
                        FROM (SELECT string_split(source_file, '/')[-1] AS file_name, arrived_at, source_file
                              FROM ({_LANDED}))))))
"""

SUPPLIER_RULES = """
SELECT * FROM (SELECT
  CAST(COUNT(*) FILTER (WHERE supplier_status NOT IN ('Ativo', 'Inativo')) AS BIGINT) AS status_domain,
  CAST(COUNT(*) FILTER (WHERE synced_at > CAST(now() AS TIMESTAMP)) AS BIGINT) AS sync_not_future
FROM clean_suppliers) UNPIVOT (violations FOR rule_name IN (status_domain, sync_not_future))
"""

CLEAN_LOCATIONS = f"""
SELECT DISTINCT {clean('location_id')} AS location_id, {clean('city')} AS city, {clean('district')} AS district,
  {clean('region')} AS region, load_date, CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp, source_file
FROM ref_locations
"""

LOCATION_RULES = """
SELECT 'region_domain' AS rule_name,
  CAST(COUNT(*) FILTER (WHERE region NOT IN ('Norte', 'Centro', 'Lisboa', 'Alentejo', 'Algarve', 'Açores',
                                             'Madeira')) AS BIGINT) AS violations
FROM clean_locations
"""

_DAYS_PT = "['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo']"
CALENDAR_FROM_HISTORY = f"""
SELECT d AS calendar_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter, {_MONTHS_PT}[month(d)] AS month_name,
  CAST(isodow(d) AS INTEGER) AS day_of_week, {_DAYS_PT}[isodow(d)] AS day_name, isodow(d) >= 6 AS is_weekend,
  day(d) <= 5 AS is_month_start, day(d) >= 25 AS is_month_end
FROM (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS d
      FROM clean_orders)
"""

# Layer expressions and the layers each depends on, in build order.
LAYERS = {
    "clean_order_lines": CLEAN_ORDER_LINES,
    "clean_orders": CLEAN_ORDERS,
    "clean_orders_all": CLEAN_ORDERS_ALL,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_segments": CLEAN_SEGMENTS,
    "clean_statuses": CLEAN_STATUSES,
    "clean_products": CLEAN_PRODUCTS,
    "clean_channels": CLEAN_CHANNELS,
    "clean_calendar": CLEAN_CALENDAR,
    "clean_weather": CLEAN_WEATHER,
    "clean_salespersons": CLEAN_SALESPERSONS,
    "clean_web_events": CLEAN_WEB_EVENTS,
    "integrate_orders_customers": INTEGRATE_ORDERS_CUSTOMERS,
    "fact_sales": FACT_SALES,
    "sales_overview": SALES_OVERVIEW,
    "daily_product_demand": DAILY_PRODUCT_DEMAND,
    "complete_demand_series": COMPLETE_DEMAND_SERIES,
    "demand_sparsity": DEMAND_SPARSITY,
    "training_features": TRAINING_FEATURES,
    "clean_suppliers": CLEAN_SUPPLIERS,
    "clean_locations": CLEAN_LOCATIONS,
    "recovery_context": RECOVERY_CONTEXT,
    "recovery_pairs": RECOVERY_PAIRS,
    "score_product_candidates": SCORE_PRODUCT_CANDIDATES,
    "recover_missing_products": RECOVER_MISSING_PRODUCTS,
    "validation_features": "SELECT f.* FROM training_features f JOIN temporal_split s USING (order_date, product_id) "
         "WHERE s.split = 'validation'",
    "temporal_split": TEMPORAL_SPLIT,
}
DEPENDS = {
    "integrate_orders_customers": ["clean_orders", "clean_customers", "clean_segments", "clean_statuses"],
    "fact_sales": ["clean_order_lines", "integrate_orders_customers", "clean_products", "clean_channels",
                   "clean_calendar"],
    "sales_overview": ["fact_sales"],
    "mart_customer_sales": ["fact_sales"],
    "sales_kpis": ["fact_sales"],
    "daily_sales": ["fact_sales"],
    "top_products_net": ["fact_sales"],
    "dashboard_kpis": ["sales_overview"],
    "monthly_sales_trend": ["sales_overview"],
    "top_customers_gross": ["sales_overview"],
    "salesperson_by_channel": ["sales_overview"],
    "product_rules": ["clean_products"],
    "weather_rules": ["clean_weather"],
    "order_key_profile": ["clean_orders"],
    "customers_without_orders": ["clean_customers", "clean_orders"],
    "missing_product_impact": ["clean_order_lines"],
    "clean_web_events": [],
    "dim_customer": ["integrate_orders_customers"],
    "dim_product": ["clean_products", "clean_order_lines"],
    "mart_sales_performance": ["fact_sales"],
    "mart_customer_product_mix": ["fact_sales"],
    "customer_breakdown": ["fact_sales"],
    "product_channel_breakdown": ["fact_sales"],
    "top_customers_net": ["fact_sales"],
    "top_combinations": ["fact_sales"],
    "kpi_consistency": ["fact_sales"],
    "sales_by_channel": ["sales_overview"],
    "salesperson_ranking": ["sales_overview"],
    "salesperson_by_year": ["sales_overview"],
    "salesperson_top_products": ["sales_overview"],
    "top_products_gross": ["sales_overview"],
    "product_mix": ["sales_overview"],
    "customer_mix": ["sales_overview"],
    "date_hierarchy": ["sales_overview"],
    "daily_product_demand": ["sales_overview"],
    "product_coverage": ["daily_product_demand"],
    "global_daily_demand": ["daily_product_demand"],
    "demand_seasonality": ["daily_product_demand"],
    "complete_demand_series": ["daily_product_demand"],
    "demand_sparsity": ["complete_demand_series"],
    "training_features": ["complete_demand_series"],
    "temporal_split": ["training_features"],
    "validation_features": ["training_features", "temporal_split"],
    "baseline_forecast_errors": ["validation_features"],
    "recovery_context": ["clean_order_lines", "integrate_orders_customers"],
    "recovery_pairs": ["recovery_context", "clean_products"],
    "score_product_candidates": ["recovery_pairs"],
    "recover_missing_products": ["score_product_candidates"],
    "recovery_summary": ["recover_missing_products", "clean_order_lines"],
    "web_event_rules": ["clean_web_events"],
    "salesperson_rules": ["clean_salespersons"],
    "salesperson_active_days": ["clean_calendar", "clean_salespersons"],
    "weather_profile": ["clean_weather"],
    "duplicate_order_groups": ["clean_orders"],
    "order_customer_key_coverage": ["clean_orders", "clean_customers"],
    "check_fact_orphans": ["fact_sales"],
    "check_order_totals": ["fact_sales"],
    "dim_calendar": ["clean_calendar"],
    "dim_weather": ["clean_weather"],
    "calendar_rules": ["clean_calendar"],
    "reconcile_fact_rows": ["clean_order_lines", "fact_sales", "clean_orders", "integrate_orders_customers"],
    "reconcile_fact_measures": ["clean_order_lines", "fact_sales", "sales_overview"],
    "grain_change_impact": ["fact_sales"],
    "order_join_fanout": ["clean_orders_all", "clean_customers", "clean_segments", "clean_statuses"],
    "order_lines_null_profile": ["clean_order_lines"],
    "missing_product_distribution": ["clean_order_lines", "integrate_orders_customers"],
    "demand_summary": ["daily_product_demand"],
    "monthly_channel_margin": ["sales_overview"],
    "dim_channel": ["clean_channels"],
    "dim_supplier": ["clean_suppliers"],
    "demand_sparsity_overview": ["demand_sparsity"],
    "supplier_rules": ["clean_suppliers"],
    "location_rules": ["clean_locations"],
    "calendar_from_history": ["clean_orders"],
}
QUERIES = {
    "clean_order_lines": CLEAN_ORDER_LINES,
    "clean_orders": CLEAN_ORDERS,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_segments": CLEAN_SEGMENTS,
    "clean_statuses": CLEAN_STATUSES,
    "clean_products": CLEAN_PRODUCTS,
    "clean_channels": CLEAN_CHANNELS,
    "clean_calendar": CLEAN_CALENDAR,
    "integrate_orders_customers": INTEGRATE_ORDERS_CUSTOMERS,
    "fact_sales": FACT_SALES,
    "mart_customer_sales": MART_CUSTOMER_SALES,
    "sales_overview": SALES_OVERVIEW,
    "sales_kpis": SALES_KPIS,
    "daily_sales": DAILY_SALES,
    "top_products_net": TOP_PRODUCTS_NET,
    "dashboard_kpis": DASHBOARD_KPIS,
    "monthly_sales_trend": MONTHLY_SALES_TREND,
    "top_customers_gross": TOP_CUSTOMERS_GROSS,
    "salesperson_by_channel": SALESPERSON_BY_CHANNEL,
    "product_rules": PRODUCT_RULES,
    "weather_rules": WEATHER_RULES,
    "order_key_profile": ORDER_KEY_PROFILE,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS,
    "missing_product_impact": MISSING_PRODUCT_IMPACT,
    "clean_salespersons": CLEAN_SALESPERSONS,
    "clean_suppliers": CLEAN_SUPPLIERS,
    "clean_weather": CLEAN_WEATHER,
    "clean_web_events": CLEAN_WEB_EVENTS,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "mart_sales_performance": MART_SALES_PERFORMANCE,
    "mart_customer_product_mix": MART_CUSTOMER_PRODUCT_MIX,
    "customer_breakdown": CUSTOMER_BREAKDOWN,
    "product_channel_breakdown": PRODUCT_CHANNEL_BREAKDOWN,
    "top_customers_net": TOP_CUSTOMERS_NET,
    "top_combinations": TOP_COMBINATIONS,
    "kpi_consistency": KPI_CONSISTENCY,
    "sales_by_channel": SALES_BY_CHANNEL,
    "salesperson_ranking": SALESPERSON_RANKING,
    "salesperson_by_year": SALESPERSON_BY_YEAR,
    "salesperson_top_products": SALESPERSON_TOP_PRODUCTS,
    "top_products_gross": TOP_PRODUCTS_GROSS,
    "product_mix": PRODUCT_MIX,
    "customer_mix": CUSTOMER_MIX,
    "date_hierarchy": DATE_HIERARCHY,
    "daily_product_demand": DAILY_PRODUCT_DEMAND,
    "product_coverage": PRODUCT_COVERAGE,
    "global_daily_demand": GLOBAL_DAILY_DEMAND,
    "demand_seasonality": DEMAND_SEASONALITY,
    "complete_demand_series": COMPLETE_DEMAND_SERIES,
    "demand_sparsity": DEMAND_SPARSITY,
    "training_features": TRAINING_FEATURES,
    "temporal_split": TEMPORAL_SPLIT,
    "baseline_forecast_errors": BASELINE_FORECAST_ERRORS,
    "score_product_candidates": SCORE_PRODUCT_CANDIDATES,
    "recover_missing_products": RECOVER_MISSING_PRODUCTS,
    "recovery_summary": RECOVERY_SUMMARY,
    "web_event_rules": WEB_EVENT_RULES,
    "salesperson_rules": SALESPERSON_RULES,
    "salesperson_active_days": SALESPERSON_ACTIVE_DAYS,
    "weather_profile": WEATHER_PROFILE,
    "duplicate_order_groups": DUPLICATE_ORDER_GROUPS,
    "order_customer_key_coverage": ORDER_CUSTOMER_KEY_COVERAGE,
    "check_fact_orphans": CHECK_FACT_ORPHANS,
    "check_order_totals": CHECK_ORDER_TOTALS,
    "dim_calendar": DIM_CALENDAR,
    "dim_weather": DIM_WEATHER,
    "calendar_rules": CALENDAR_RULES,
    "reconcile_fact_rows": RECONCILE_FACT_ROWS,
    "reconcile_fact_measures": RECONCILE_FACT_MEASURES,
    "grain_change_impact": GRAIN_CHANGE_IMPACT,
    "order_join_fanout": ORDER_JOIN_FANOUT,
    "order_lines_null_profile": ORDER_LINES_NULL_PROFILE,
    "missing_product_distribution": MISSING_PRODUCT_DISTRIBUTION,
    "demand_summary": DEMAND_SUMMARY,
    "monthly_channel_margin": MONTHLY_CHANNEL_MARGIN,
    "dim_channel": DIM_CHANNEL,
    "dim_supplier": DIM_SUPPLIER,
    "demand_sparsity_overview": DEMAND_SPARSITY_OVERVIEW,
    "route_landing_files": ROUTE_LANDING_FILES,
    "supplier_rules": SUPPLIER_RULES,
    "clean_locations": CLEAN_LOCATIONS,
    "location_rules": LOCATION_RULES,
    "calendar_from_history": CALENDAR_FROM_HISTORY,
}


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def compose(name: str) -> str:
    """The self-contained statement for ``name``: its layers as CTEs, then its query."""
    deps = _closure(name, [])
    if not deps:
        return QUERIES[name].strip()
    ctes = ",\n".join(f"{d} AS ({LAYERS[d].strip()})" for d in deps)
    return f"WITH {ctes}\n{QUERIES[name].strip()}"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement over the raw feed views."""
    return {name: compose(name) for name in QUERIES}
