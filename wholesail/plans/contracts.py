"""Table contracts of the silver layer.

One contract per cleaned feed states its columns with their conversions, the
columns that must be filled, the key and how copies are deduplicated. The
cleansing jobs and the audit both read these, so they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from wholesail.functions.dates import ALL_DATE_FORMATS, CRM_DATE_FORMATS, ERP_DATE_FORMATS

LINEAGE = ("load_date", "ingestion_timestamp", "source_file")


@dataclass(frozen=True)
class Col:
    """One output column: ``kind`` says how the raw text is converted.

    text: trimmed, empty to NULL; raw: kept as landed; date: parsed with the
    first matching of ``formats``; event_time: the same, each format followed by
    a time of day; timestamp: Spark's timestamp cast; int: strict integer;
    int_lenient: integer also from 'N.0'; decimal / double / bigint: numeric
    casts; flag: Spark's boolean cast, so 1 is true and 0 false.
    """

    name: str
    kind: str = "text"
    formats: tuple[str, ...] = ()
    source: str | None = None


@dataclass(frozen=True)
class Contract:
    name: str
    source: str
    columns: tuple[Col, ...]
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    dedup: str = "distinct"  # distinct | latest | most_complete
    scored: tuple[str, ...] = ()
    tiebreak: tuple[str, ...] = ()
    unique_key: bool = False
    cluster_by: tuple[str, ...] = ()
    audit_required: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns] + list(LINEAGE)


def _text(*names: str) -> tuple[Col, ...]:
    return tuple(Col(n) for n in names)


CUSTOMERS = Contract(
    name="customers",
    source="crm_customers",
    columns=(
        *_text("customer_id", "customer_name", "customer_type", "tax_number"),
        Col("registered_on", "date", CRM_DATE_FORMATS),
        *_text("city", "district", "acquisition_channel"),
        Col("activity_score", "double"),
        Col("sales_note"),
    ),
    required=("customer_id", "customer_name"),
    key=("customer_id",),
    audit_required=("customer_id", "customer_name", "customer_type", "registered_on"),
)

SEGMENTS = Contract(
    name="segments",
    source="crm_segments",
    columns=_text("customer_id", "segment", "value_potential", "commercial_cluster"),
    required=("customer_id", "segment", "value_potential", "commercial_cluster"),
    key=("customer_id",),
)

STATUSES = Contract(
    name="statuses",
    source="crm_statuses",
    columns=(
        *_text("customer_id", "customer_status"),
        Col("status_date", "date", CRM_DATE_FORMATS),
        Col("status_reason"),
    ),
    required=("customer_id", "customer_status", "status_date"),
    key=("customer_id",),
)

ORDERS = Contract(
    name="orders",
    source="erp_orders",
    columns=(
        Col("order_id"),
        Col("order_date", "date", ALL_DATE_FORMATS),
        *_text("customer_id", "channel_id", "salesperson_id", "delivery_city", "order_status"),
        Col("delivery_days", "int"),
        *_text("order_note", "source_system", "last_editor"),
    ),
    required=("order_id", "order_date", "customer_id", "channel_id", "order_status"),
    key=("order_id",),
    cluster_by=("order_date", "customer_id", "channel_id"),
)

ORDER_LINES = Contract(
    name="order_lines",
    source="erp_order_lines",
    columns=(
        *_text("line_id", "order_id", "product_id"),
        Col("quantity", "int_lenient"),
        Col("unit_list_price", "decimal"),
        Col("unit_discount", "decimal"),
        Col("unit_sale_price", "decimal"),
        Col("unit_cost", "decimal"),
        Col("supplier_lot"),
        Col("is_promotion", "flag"),
        Col("line_note"),
    ),
    required=("line_id", "order_id"),
    key=("line_id",),
    dedup="latest",
    unique_key=True,
    cluster_by=("order_id", "product_id", "line_id"),
    audit_required=("line_id", "order_id", "quantity", "unit_sale_price", "unit_cost"),
)

PRODUCTS = Contract(
    name="products",
    source="erp_products",
    columns=(
        *_text("product_id", "product_name", "category", "brand"),
        Col("weight_grams", "int"),
        Col("list_price", "decimal"),
        Col("base_cost", "decimal"),
        Col("supplier_id"),
        Col("launched_on", "date", ERP_DATE_FORMATS),
        Col("ended_on", "date", ERP_DATE_FORMATS),
        Col("product_status"),
        Col("popularity", "double"),
        Col("promo_sensitivity", "double"),
        Col("seasonal_factor", "double"),
        Col("barcode", "raw"),
        Col("product_note"),
    ),
    required=("product_id", "product_name", "category", "brand", "supplier_id", "launched_on",
              "product_status"),
    key=("product_id",),
)

SALESPERSONS = Contract(
    name="salespersons",
    source="erp_salespersons",
    columns=(
        *_text("salesperson_id", "salesperson_name"),
        Col("age", "int"),
        Col("marital_status"),
        Col("has_children", "int"),
        Col("home_city"),
        Col("hired_on", "date", ERP_DATE_FORMATS),
        Col("left_on", "date", ERP_DATE_FORMATS),
        *_text("salesperson_status", "team", "seniority"),
        Col("performance_score", "decimal"),
        *_text("staff_note", "phone_extension"),
    ),
    required=("salesperson_id", "salesperson_name", "hired_on", "salesperson_status"),
    key=("salesperson_id",),
)

SUPPLIERS = Contract(
    name="suppliers",
    source="erp_suppliers",
    columns=(
        *_text("supplier_id", "supplier_name", "country", "supplier_status", "legacy_code"),
        Col("synced_at", "timestamp"),
    ),
    required=("supplier_id", "supplier_name", "country"),
    key=("supplier_id",),
)

CHANNELS = Contract(
    name="channels",
    source="ref_channels",
    columns=_text("channel_id", "channel_name", "channel_description"),
    required=("channel_id", "channel_name", "channel_description"),
    key=("channel_id",),
    unique_key=True,
)

CALENDAR = Contract(
    name="calendar",
    source="ref_calendar",
    columns=(
        Col("calendar_date", "date", ALL_DATE_FORMATS),
        Col("year", "int"),
        Col("month", "int"),
        Col("day", "int"),
        Col("quarter", "int"),
        Col("month_name"),
        Col("day_of_week", "int"),
        Col("day_name"),
        Col("is_weekend", "flag"),
        Col("is_month_start", "flag"),
        Col("is_month_end", "flag"),
    ),
    required=("calendar_date",),
    key=("calendar_date",),
)

WEATHER = Contract(
    name="weather",
    source="weather_daily",
    columns=(
        Col("weather_date", "date", ALL_DATE_FORMATS),
        Col("city"),
        Col("avg_temperature", "decimal"),
        Col("min_temperature", "decimal"),
        Col("max_temperature", "decimal"),
        Col("did_rain", "int"),
        Col("precipitation_mm", "decimal"),
        Col("avg_humidity", "decimal"),
        Col("wind_kmh", "decimal"),
        Col("weather_source"),
    ),
    required=("weather_date", "city", "weather_source"),
    key=("weather_date",),
    unique_key=True,
)

WEB_EVENTS = Contract(
    name="web_events",
    source="web_event_logs",
    columns=(
        Col("event_id", "bigint"),
        Col("event_time", "event_time", ALL_DATE_FORMATS),
        *_text("session_id", "customer_id", "visitor_id", "product_id", "event_type", "search_term",
               "device", "traffic_source", "browser", "tracking_batch_id"),
    ),
    required=("event_id", "event_time", "session_id", "event_type", "device", "traffic_source",
              "browser"),
    key=("event_id",),
    dedup="most_complete",
    scored=("customer_id", "visitor_id", "product_id", "search_term", "browser", "tracking_batch_id"),
    tiebreak=("ingestion_timestamp", "tracking_batch_id"),
    unique_key=True,
    cluster_by=("event_time", "event_type", "customer_id"),
)

LOCATIONS = Contract(
    name="locations",
    source="ref_locations",
    columns=_text("location_id", "city", "district", "region"),
    required=("location_id", "city", "district", "region"),
    key=("location_id",),
    unique_key=True,
)

CONTRACTS = {
    c.name: c
    for c in (CUSTOMERS, SEGMENTS, STATUSES, ORDERS, ORDER_LINES, PRODUCTS, SALESPERSONS, SUPPLIERS,
              CHANNELS, CALENDAR, WEATHER, WEB_EVENTS, LOCATIONS)
}

# Allowed values of the rule-checked columns.
ACTIVE_STATUSES = ("Ativo", "Inativo")
REGIONS = ("Norte", "Centro", "Lisboa", "Alentejo", "Algarve", "Açores", "Madeira")
WEATHER_CITY = "Porto"
EVENT_TYPES = ("view", "search", "add_to_cart", "purchase")
DEVICES = ("Desktop", "Mobile", "Tablet")
TRAFFIC_SOURCES = ("Orgânico", "Anúncio", "Direto", "Email", "Social")
BROWSERS = ("Chrome", "Edge", "Firefox", "Safari")
