"""Silver layer: typed, trimmed and deduplicated feeds, and orders integrated with CRM.

Each ``clean_*`` takes the raw landed feed (every source column is text) and
returns the cleaned DataFrame described by its contract in
``wholesail.plans.contracts``. Text is trimmed with empty text made NULL, dates
are parsed from their mixed formats, numbers are cast, and the lineage
columns are kept. Row-level gates raise lazily when the result is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wholesail.functions.numeric import MONEY
from wholesail.operators.relational import enrich_left
from wholesail.operators.window import dedup_latest, dedup_most_complete
from wholesail.plans import contracts as C
from wholesail.plans.gates import fail_on_nulls, fail_on_repeated_key, fail_rows
from wholesail.plans.rules import (
    product_rules,
    salesperson_rules,
    weather_rules,
    web_event_rules,
)


LINEAGE_SQL = ("load_date", "cast(ingestion_timestamp as timestamp) AS ingestion_timestamp", "source_file")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _coalesce_formats(fn: str, src: str, formats, suffix: str = "") -> str:
    return "coalesce(" + ", ".join(f"{fn}({src}, '{f}{suffix}')" for f in formats) + ")"


def convert_sql(c: C.Col) -> str:
    """The SQL expression turning a raw text column into its cleaned form.

    Expressed as SQL text so a whole projection is parsed once by Spark
    instead of being assembled call by call.
    """
    src = _quote(c.source or c.name)
    kind = c.kind
    if kind == "text":
        out = f"nullif(trim({src}), '')"
    elif kind == "raw":
        out = f"cast({src} as string)"
    elif kind == "date":
        out = _coalesce_formats("try_to_date", src, c.formats)
    elif kind == "event_time":
        out = _coalesce_formats("try_to_timestamp", src, c.formats, " HH:mm:ss")
    elif kind == "timestamp":
        out = f"try_to_timestamp({src}, 'yyyy-MM-dd HH:mm:ss')"
    elif kind == "int":
        out = f"try_cast({src} as int)"
    elif kind == "int_lenient":
        out = f"try_cast(try_cast({src} as decimal(38,4)) as int)"
    elif kind == "decimal":
        out = f"try_cast({src} as {MONEY})"
    elif kind == "double":
        out = f"try_cast({src} as double)"
    elif kind == "bigint":
        out = f"try_cast({src} as bigint)"
    elif kind == "flag":
        out = f"try_cast({src} as boolean)"
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return f"{out} AS {_quote(c.name)}"


def convert(c: C.Col) -> Column:
    """``convert_sql`` as a Column."""
    return F.expr(convert_sql(c))


def standardize(raw: DataFrame, contract: C.Contract) -> DataFrame:
    """Project the raw feed onto the contract's columns, converted, plus lineage."""
    return raw.selectExpr(*[convert_sql(c) for c in contract.columns], *LINEAGE_SQL)


def deduplicate(df: DataFrame, contract: C.Contract) -> DataFrame:
    """Apply the contract's deduplication: exact rows, latest copy, or fullest copy."""
    if contract.dedup == "distinct":
        return df.distinct()
    if contract.dedup == "latest":
        return dedup_latest(df, contract.key)
    if contract.dedup == "most_complete":
        return dedup_most_complete(df, contract.key, contract.scored, contract.tiebreak)
    raise ValueError(f"unknown deduplication {contract.dedup!r}")


def clean_feed(raw: DataFrame, contract: C.Contract, enforce: bool = True, dedup: bool = True) -> DataFrame:
    """Standardize, deduplicate and (unless ``enforce`` is false) gate a feed."""
    out = standardize(raw, contract)
    if dedup:
        out = deduplicate(out, contract)
    if enforce:
        out = fail_on_nulls(out, contract.required, f"silver {contract.name}")
    return out


def clean_customers(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """CRM customers: CRM dates, tax number kept as text; exact repeats collapse,
    lineage included, so a customer sent in two files stays twice."""
    return clean_feed(raw, C.CUSTOMERS, enforce)


def clean_segments(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """CRM segmentation: four text columns, all required."""
    return clean_feed(raw, C.SEGMENTS, enforce)


def clean_statuses(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """CRM statuses: several statuses per customer are allowed and only reported."""
    return clean_feed(raw, C.STATUSES, enforce)


def clean_orders(raw: DataFrame, exact_distinct: bool = True, enforce: bool = True) -> DataFrame:
    """ERP order headers: copies of an order that differ anywhere survive here and
    are settled by ``integrate_orders_customers``. Without ``exact_distinct``
    exact repeats are kept too, for callers that pick one copy per order."""
    return clean_feed(raw, C.ORDERS, enforce, dedup=exact_distinct)


def clean_order_lines(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """ERP order lines: the latest copy of each line id; blank products stay NULL."""
    return clean_feed(raw, C.ORDER_LINES, enforce)


def clean_products(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Product master with its value rules enforced (status, positive price, cost
    and weight, price covering cost, end not before launch)."""
    out = clean_feed(raw, C.PRODUCTS, enforce)
    return fail_rows(out, product_rules(), "silver products") if enforce else out


def clean_salespersons(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Salesperson master with the staff rules enforced."""
    out = clean_feed(raw, C.SALESPERSONS, enforce)
    return fail_rows(out, salesperson_rules(), "silver salespersons") if enforce else out


def clean_suppliers(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Supplier master; the sync time is cast to a UTC timestamp."""
    return clean_feed(raw, C.SUPPLIERS, enforce)


def clean_channels(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Sales channel list; a repeated channel id fails."""
    out = clean_feed(raw, C.CHANNELS, enforce)
    return fail_on_repeated_key(out, C.CHANNELS.key, "silver channels") if enforce else out


def clean_calendar(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Reference calendar: mixed-format dates, integer parts and boolean flags."""
    return clean_feed(raw, C.CALENDAR, enforce)


def clean_weather(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Daily weather with the physical rules enforced; a repeated date fails."""
    out = clean_feed(raw, C.WEATHER, enforce)
    if not enforce:
        return out
    out = fail_rows(out, weather_rules(), "silver weather")
    return fail_on_repeated_key(out, C.WEATHER.key, "silver weather")


def clean_web_events(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Web events: the most complete copy of each event id; a type outside the
    four known ones fails."""
    out = clean_feed(raw, C.WEB_EVENTS, enforce)
    if not enforce:
        return out
    return fail_rows(out, {"event_type_domain": web_event_rules()["event_type_domain"]}, "silver web events")


def clean_locations(raw: DataFrame, enforce: bool = True) -> DataFrame:
    """Locations reference list: four required columns and a unique id. The region
    domain is reported by ``location_rules``, not enforced here."""
    out = clean_feed(raw, C.LOCATIONS, enforce)
    return fail_on_repeated_key(out, C.LOCATIONS.key, "silver locations") if enforce else out


# Order header columns compared for completeness when copies of an order differ.
ORDER_SCORED = ("order_date", "customer_id", "channel_id", "salesperson_id", "delivery_city",
                "order_status", "delivery_days", "order_note", "source_system")
ORDER_TIEBREAK = ("ingestion_timestamp", "source_file", "last_editor")


def unique_orders(orders: DataFrame) -> DataFrame:
    """One header per order id: the fullest copy, then the latest by ingestion time,
    source file and last editor. An older, fuller copy beats a newer, sparser one."""
    return dedup_most_complete(orders, "order_id", ORDER_SCORED, ORDER_TIEBREAK)


def crm_lookup(customers: DataFrame, segments: DataFrame, statuses: DataFrame, enforce: bool = True) -> DataFrame:
    """One row per customer id with the attributes of all three CRM feeds.

    An id that a feed repeats stops the job; without ``enforce`` its greatest row counts. The
    feeds are stacked and combined by one aggregation instead of being joined."""
    feeds = {"customers": (customers, {"customer_name": "customer_name", "customer_type": "customer_type",
                                       "city": "customer_city", "district": "district"}),
             "segments": (segments, {c: c for c in ("segment", "value_potential", "commercial_cluster")}),
             "statuses": (statuses, {"customer_status": "customer_status"})}
    stacked = None
    for name, (df, columns) in feeds.items():
        part = df.select("customer_id", F.struct(*[F.col(a).alias(b) for a, b in columns.items()]).alias(name))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    out = stacked.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.max(name).alias(name) for name in feeds], *[F.count(name).alias(f"{name}_rows") for name in feeds])
    if enforce:
        out = fail_rows(out, {f"repeated customer_id in {name}": F.col(f"{name}_rows") > 1 for name in feeds},
                        "integrated orders")
    return out.select("customer_id", *[f"{name}.{c}" for name, (_, columns) in feeds.items() for c in columns.values()])


def integrate_orders_customers(orders: DataFrame, customers: DataFrame, segments: DataFrame,
                               statuses: DataFrame, enforce: bool = True) -> DataFrame:
    """One row per order with the fullest header copy and the customer's CRM attributes."""
    return with_customers(unique_orders(orders), crm_lookup(customers, segments, statuses, enforce))


def with_customers(headers: DataFrame, crm: DataFrame) -> DataFrame:
    """Order headers with the attributes that ``crm_lookup`` has for their customers.

    One many-to-one left join on customer_id; unmatched customers read NULL. The lookup is
    rebalanced after its aggregation, so that when it is too large to broadcast, both sides
    of the join are plain shuffles and Spark can split the orders of a very large customer.
    """
    base = headers.select(
        "order_id", "order_date", "customer_id", "channel_id", "salesperson_id", "delivery_city",
        "order_status", "delivery_days", "order_note", "last_editor")
    out = enrich_left(base, crm.hint("rebalance"), "customer_id")
    return out.select(
        "order_id", "order_date", "customer_id", "channel_id", "salesperson_id", "delivery_city",
        "order_status", "delivery_days", "order_note", "last_editor", "customer_name", "customer_type",
        "customer_city", "district", "segment", "value_potential", "commercial_cluster", "customer_status")
