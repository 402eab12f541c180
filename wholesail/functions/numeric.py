"""Typed casts from feed text, line amounts and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Money, prices, readings and scores are held at this precision after cleaning.
MONEY = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Integer text to int; anything else (including '3.0') gives NULL."""
    return _col(c).try_cast("int")


def to_int_lenient(c: Column | str) -> Column:
    """Integer text to int, also accepting a decimal form such as '3.0' (read as 3)."""
    return _col(c).try_cast("decimal(38,4)").try_cast("int")


def to_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal text (with '.' as the decimal point) to a decimal; else NULL."""
    return _col(c).try_cast(dtype)


def safe_ratio(num: Column | str, den: Column | str, default: Column | None = None) -> Column:
    """``num / den``; a zero or NULL denominator gives ``default`` (NULL when omitted)."""
    ratio = F.try_divide(_col(num), _col(den))
    return ratio if default is None else F.coalesce(ratio, default)


def line_amounts(df: DataFrame, quantity: str = "quantity", list_price: str = "unit_list_price",
                 sale_price: str = "unit_sale_price", unit_cost: str = "unit_cost") -> DataFrame:
    """Gross, net, cost and margin of each line, plus a line count of 1.

    gross = quantity × list price, net = quantity × sale price, cost = quantity ×
    unit cost, margin = net − cost. The discount column enters no amount.
    """
    q = F.col(quantity)
    net = q * F.col(sale_price)
    cost = q * F.col(unit_cost)
    return df.select(
        "*",
        (q * F.col(list_price)).alias("gross_sales_amount"),
        net.alias("net_sales_amount"),
        cost.alias("total_cost_amount"),
        (net - cost).alias("gross_margin_amount"),
        F.lit(1).alias("line_count"),
    )
