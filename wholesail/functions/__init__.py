"""Column-level helpers: text cleaning, date parsing, typed casts and amounts."""

from wholesail.functions.dates import (
    ALL_DATE_FORMATS,
    CRM_DATE_FORMATS,
    ERP_DATE_FORMATS,
    calendar_features,
    parse_date,
    parse_timestamp,
)
from wholesail.functions.numeric import (
    line_amounts,
    safe_ratio,
    to_decimal,
    to_int,
    to_int_lenient,
)
from wholesail.functions.text import (
    clean_string,
    concat_fields,
    contains_term,
    normalize_text,
)

__all__ = [
    "ALL_DATE_FORMATS",
    "CRM_DATE_FORMATS",
    "ERP_DATE_FORMATS",
    "calendar_features",
    "clean_string",
    "concat_fields",
    "contains_term",
    "line_amounts",
    "normalize_text",
    "parse_date",
    "parse_timestamp",
    "safe_ratio",
    "to_decimal",
    "to_int",
    "to_int_lenient",
]
