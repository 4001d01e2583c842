"""Column expressions shared by the readers, the cleaning stage and the audits."""
from strata.functions.numbers import parse_number, parse_year
from strata.functions.text import clean_field, normalize_name, strip_ws

__all__ = [
    "clean_field",
    "normalize_name",
    "parse_number",
    "parse_year",
    "strip_ws",
]
