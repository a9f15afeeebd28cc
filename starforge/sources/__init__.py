"""Raw deliveries and the JSON loads that turn them into typed staging rows."""

from starforge.sources.delivery import Delivery, read_jsonpaths
from starforge.sources.json_load import (
    coerce_numeric_fields,
    load_json_auto,
    load_json_paths,
    nonblank_lines,
    parse_fields,
    parse_with_problems,
)

__all__ = [
    "Delivery", "coerce_numeric_fields", "load_json_auto", "load_json_paths", "nonblank_lines",
    "parse_fields", "parse_with_problems", "read_jsonpaths",
]
