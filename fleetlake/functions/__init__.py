"""Column expressions shared by the jobs: parsing, cleaning and predicates.

All of them are built-in Spark expressions (JVM side, inside whole-stage
codegen) except ``nfc``, which needs Python's Unicode tables and runs as an
Arrow-batched pandas UDF.
"""

from fleetlake.functions.text import (
    clean_name,
    digits_number,
    nfc,
    normalize_header,
    normalized_header_names,
    route_endpoints,
    signed_digits_number,
)
from fleetlake.functions.time import parse_event_time
from fleetlake.functions.events import event_type_key, is_abnormal

__all__ = [
    "clean_name", "digits_number", "nfc", "normalize_header", "normalized_header_names",
    "route_endpoints", "signed_digits_number", "parse_event_time", "event_type_key",
    "is_abnormal",
]
