"""Native column expressions (no Python UDFs) used by the operators."""

from loglex.functions.logfields import (
    calendar_parts,
    clf_offset_minutes,
    clf_utc,
    clf_wall_clock,
    has_status,
    iso_weekday,
    lenient_fields,
    strict_fields,
)
from loglex.functions.numeric import digits_to_double, ip_number, ratio, to_long
from loglex.functions.text import (
    fold_case,
    split_tokens,
    strip_control_space,
    strip_punctuation,
    strip_unicode_space,
)

__all__ = [
    "calendar_parts",
    "clf_offset_minutes",
    "clf_utc",
    "clf_wall_clock",
    "digits_to_double",
    "fold_case",
    "has_status",
    "ip_number",
    "iso_weekday",
    "lenient_fields",
    "ratio",
    "split_tokens",
    "strict_fields",
    "strip_control_space",
    "strip_punctuation",
    "strip_unicode_space",
    "to_long",
]
