"""Column-level functions: locale parsing, clocks and ordered numbering.

All of them build native Spark expressions, so they run inside whole-stage
code generation on the executors; none of them calls Python per row.
"""

from rateplane.functions.clock import (
    date_epoch_millis,
    loader_today,
    local_wall_clock,
    millis_to_wall_clock,
    previous_day,
    truncate_to_day,
    utc_wall_clock,
    wall_clock_epoch_millis,
)
from rateplane.functions.numbering import number_in_order
from rateplane.functions.parsing import (
    body_has_payload,
    body_lines,
    body_text,
    body_is_utf8,
    coerce_int,
    line_fields,
    line_is_blank,
    line_is_good,
    parse_code,
    parse_dayfirst_date,
    parse_locale_number,
    text_or_null,
    unicode_trim,
)

__all__ = [
    "body_has_payload", "body_is_utf8", "body_lines", "body_text", "coerce_int",
    "date_epoch_millis", "line_fields", "line_is_blank", "line_is_good", "loader_today",
    "local_wall_clock", "millis_to_wall_clock", "number_in_order", "parse_code",
    "parse_dayfirst_date", "parse_locale_number", "previous_day", "text_or_null",
    "truncate_to_day", "unicode_trim",
    "utc_wall_clock", "wall_clock_epoch_millis",
]
