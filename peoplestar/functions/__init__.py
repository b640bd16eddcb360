"""Column expressions: text clean-up, exact rounding, date keys, entity rules."""

from .columns import (RATING_LABELS, bankers_ratio, collapse_ws, date_key, full_name, in_date_range, is_blank,
                      norm_key, rating_label, round_ratio, strip_ws, title_case)

__all__ = ["RATING_LABELS", "bankers_ratio", "collapse_ws", "date_key", "full_name", "in_date_range", "is_blank",
           "norm_key", "rating_label", "round_ratio", "strip_ws", "title_case"]
