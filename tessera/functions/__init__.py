"""Column-level helpers: every function returns a native Spark Column."""

from tessera.functions.bands import (AGE_GROUPS, AGE_PIVOT_BANDS, age_group, age_pivot_band,
                                     age_years, bucketize, classify)
from tessera.functions.numeric import (line_value, parse_decimal, parse_number, parse_whole, round_half_up, safe_ratio)
from tessera.functions.text import (clean_text, format_bag, format_row, lower_text,
                                    split_field, split_tags, split_whitespace, strip_controls,
                                    strip_whitespace, tokenize)
from tessera.functions.time import (day_gap, epoch_to_timestamp, epoch_utc_date, usable_epoch,
                                    utc_date, utc_month, utc_year, utc_year_range, year_label)

__all__ = [
    "AGE_GROUPS", "AGE_PIVOT_BANDS", "age_group", "age_pivot_band", "age_years", "bucketize",
    "classify", "line_value", "parse_decimal", "parse_number",
    "parse_whole", "round_half_up", "safe_ratio", "clean_text", "format_bag", "format_row",
    "lower_text", "split_field", "split_tags", "split_whitespace", "strip_controls", "strip_whitespace",
    "tokenize", "day_gap", "epoch_to_timestamp", "epoch_utc_date", "usable_epoch", "utc_date",
    "utc_month", "utc_year", "utc_year_range", "year_label",
]
