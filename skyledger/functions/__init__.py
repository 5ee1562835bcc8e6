"""Column expressions.  Each function takes and returns a ``Column`` and runs
inside whole-stage code generation; none needs Python on the executors."""

from skyledger.functions.dates import (parse_date, month_name_to_date,
                                       month_number, period_key, month_end,
                                       year_end, AUSTRIAN_MONTHS)
from skyledger.functions.text import (split_once, remove_literal, recode,
                                      is_digits, squeeze_key, url_segment_after)
from skyledger.functions.numbers import (to_number, to_whole_number,
                                        round_half_even, row_total, rescale,
                                        row_mean, nan_to_null)

__all__ = ["parse_date", "month_name_to_date", "month_number", "period_key",
           "month_end", "year_end", "AUSTRIAN_MONTHS", "split_once",
           "remove_literal", "recode", "is_digits", "squeeze_key",
           "url_segment_after", "to_number", "to_whole_number",
           "round_half_even", "row_total", "rescale", "row_mean",
           "nan_to_null"]
