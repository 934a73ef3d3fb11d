"""Column-level building blocks: ``Column -> Column`` expressions only."""

from legiscope.functions.names import (MEMBER_TITLE, is_pair, pair_source, pair_target,
                                       percent_encode, sponsor_name)
from legiscope.functions.numeric import (all_decimal, array_sum, integral_value, is_decimal,
                                         md5_percent)
from legiscope.functions.text import blank_to_null, remove_quotes, split_field, strip_space
from legiscope.functions.times import (BILL_DATE_FORMAT, BIRTH_DATE_FORMAT, LOG_TIME_FORMAT,
                                       parse_date, parse_log_time, utc_day, utc_hour_start,
                                       whole_seconds_between)

__all__ = [
    "MEMBER_TITLE", "is_pair", "pair_source", "pair_target", "percent_encode", "sponsor_name",
    "all_decimal", "array_sum", "integral_value", "is_decimal", "md5_percent",
    "blank_to_null", "remove_quotes", "split_field", "strip_space",
    "BILL_DATE_FORMAT", "BIRTH_DATE_FORMAT", "LOG_TIME_FORMAT", "parse_date", "parse_log_time",
    "utc_day", "utc_hour_start", "whole_seconds_between",
]
