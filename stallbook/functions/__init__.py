"""Column-expression helpers: exact means, day differences, key text, words."""

from stallbook.functions.exact import (
    days_between,
    key_text,
    mean_2dp,
    money_units,
    rounded_mean,
)
from stallbook.functions.text import word_count

__all__ = [
    "days_between",
    "key_text",
    "mean_2dp",
    "money_units",
    "rounded_mean",
    "word_count",
]
