"""Column expressions shared by the layers, models and reports."""

from touchline.functions.expressions import (
    blank_to_null,
    formation_family,
    hometown,
    is_blank,
    matchday_number,
    money_label,
    percent_label,
    result_flags,
    stage,
    value_change,
    value_change_percentage,
    win_percentage,
)
