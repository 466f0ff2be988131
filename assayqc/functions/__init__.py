"""Column expressions shared by the reports."""

from assayqc.functions.columns import (
    MONTH_LABEL_FORMAT,
    YEAR_MONTH_FORMAT,
    code_pieces,
    decimal_number,
    month_label,
    month_start,
    normalize_model,
    plate_id,
    slot_letter,
    test_day,
    trimmed_codes,
    well_number,
    year_month_label,
)
