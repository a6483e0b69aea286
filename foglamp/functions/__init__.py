"""Column expressions: cleansing rules and spherical geometry."""

from foglamp.functions.cleansing import (
    blank_to_null,
    fold_category,
    lookup,
    make_point,
    membership_flag,
    mutual_fill,
    parse_measure,
    plain_number,
    point_parts,
    recode,
    season,
    severity_score,
    split_period,
    trim_spaces,
)

__all__ = [
    "blank_to_null", "fold_category", "lookup", "make_point", "membership_flag", "mutual_fill",
    "parse_measure", "plain_number", "point_parts", "recode", "season", "severity_score", "split_period",
    "trim_spaces",
]
