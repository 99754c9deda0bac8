"""Column expressions shared by the jobs."""

from canopy.functions.keys import folded_name, names_key, names_park, utc_date, utc_year, valid_dbh, week_start

__all__ = ["names_key", "names_park", "week_start", "utc_date", "utc_year", "folded_name", "valid_dbh"]
