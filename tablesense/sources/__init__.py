"""Sources: stored tables, raw files in common formats, intake lines and run history."""

from tablesense.sources.tables import SCREENING_COLUMNS, current_screenings, read_table

__all__ = ["SCREENING_COLUMNS", "current_screenings", "read_table"]
