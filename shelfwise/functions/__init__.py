"""Column expressions shared by the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation."""

from shelfwise.functions.dates import aging_bucket, aging_days, utc_date, week_start

__all__ = [
    "aging_bucket", "aging_days", "utc_date", "week_start",
    
    
]
