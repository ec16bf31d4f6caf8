"""Generic operators: versioned history (SCD2), point-in-time joins, look-back features."""
