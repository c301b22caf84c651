"""Data quality checks for rows that are dropped, duplicated or misparsed during loading."""
