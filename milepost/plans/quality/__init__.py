"""Data quality checks for the feed: gaps, invalid values, duplicates and out-of-order reports."""
