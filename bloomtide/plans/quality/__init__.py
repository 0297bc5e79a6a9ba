"""Data quality jobs that audit source feeds and stored tables, and repair issues where possible."""
