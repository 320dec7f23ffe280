"""Data quality checks for incoming profiles: completeness, validity and drift."""
