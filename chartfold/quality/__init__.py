"""Data quality reports on the sources and on the effects of cleaning and consolidation."""
