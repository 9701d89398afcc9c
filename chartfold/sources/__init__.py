"""Readers and writers for CSV deliveries, source tables, layers and keyed tables."""
