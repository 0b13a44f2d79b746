"""Readers and writers for input tables, CSV files, exports and date-partitioned tables."""
