"""Readers and writers for input tables, CSV files, weather responses, output tables and reports."""
