"""Readers and writers for tables, CSV folders, id maps and reports."""
