"""Batch jobs. Each validates its input and writes tables, audits and a report under a single output folder."""
