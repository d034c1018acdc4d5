"""Readers and writers: input tables, vendor files, stored tables and CSV exports."""
