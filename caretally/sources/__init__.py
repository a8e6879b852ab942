"""Readers and writers: input tables, report files, stored tables and CSV exports."""
