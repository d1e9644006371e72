"""Readers for input tables and files, and writers for tables, reports and scratch data."""
