"""Scope definitions, tables and publishing jobs for the monthly partner report."""
