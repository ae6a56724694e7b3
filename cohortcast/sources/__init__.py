"""Readers and writers for source tables, raw CSV files, stored predictions and submissions."""
