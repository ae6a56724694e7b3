"""Batch jobs that take paths and settings, write their results, and are safe to rerun after an interruption."""
