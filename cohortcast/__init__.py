"""Predict the gender and age group of mobile devices from their handsets and apps, on Spark."""

__version__ = "0.1.0"
