"""Calculation steps: plain functions from DataFrames to a DataFrame."""
