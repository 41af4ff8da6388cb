"""Analyses of the action table. Each takes DataFrames and returns a DataFrame."""
