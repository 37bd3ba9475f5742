"""Analyses composed from the operators. Each takes DataFrames and returns a lazy DataFrame."""
