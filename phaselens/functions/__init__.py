"""Column expressions shared by the analyses: phase predicates and derived columns."""
