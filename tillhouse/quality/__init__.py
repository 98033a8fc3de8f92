"""Data quality checks for the input, and reconciliation of totals between layers."""
