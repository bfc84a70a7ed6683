"""Pipelines composed from the operators: forecasts, back-tests and reports."""
