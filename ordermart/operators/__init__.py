"""Operators: functions from DataFrames to a DataFrame, one per warehouse model, KPI, check or report."""
