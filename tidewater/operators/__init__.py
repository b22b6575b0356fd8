"""Operators: DataFrame -> DataFrame functions for readings, text and event streams."""
