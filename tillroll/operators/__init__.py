"""Joins and aggregations shared by the reports."""
