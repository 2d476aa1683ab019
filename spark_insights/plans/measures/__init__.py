"""Descriptive statistics of booking and price measures."""
