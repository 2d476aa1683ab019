"""Clickstream features, popularity, recommendations and their evaluation."""
