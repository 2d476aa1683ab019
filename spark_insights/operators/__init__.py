"""Reusable table operators built from Spark SQL primitives."""
