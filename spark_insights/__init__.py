"""Spark-native analytics for event logs, business tables and text.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   -- readers with declared schemas for the raw tables and file formats.
* ``functions`` -- column expressions (recoding, calendar parts, rounding, hashing, tokens).
* ``operators`` -- reusable table operators (lookups, top-k, statistics, sampling, evaluation).
* ``plans``     -- the domain jobs built from them (clickstream, bookings, prices, shop, ...).
* ``streaming`` -- Structured Streaming versions of the running-state jobs.
"""

__version__ = "0.1.0"
