"""Domain jobs. Each ``*_job(spark, root)`` reads the raw tables below ``root`` and
returns the result as a lazy DataFrame; the DataFrame-level functions they are built
from can be reused on any input with the same columns."""
