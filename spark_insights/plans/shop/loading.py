"""Load customers and their appointments under the shop's table rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.operators import rules

STATUSES = ["Scheduled", "Completed", "Cancelled"]


def _store(checked: DataFrame, out: str, name: str) -> DataFrame:
    """Write rows that break no rule to ``<out>/<name>``, the others with theirs to ``<out>/quarantine/<name>``."""
    spark, path = checked.sparkSession, f"{out}/checked/{name}"
    checked.write.parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    checked.where(F.size("broken") == 0).drop("broken").write.parquet(f"{out}/{name}")
    checked.where(F.size("broken") > 0).write.parquet(f"{out}/quarantine/{name}")
    return checked


def load_appointments(customers: DataFrame, appointments: DataFrame, out: str) -> DataFrame:
    """Check and load both tables; an appointment needs a customer that was loaded.

    Takes ``customers (customer_id, email)`` and ``appointments (appointment_id,
    customer_id, appointment_date, status)``, with more columns if need be. Returns one row
    per input row: ``table_name``, ``id``, ``broken`` (names of the rules it breaks, sorted)
    and ``loaded``.
    """
    people = _store(rules.unique(customers, "email_unique", "email", "customer_id"), out, "customers")
    loaded = people.where(F.size("broken") == 0)
    visits = rules.not_null(appointments, "customer_not_null", "customer_id")
    visits = rules.not_null(visits, "date_not_null", "appointment_date")
    visits = rules.check(visits, "status_check", F.col("status").isin(*STATUSES))
    visits = _store(rules.references(visits, "customer_fk", "customer_id", loaded, "customer_id"), out, "appointments")

    def outcome(table: DataFrame, name: str, key: str) -> DataFrame:
        return table.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "broken", (F.size("broken") == 0).cast("int").alias("loaded"))

    return outcome(people, "customers", "customer_id").unionByName(outcome(visits, "appointments", "appointment_id"))
