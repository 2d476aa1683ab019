"""Outcome of each record in a scrape log, with its error as typed columns.

A scraper writes a record's id, then the page's text. When a page fails it writes the id
again, and the message of the error as the record's last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A failed web request: the word "HTTP", "error" and a three-digit status.
HTTP_STATUS = r"(?i)\bhttp ?error:? (\d{3})\b"
#: A failed text conversion: codec, what it stopped at (if a single item), first and last position.
CODEC = r"^.*?'([\w-]+)' codec can't (?:en|de)code \w+(?: (\S+))? in position (\d+)(?:-(\d+))?"


def classify_records(records: DataFrame, col: str = "record") -> DataFrame:
    """One row per record: ``status``, ``id``, the error's parts, and the log's totals.

    ``error_kind`` is ``http``, ``codec`` or ``other`` for failed records; ``http_status``,
    ``codec``, ``stopped_at``, ``first_position`` and ``last_position`` are set where the
    kind has them, and ``message`` is the whole error line. Other columns stay.
    """
    lines = F.split(F.col(col), "\n")
    failed = F.coalesce(F.try_element_at(lines, F.lit(1)) == F.try_element_at(lines, F.lit(2)), F.lit(False))
    message = F.when(failed, F.element_at(lines, -1))

    def part(pattern: str, group: int):
        return F.nullif(F.regexp_extract("message", pattern, group), F.lit(""))

    rows = records.withColumns({"status": F.when(failed, "failed").otherwise("succeeded"),
                                "id": F.element_at(lines, 1), "message": message}).drop(col)
    first = part(CODEC, 3).cast("int")
    rows = rows.withColumns({
        "http_status": part(HTTP_STATUS, 1).cast("int"), "codec": part(CODEC, 1), "stopped_at": part(CODEC, 2),
        "first_position": first, "last_position": F.coalesce(part(CODEC, 4).cast("int"), first)})
    kind = F.when(F.col("http_status").isNotNull(), "http").when(F.col("codec").isNotNull(), "codec") \
        .when(F.col("message").isNotNull(), "other")
    totals = rows.agg(F.count_if(F.col("status") == "failed").alias("n_failed"),
                      F.count_if(F.col("status") == "succeeded").alias("n_succeeded"))
    return rows.withColumns({"error_kind": kind, "n_failed": totals.select("n_failed").scalar(),
                             "n_succeeded": totals.select("n_succeeded").scalar()})
