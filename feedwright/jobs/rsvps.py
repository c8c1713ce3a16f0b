"""Load captured lines into a typed table of RSVPs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.rsvps import FIELDS, OK, parse_lines
from feedwright.storage import publish


def load_rsvps(
    lines: DataFrame, output_path: str, fields: Iterable[str] = FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Parse and deduplicate the lines, then write and return the valid RSVPs and the quarantined lines.

    The two tables are the ``verdict=ok`` and ``verdict=<reason>`` partitions of a single write, so a crash
    cannot leave a line in both or in neither. Valid RSVPs have the selected ``fields``, and only quarantined
    lines keep their raw text. Deduplication runs after parsing, so a valid RSVP's raw text is never shuffled.
    """
    is_valid = F.col("verdict") == OK
    parsed = (
        parse_lines(lines, fields)
        .withColumn("rsvp", F.when(~is_valid, F.col("rsvp")))
        .distinct()
    )
    table = publish(parsed, output_path, partition_by=["verdict"])
    return table.filter(is_valid).drop("rsvp", "verdict"), table.filter(
        ~is_valid
    ).select(*lines.columns, "verdict")
