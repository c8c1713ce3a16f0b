"""Normalise nested RSVPs into a star schema: a fact table and member, event, group and venue dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.rsvps import VERSION_ORDER, parse_rsvps
from feedwright.operators.spread import lookup_join
from feedwright.storage import UpsertTable, VersionedFolder

# Schema of each table. The first column is the primary key.
TABLES = {
    "member": "member_id BIGINT, member_name STRING",
    "event": "event_id BIGINT, event_name STRING, event_at TIMESTAMP",
    "group": "group_id BIGINT, group_name STRING, city STRING, country STRING, topics ARRAY<STRING>",
    "venue": "venue_id BIGINT, venue_name STRING, lat DOUBLE, lon DOUBLE",
    "fact": (
        "rsvp_id BIGINT, response STRING, guests BIGINT, "
        "member_id BIGINT, event_id BIGINT, group_id BIGINT, venue_id BIGINT"
    ),
}
DIMENSIONS = ("member", "event", "group", "venue")

_VERSION_SCHEMA = "modified_at TIMESTAMP, line_id BIGINT"


class Warehouse:
    """A fact table and four dimension tables, each keeping the values from the latest RSVP for each key.

    The latest RSVP has the greatest ``mtime`` across all loads, with ``line_id`` as the tiebreaker. Loads are
    therefore idempotent and order-independent, and the cost of a load depends only on the size of its input.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = {
            name: UpsertTable(
                spark,
                f"{path}/{name}",
                f"{schema}, {_VERSION_SCHEMA}",
                _columns(schema)[:1],
                VERSION_ORDER,
            )
            for name, schema in TABLES.items()
        }
        fields = dict.fromkeys(
            field
            for schema in (*TABLES.values(), _VERSION_SCHEMA)
            for field in schema.split(", ")
        )
        self._loads = VersionedFolder(spark, f"{path}/loads", ", ".join(fields))

    def load(self, lines: DataFrame) -> None:
        """Parse the lines once and upsert them into the tables, completing any interrupted load first.

        The fact table is written last, so every foreign key always has a matching dimension row.
        """
        self._loads.write(parse_rsvps(lines), self._loads.next_version())
        for version in range(
            self._tables["fact"].next_version(), self._loads.next_version()
        ):
            rsvps = self._loads.read([version])
            for name, table in self._tables.items():
                key, *value_cols = _columns(TABLES[name])
                latest = F.max_by(
                    F.struct(*value_cols, *VERSION_ORDER), F.struct(*VERSION_ORDER)
                ).alias("newest")
                table.upsert(
                    rsvps.dropna(subset=key)
                    .groupBy(key)
                    .agg(latest)
                    .select(key, "newest.*"),
                    version,
                )

    def table(self, name: str) -> DataFrame:
        """Return the current snapshot of one of ``TABLES``."""
        return self._tables[name].read().drop(*VERSION_ORDER)

    def named_facts(self) -> DataFrame:
        """Return the latest version of each RSVP, joined with the current name from each dimension."""
        facts = self.table("fact")
        columns = ["rsvp_id", "response", "guests"]
        for dimension in DIMENSIONS:
            columns += [f"{dimension}_id", f"{dimension}_name"]
            facts = lookup_join(
                facts, self.table(dimension).select(*columns[-2:]), columns[-2:-1]
            )
        return facts.select(*columns)


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
