"""Base class for streaming sources with a fixed schema and options validated at ``load``."""

from __future__ import annotations

import re

from pyspark.sql.datasource import DataSource

from feedwright.session import register_modules_by_value

register_modules_by_value(__name__)

# Accepted format for integer option values.
INTEGER_PATTERN = "[+-]?[0-9]+"


class FixedSchemaSource(DataSource):
    """A source that rejects user-specified schemas, detected because Spark skips ``schema()`` when given one."""

    columns: str
    _asked_for_schema = False

    def schema(self) -> str:
        self._asked_for_schema = True
        return self.columns

    def _refuse_user_schema(self) -> None:
        if not self._asked_for_schema:
            raise ValueError(
                f"{self.name()} has a fixed schema and takes none from the caller"
            )

    def _integer(
        self, name: str, default: int | None, least: int = 0, greatest: int = 2**63 - 1
    ) -> int | None:
        value = self.options.get(name.lower())
        if value is None:
            return default
        if (
            not re.fullmatch(INTEGER_PATTERN, value)
            or not least <= int(value) <= greatest
        ):
            raise ValueError(
                f"option '{name}' must be a whole number from {least} to {greatest}, got {value!r}"
            )
        return int(value)

    def _flag(self, name: str, default: bool) -> bool:
        value = self.options.get(name.lower(), str(default)).lower()
        if value not in ("true", "false"):
            raise ValueError(f"option '{name}' must be true or false, got {value!r}")
        return value == "true"
