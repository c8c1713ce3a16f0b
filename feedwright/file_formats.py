"""Per-format options and encodings that let rows round-trip through files losslessly."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from feedwright.session import require_machines_on_utc

# Escape sequences for characters that cannot be stored verbatim in a CSV field.
_CSV_ESCAPES = {"\n": "%0A", "\r": "%0D", "\0": "%00", "\ufeff": "%EF%BB%BF"}
_CSV_NULL = "%N"
# A percent sign is escaped only where it could be mistaken for an escape sequence or the null marker.
_CSV_AMBIGUOUS_PERCENT = r"%(?=25|0A|0D|00|EF%BB%BF)|^%(?=N\z)"


@dataclass(frozen=True)
class TypeConversion:
    """Encoder and decoder for storing columns of ``data_type`` as ``stored_type``."""

    data_type: DataType
    stored_type: DataType
    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    recoding: TypeConversion | None = None
    prepare: Callable[[SparkSession], None] = lambda spark: None

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` for writing in this format."""
        self.prepare(df.sparkSession)
        return df.withColumns(
            {
                name: self.recoding.encode(F.col(name))
                for name in self._recoded(df.schema)
            }
        )

    def read(
        self, spark: SparkSession, paths: list[str], schema: str, **options: str
    ) -> DataFrame:
        """Read and decode the rows stored at ``paths``."""
        self.prepare(spark)
        logical_schema = StructType.fromDDL(schema)
        encoded_columns = self._recoded(logical_schema)
        stored_fields = [
            (
                StructField(f.name, self.recoding.stored_type)
                if f.name in encoded_columns
                else f
            )
            for f in logical_schema
        ]
        df = (
            spark.read.format(self.name)
            .schema(StructType(stored_fields))
            .options(**self.options, **options)
            .load(paths)
        )
        return df.withColumns(
            {name: self.recoding.decode(F.col(name)) for name in encoded_columns}
        )

    def _recoded(self, schema: StructType) -> list[str]:
        return [
            f.name
            for f in schema
            if self.recoding is not None and f.dataType == self.recoding.data_type
        ]


def _escape(text: Column) -> Column:
    text = F.when(
        text.contains("%"), F.regexp_replace(text, _CSV_AMBIGUOUS_PERCENT, "%25")
    ).otherwise(text)
    for raw, escaped in _CSV_ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    unescaped = text
    for raw, escaped in (_CSV_ESCAPES | {"%": "%25"}).items():
        unescaped = F.replace(unescaped, F.lit(escaped), F.lit(raw))
    return F.when(text.contains("%"), unescaped).otherwise(text)


PARQUET = FileFormat("parquet")

# Timestamps are written in UTC with millisecond precision. With the default maxStringLen, a string of
# 20 million characters would be read as null.
JSON = FileFormat("json", {"timeZone": "UTC", "maxStringLen": str(2**31 - 1)})

# ORC stores timestamps in the writer's system time zone, regardless of the session time zone.
# All machines must therefore use UTC for every reader to see the same instant.
ORC = FileFormat("orc", prepare=require_machines_on_utc)

# Escaping keeps strings distinct from null and each record on one physical line, so large files
# are splittable across tasks. Timestamps are written as in JSON.
CSV = FileFormat(
    "csv",
    {
        "timeZone": "UTC",
        "nullValue": _CSV_NULL,
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    TypeConversion(StringType(), StringType(), _escape, _unescape),
)

FILE_FORMATS = {
    file_format.name: file_format for file_format in (JSON, ORC, CSV, PARQUET)
}


def get_file_format(name: str) -> FileFormat:
    if name not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {', '.join(FILE_FORMATS)}, got {name!r}"
        )
    return FILE_FORMATS[name]
