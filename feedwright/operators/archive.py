"""Read, repair and validate the archive of JSON Lines files written by capture jobs.

The archive is a table with one row per ``json_line`` of a file. The manifest lists the files that
were committed by their writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import DAY_SECONDS, ingest_timestamp
from feedwright.functions.json_fields import evaluate_once, extract_json_fields, string
from feedwright.functions.text import byte_length, fingerprint
from feedwright.operators.spread import explode_range, lookup_join
from feedwright.storage import materialize

OK = "ok"
SURPLUS = "surplus"

# The JSON sink's timestamp format, such as 2024-03-05T00:08:10.000Z or ...10.000+05:30.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z"
)
_MICROS_IN_1970 = 365 * DAY_SECONDS * 1_000_000


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict`` and, if that is ``ok``, its ``timestamp`` and ``rsvp``.

    The other verdicts are ``not_json``, ``bad_timestamp`` and ``no_rsvp``, checked in this order.
    """
    parsed = extract_json_fields(
        lines, "json_line", {"written": string("timestamp"), "rsvp": string("rsvp")}
    )
    raw_timestamp = F.col("written")
    with_timestamp = evaluate_once(
        parsed,
        timestamp=F.when(
            raw_timestamp.rlike(_TIMESTAMP_PATTERN), raw_timestamp.try_cast("timestamp")
        ),
    )
    verdict = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(F.col("rsvp").isNull(), "no_rsvp")
        .otherwise(OK)
    )
    value_columns = (
        F.when(verdict == OK, F.col(name)).alias(name) for name in ("timestamp", "rsvp")
    )
    return with_timestamp.select(
        *lines.columns, verdict.alias("verdict"), *value_columns
    )


def repair_timestamps(records: DataFrame) -> DataFrame:
    """Rescale timestamps that fall in 1970 and flag those rows as ``repaired``.

    A writer that stores milliseconds where microseconds are expected produces epoch values that are
    1000 times too small. The original timestamps were whole seconds, so the repair is lossless.
    """
    micros = F.unix_micros("timestamp")
    needs_repair = (micros >= 0) & (micros < _MICROS_IN_1970)
    corrected_timestamp = F.when(needs_repair, F.timestamp_millis(micros)).otherwise(
        F.col("timestamp")
    )
    return records.withColumns(
        {"timestamp": corrected_timestamp, "repaired": needs_repair}
    )


def filter_manifest_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep the lines of files in the manifest, excluding orphan files left by failed write attempts."""
    return _semi_join_manifest(lines, manifest, "file_id")


def audit_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each file's size and ``state``: ``complete``, ``orphan`` (not listed) or ``missing`` (no lines)."""
    file_sizes = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(byte_length("json_line") + 1).alias("n_bytes"),
    )
    manifest_files = (
        manifest.select("file_id").distinct().withColumn("listed", F.lit(True))
    )
    state = (
        F.when(F.col("listed").isNull(), "orphan")
        .when(F.col("n_lines").isNull(), "missing")
        .otherwise("complete")
    )
    files = file_sizes.join(manifest_files, "file_id", "full").select(
        "file_id", state.alias("state"), "n_lines", "n_bytes"
    )
    return files.fillna(0, ["n_lines", "n_bytes"])


def reconcile_archive(
    log: DataFrame, lines: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the log records of archived feeds whose counts differ between the log and the archive.

    Records are compared by feed, timestamp and payload hash, and payloads are joined back only for the
    mismatches. Archived records without a log row are not mismatches, since logs get trimmed.
    """
    join_keys = ["feed", "ts", "text"]
    log_records = log.dropna(subset=["ts", "payload"]).withColumn(
        "text", fingerprint("payload")
    )
    log_counts = (
        _semi_join_manifest(log_records, manifest, "feed")
        .groupBy(*join_keys)
        .agg(F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("n_logged"))
    )
    archive_hashes = materialize(
        repair_timestamps(validate_lines(lines))
        .filter(F.col("verdict") == OK)
        .select(
            "file_id",
            "feed",
            F.col("timestamp").alias("ts"),
            fingerprint("rsvp").alias("text"),
        )
    )
    archive_counts = (
        filter_manifest_lines(archive_hashes, manifest)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_archived"))
    )
    counts = log_counts.join(archive_counts, join_keys, "left").fillna(
        0, ["n_archived"]
    )
    mismatches = materialize(counts.filter(F.col("n_logged") != F.col("n_archived")))
    with_payload = lookup_join(log_records, mismatches, join_keys, "inner")
    return with_payload.select(
        "feed", "ts", "payload", "first_seq", "n_logged", "n_archived"
    ).distinct()


def heal(log: DataFrame, records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Backfill the archive from the log, returning ``(feed, timestamp, rsvp, restored, verdict)``.

    ``records`` are the valid, repaired records of the files in the manifest. Every log record of an
    archived feed appears once, flagged ``restored`` if it was missing from the archive. Archived records
    no longer in the log are all kept; extra duplicates of logged records get the verdict ``surplus``.
    Identical records are aggregated to counts and exploded again, so no task has to match them pairwise.
    """
    keys = ["feed", "timestamp", "rsvp"]
    log_records = _semi_join_manifest(
        log.dropna(subset=["ts", "payload"]), manifest, "feed"
    ).distinct()
    log_records = log_records.select(
        "feed",
        ingest_timestamp("ts").alias("timestamp"),
        F.col("payload").alias("rsvp"),
        "seq",
    )
    counts = (
        log_records.unionByName(records.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("seq").alias("n_logged"),
            F.count_if(F.col("seq").isNull()).alias("n_archived"),
        )
        .withColumns(
            {
                "first": F.lit(1).cast("long"),
                "last": F.greatest("n_logged", "n_archived"),
            }
        )
    )
    copy_no = F.col("copy_no")
    n_logged = F.col("n_logged")
    verdict = F.when((n_logged > 0) & (copy_no > n_logged), SURPLUS).otherwise(OK)
    exploded = explode_range(counts, "first", "last", "copy_no")
    return exploded.select(
        *keys,
        (copy_no > F.col("n_archived")).alias("restored"),
        verdict.alias("verdict"),
    )


def get_quarantine_text() -> Column:
    """Return the raw text to quarantine for a validated line, or null if its verdict is ``ok``."""
    return F.when(F.col("verdict") != OK, F.col("json_line"))


def _semi_join_manifest(df: DataFrame, manifest: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(
        df, manifest.select(join_key).distinct(), [join_key], "left_semi"
    )
