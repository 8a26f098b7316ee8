"""Read events from JSON Lines files in a landing directory and its subdirectories."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.position import file_position
from tillflow.operators.decode import decode_events
from tillflow.schema import EVENT_COLUMNS, Columns
from tillflow.sources.base import (
    ANY_FILE_AGE_DAYS,
    EventSource,
    decode_payloads,
    create_file_stream_reader,
)

EVENT_FILE_SUFFIX = ".jsonl"

_ESCAPE_PREFIX = "escaped~"
# File names that Spark and Hadoop fail on, or treat as hidden or compressed.
_UNSAFE_NAME_PATTERN = re.compile(
    rf"^(?:$|[._]|{_ESCAPE_PREFIX})|[:/\x00-\x1f]"
    r"|\.(?:_COPYING_|bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?)$",
    re.IGNORECASE,
)


def escape_file_name(name: str) -> str:
    """Escape ``name`` if needed so Spark reads the file as plain text. Our readers unescape it."""
    if not _UNSAFE_NAME_PATTERN.search(name):
        return name
    stem = name.removesuffix(EVENT_FILE_SUFFIX)
    escaped = re.sub(r"[%+.:/\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", stem)
    return _ESCAPE_PREFIX + escaped + name[len(stem) :]


def filter_event_lines(lines: DataFrame) -> DataFrame:
    """Keep archived lines from files whose names end in ``.jsonl`` (case-sensitive)."""
    return lines.filter(F.col("file_name").endswith(EVENT_FILE_SUFFIX))


def _select_non_blank_lines(raw_lines: DataFrame) -> DataFrame:
    # Spark URI-encodes the file name but leaves plus signs unescaped.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    unescaped = F.try_url_decode(F.substr(name, F.lit(len(_ESCAPE_PREFIX) + 1)))
    return raw_lines.filter(F.col("value").rlike(r"(?U)\S")).select(
        F.coalesce(F.when(name.startswith(_ESCAPE_PREFIX), unescaped), name).alias(
            "file_name"
        ),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def read_event_files(
    spark: SparkSession, path: str, columns: Columns = EVENT_COLUMNS
) -> DataFrame:
    """Read one event per non-blank line from the ``.jsonl`` files under ``path``.

    The result includes ``columns``, ``file_name``, ``position`` and the raw ``payload``.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{EVENT_FILE_SUFFIX}"
    )
    raw_lines = reader.text(path, lineSep="\n")
    lines = _select_non_blank_lines(raw_lines).select(
        "file_name", file_position(), "payload"
    )
    return decode_events(lines, "payload", lines.columns, columns)


@dataclass(frozen=True)
class JsonFileSource(EventSource):
    """Streams every file in a landing directory, oldest first, regardless of extension.

    Spark lists the directory on every trigger and tracks processed files. To bound both costs, set
    an ``archive_path`` outside the directory for processed files and lower ``max_file_age_days``.
    Files more than that many days older than the newest file are then ignored.
    """

    path: str
    files_per_trigger: int = 1
    archive_path: str | None = None
    max_file_age_days: int = ANY_FILE_AGE_DAYS

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        reader = create_file_stream_reader(spark, self.path, self.max_file_age_days)
        reader = reader.options(maxFilesPerTrigger=self.files_per_trigger)
        if self.archive_path:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.archive_path
            )
        return _select_non_blank_lines(reader.text(self.path, lineSep="\n"))

    def decode(self, records: DataFrame, columns: Columns) -> DataFrame:
        return decode_payloads(records, file_position(), columns)
