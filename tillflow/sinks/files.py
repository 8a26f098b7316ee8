"""Publish events as JSON Lines files."""

import re
import time

from pyspark.sql import DataFrame

from tillflow.functions.payload import encode_payload
from tillflow.sinks.editions import publish, retire
from tillflow.storage.filesystem import Folder

_FILE_NAME_TEMPLATE = "events-{edition:019d}-{number:09d}.jsonl"
_PUBLISHED_FILE_PATTERN = re.compile(r"events-\d{19}-\d{9}\.jsonl")


def write_event_files(
    events: DataFrame, path: str, order_by: str = "arrival_no"
) -> None:
    """Write one line per event, sorted by ``order_by`` across file names and within each file.

    Files are range-partitioned by ``order_by``, written in parallel and published only once all are
    complete. They replace the previous version under new names, so a stream that has read the old
    files also picks up the new ones. Unrelated files are left untouched.
    """
    folder = Folder(events.sparkSession, path)
    version = time.time_ns()
    with folder.subfolder("_publishing-") as staging:
        lines = events.orderBy(order_by).select(encode_payload())
        lines.write.options(maxRecordsPerFile=0, compression="none").text(staging.path)
        part_files = sorted(
            folder.names(staging.name), key=lambda name: int(name.split("-")[1])
        )
        moves = [
            (
                f"{staging.name}/{part}",
                _FILE_NAME_TEMPLATE.format(edition=version, number=file_no),
            )
            for file_no, part in enumerate(part_files, start=1)
        ]
        retire(
            folder,
            [
                name
                for name in folder.names()
                if _PUBLISHED_FILE_PATTERN.fullmatch(name)
            ],
        )
        publish(folder, moves)
