"""Configuration profiles for the streaming sales job."""

import posixpath
import re
import tomllib
from dataclasses import dataclass
from datetime import timedelta
from importlib.resources import files
from pathlib import Path

from tillflow.operators.merge import MERGE_MODES, MergeMode
from tillflow.operators.partitions import DAYS_PER_PERIOD, IDS_PER_RANGE
from tillflow.schema import EVENT_COLUMNS, Columns
from tillflow.sources.base import EventSource
from tillflow.sources.feed import ReceivedFeed
from tillflow.sources.files import JsonFileSource
from tillflow.sources.replay import BatchLimits
from tillflow.sources.shards import KinesisSource, ShardDumpSource
from tillflow.sources.topic import KafkaSource, TopicDumpSource

SOURCE_TYPES = {
    "files": JsonFileSource,
    "kafka": KafkaSource,
    "kinesis": KinesisSource,
    "topic-dump": TopicDumpSource,
    "shard-dump": ShardDumpSource,
    "received-feed": ReceivedFeed,
}

_DURATION_PATTERN = re.compile(r"([1-9]\d*) *(second|minute|hour|day)s?")


@dataclass(frozen=True)
class Profile:
    """Job configuration: source, output paths, merge mode and windowing."""

    name: str
    source: EventSource
    tables_path: str
    checkpoint_path: str
    window: timedelta
    trigger_interval: timedelta
    merge_mode: MergeMode
    columns: Columns
    ids_per_range: int
    days_per_period: int
    retention: timedelta
    compact_every: int
    replay_batch: BatchLimits

    def job_settings(self) -> dict[str, object]:
        """Return the keyword arguments for a job that maintains state and metrics."""
        names = "window", "merge_mode", "ids_per_range", "days_per_period", "retention"
        return {name: getattr(self, name) for name in names}


def parse_length(text: str) -> timedelta:
    """Parse a duration such as ``5 minutes``."""
    match = _DURATION_PATTERN.fullmatch(text.strip())
    if not match:
        raise ValueError(
            f"{text!r} is no positive number of seconds, minutes, hours or days"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})


def load_profile(name: str, root: str, file: str | None = None) -> Profile:
    """Load a profile from a TOML ``file``, defaulting to the packaged one.

    Relative paths are resolved against ``root``. In addition to the settings in the packaged file,
    a profile can set ``merge_mode`` and ``added_fields``, such as ``{ lane_no = "int" }``.
    """
    text = (Path(file) if file else files("tillflow") / "profiles.toml").read_text(
        "utf-8"
    )
    settings = _resolve_option("profile", name, tomllib.loads(text))
    try:
        return _build_profile(name, settings, root)
    except KeyError as error:
        raise ValueError(f"profile {name!r} lacks {error}") from error
    except TypeError as error:
        raise ValueError(f"profile {name!r} has a wrong setting: {error}") from error


def _build_profile(name: str, settings: dict, root: str) -> Profile:
    def resolve_path(path: str) -> str:
        return path if "://" in path else posixpath.join(root, path)

    source = settings.pop("source")
    source |= {
        key: resolve_path(source[key])
        for key in ("path", "archive_path")
        if key in source
    }
    replay_batch = settings.pop("replay_batch", {})
    if "span" in replay_batch:
        replay_batch["span"] = parse_length(replay_batch["span"])
    merge_mode = settings.pop("merge_mode", "highest_sequence_wins")
    profile = Profile(
        name=name,
        source=_resolve_option("source kind", source.pop("kind"), SOURCE_TYPES)(
            **source
        ),
        tables_path=resolve_path(settings.pop("tables_path")),
        checkpoint_path=resolve_path(settings.pop("checkpoint_path")),
        window=parse_length(settings.pop("window", "5 minutes")),
        trigger_interval=parse_length(settings.pop("trigger_interval", "10 seconds")),
        merge_mode=_resolve_option("merge mode", merge_mode, MERGE_MODES),
        columns=EVENT_COLUMNS | settings.pop("added_fields", {}),
        ids_per_range=settings.pop("ids_per_range", IDS_PER_RANGE),
        days_per_period=settings.pop("days_per_period", DAYS_PER_PERIOD),
        retention=parse_length(settings.pop("retention", "1 day")),
        compact_every=settings.pop("compact_every", 100),
        replay_batch=BatchLimits(**replay_batch),
    )
    if settings:
        raise ValueError(
            f"profile {name!r} has unknown settings: {', '.join(settings)}"
        )
    return profile


def _resolve_option(label: str, name: str, choices: dict):
    if name not in choices:
        raise ValueError(f"unknown {label} {name!r}; choose from {', '.join(choices)}")
    return choices[name]
