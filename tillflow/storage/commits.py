"""Commit files: manifests that list the Parquet directories in each table."""

import json
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from tillflow.schema import Columns
from tillflow.storage.filesystem import Folder, OwnPath

_COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and optional partition column, which must be numeric or a date."""

    columns: Columns
    partition_by: str | None = None


class Part(NamedTuple):
    """One partition of one write. ``partition`` is its subdirectory, or empty if unpartitioned."""

    folder: str
    partition: str = ""


@dataclass
class Commit:
    """One version of a set of tables. ``marks`` holds small metadata values committed with them."""

    version: int = 0
    tables: dict[str, TableDefinition] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def folders(self) -> set[str]:
        """Return the data directories referenced by this commit."""
        return {part.folder for parts in self.parts.values() for part in parts}


def commit_file_name(version: int) -> str:
    """Return the relative path of the commit file for ``version``."""
    return f"{_COMMITS_DIR}/{version:012d}.json"


def publish_commit(root: Folder, commit: Commit) -> OwnPath:
    """Publish a commit. Raise ``FileExistsError`` if another writer has committed that version."""
    return root.publish_text(
        commit_file_name(commit.version), json.dumps(asdict(commit))
    )


def list_commit_files(root: Folder) -> list[str]:
    """List the commit files, oldest first. Only the latest is needed to read the tables."""
    return [f"{_COMMITS_DIR}/{name}" for name in root.names(_COMMITS_DIR)]


def read_commit(root: Folder, commit_file: str) -> Commit:
    """Read a commit from a file returned by :func:`list_commit_files`."""
    manifest = json.loads(root.read_text(commit_file))
    return Commit(
        manifest["version"],
        tables={
            name: TableDefinition(**table) for name, table in manifest["tables"].items()
        },
        parts={
            name: [Part(*part) for part in parts]
            for name, parts in manifest["parts"].items()
        },
        marks=manifest["marks"],
    )


def read_latest_commit(root: Folder) -> Commit:
    """Read the commit with the highest version, or return an empty commit if there is none."""
    commit_files = list_commit_files(root)
    return read_commit(root, commit_files[-1]) if commit_files else Commit()
