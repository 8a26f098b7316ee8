"""Publish staged files and directories, replacing their previous versions.

Replaced paths are deleted only if this process published them. Anything else is moved to a
``_superseded`` subdirectory, which readers ignore and the user can delete.
"""

from concurrent.futures import ThreadPoolExecutor
from posixpath import dirname
from time import time_ns

from tillflow.storage.filesystem import Folder, OwnPath

SUPERSEDED_DIR = "_superseded"

_MAX_CONCURRENT_RENAMES = 16

# Signature of each path this process published, used to detect later changes by other writers.
_published_signatures: dict[str, tuple] = {}


def _get_directory_signature(folder: Folder, name: str) -> tuple:
    return folder.modified(name), folder.names(name)


def retire(folder: Folder, names: list[str]) -> None:
    """Delete or archive directory entries to hide them from readers, skipping missing ones."""
    backup_dir = folder.subfolder(f"{SUPERSEDED_DIR}/").name
    for name in filter(folder.exists, names):
        if _published_signatures.pop(folder / name, None) == _get_directory_signature(
            folder, name
        ):
            OwnPath(folder, name).remove()
        else:
            # Add a suffix because not all tools ignore underscore-prefixed directories.
            target = f"{backup_dir}/{name}.superseded"
            folder.make(dirname(target))
            folder.move(name, folder / target)


def publish(folder: Folder, moves: list[tuple[str, str]]) -> None:
    """Rename entries staged by this process, assigning modification times in list order.

    File streams read the oldest files first, so they will process the entries in that order.
    """
    base_mtime_ms = time_ns() // 1_000_000 - len(moves)

    def publish_entry(offset_ms: int, staged_path: str, target: str) -> None:
        folder.make(dirname(target))
        folder.set_modified(staged_path, base_mtime_ms + offset_ms)
        folder.move(staged_path, folder / target)
        _published_signatures[folder / target] = _get_directory_signature(
            folder, target
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(publish_entry, range(len(moves)), *zip(*moves)))
