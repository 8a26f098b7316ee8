"""Find expired and orphaned files in a job's tables folder."""

import time
from datetime import timedelta

from tillflow.sinks.editions import SUPERSEDED_DIR
from tillflow.storage.commits import list_commit_files, read_commit
from tillflow.storage.filesystem import Folder
from tillflow.storage.warehouse import RETENTION, WRITE


def find_expired_paths(folder: Folder, retention: timedelta = RETENTION) -> list[str]:
    """Return paths of unreferenced writes, old commits and superseded results past ``retention``.

    They are safe to delete while the job runs, provided no reader or batch outlasts ``retention``.
    """
    cutoff_ms = (time.time() - retention.total_seconds()) * 1000
    commit_files = list_commit_files(folder)
    expired = [file for file in commit_files if folder.modified(file) <= cutoff_ms][:-1]
    retained_commits = (
        read_commit(folder, file) for file in commit_files[len(expired) :]
    )
    referenced = {write for commit in retained_commits for write in commit.folders()}
    entries = (
        f"{table}/{entry}" for table in folder.names() for entry in folder.names(table)
    )
    unreferenced = (
        entry for entry in entries if f"/{WRITE}=" in entry and entry not in referenced
    )
    superseded = (f"{SUPERSEDED_DIR}/{entry}" for entry in folder.names(SUPERSEDED_DIR))
    expired += (
        entry
        for entry in (*unreferenced, *superseded)
        if folder.modified(entry) <= cutoff_ms
    )
    return [folder / name for name in expired]
