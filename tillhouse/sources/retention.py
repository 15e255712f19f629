"""Reclaim storage used by superseded table versions.

Only data written by the current process is deleted. Paths left by earlier runs are reported for
manual cleanup instead, so a misconfigured warehouse path can never cause data loss.
"""

import json
import time
from collections.abc import Iterator
from datetime import timedelta
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from tillhouse import filesystem

_written_paths: set[str] = set()


def note_written(path: str) -> None:
    """Record ``path`` as a directory created by this process. The path must not have been used before."""
    _written_paths.add(path)


def superseded(
    spark: SparkSession, root: str, keep_for: timedelta = timedelta()
) -> list[str]:
    """List data directories and files that no table references, relative to the fully qualified ``root``.

    Excludes paths referenced by a resumable draft or by a release that was current within ``keep_for``.
    A running job's unpublished files are included, so only act on the result when no writer is active.
    """
    referenced_paths = {
        path
        for snapshot in _iter_retained_snapshots(spark, root, keep_for)
        for table in snapshot.values()
        for path in table["folders"]
    }
    ancestor_dirs = {
        str(parent)
        for path in referenced_paths
        for parent in PurePosixPath(path).parents
    }

    def find_unreferenced(pattern: str) -> Iterator[str]:
        for path in filesystem.find_paths(spark, root, pattern):
            if path not in referenced_paths:
                yield from (
                    find_unreferenced(f"{path}/[^_.]*")
                    if path in ancestor_dirs
                    else [path]
                )

    return list(find_unreferenced("*/*/write=*"))


def remove_superseded(
    spark: SparkSession, root: str, keep_for: timedelta = timedelta()
) -> list[str]:
    """Delete the ``superseded`` paths written by this process and return those that were skipped."""
    skipped_paths = []
    for path in superseded(spark, root, keep_for):
        if "/".join([root, *path.split("/")[:3]]) in _written_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, f"{root}/{path}")
            fs.delete(hadoop_path, True)
            _written_paths.discard(f"{root}/{path}")
        else:
            skipped_paths.append(path)
    return skipped_paths


def _iter_retained_snapshots(
    spark: SparkSession, root: str, keep_for: timedelta
) -> Iterator[dict]:
    """Yield table metadata for drafts based on the latest release and for releases current within ``keep_for``."""
    cutoff_time = time.time() - keep_for.total_seconds()
    release_paths = filesystem.find_paths(spark, root, "_releases/*.json")
    latest_release = int(PurePosixPath(release_paths[-1]).stem) if release_paths else 0
    for draft_path in filesystem.find_paths(
        spark, root, f"_drafts/{latest_release}-*.json"
    ):
        yield json.loads(filesystem.read_last_file(spark, root, draft_path))["tables"]
    for release_path in reversed(release_paths):
        manifest = json.loads(filesystem.read_last_file(spark, root, release_path))
        yield manifest["tables"]
        if manifest.get("time", 0) <= cutoff_time:
            return
