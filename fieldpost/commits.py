"""Atomic multi-directory commits on a file system that can only rename one directory at a time.

New directories are staged with a manifest of the renames that publish them. Renaming the staging directory into
``_commits`` is the commit point: before it nothing has changed, and after it any later caller rolls the commit forward.
"""

from __future__ import annotations

import json
import posixpath
import threading
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fieldpost.storage import HadoopPath

_PENDING = "_commits/pending"
_FINISHED = "_commits/finished"
_MOVES = "moves.json"

_finishing = threading.Lock()


@contextmanager
def staged_commit(
    spark: SparkSession, home: str, paths: Sequence[str]
) -> Iterator[list[str]]:
    """Yield an empty staging directory for each of ``paths``, and commit them all if the block succeeds.

    The first path is archived first and published last, so it is never visible with another version of the others.
    ``home`` holds the commit log, and readers call ``finish_pending_commits`` on it. Previous content is archived
    under ``_replaced``.
    """
    root = HadoopPath(spark, home)
    finish_pending_commits(spark, home, paths[0])
    with root.temporary_child("_staging") as staging_dir:
        part_dirs = [staging_dir / str(index) for index in range(len(paths))]
        for part_dir in part_dirs:
            part_dir.create()
        yield list(map(str, part_dirs))

        commit_id = staging_dir.name.removeprefix("_staging-") + _path_hash_suffix(
            spark, home, paths[0]
        )
        commit_dir = root / f"{_PENDING}/{commit_id}"
        targets = [HadoopPath(spark, path) for path in paths]
        to_archive = [
            (old, old.parent / f"_replaced/{old.name}/until-{commit_id}")
            for old in targets
            if old.exists()
        ]
        to_publish = [
            (commit_dir / part_dir.name, target)
            for part_dir, target in zip(part_dirs, targets)
        ]
        moves = [
            [posixpath.relpath(str(path), str(root)) for path in move]
            for move in to_archive + to_publish[::-1]
        ]
        (staging_dir / _MOVES).write_text(json.dumps(moves))
        staging_dir.move_to(commit_dir)
    finish_pending_commits(spark, home, paths[0])


def finish_pending_commits(
    spark: SparkSession, home: str, path: str | None = None
) -> None:
    """Apply the outstanding renames of all pending commits, or only of those whose first path is ``path``.

    Idempotent: completed renames are skipped, so it is safe to interrupt and rerun.
    """
    root = HadoopPath(spark, home)
    suffix = _path_hash_suffix(spark, home, path) if path else ""
    with _finishing:
        for commit_id in sorted(
            name for name in (root / _PENDING).child_names() if name.endswith(suffix)
        ):
            commit_dir, moves = root / f"{_PENDING}/{commit_id}", []
            with _ignore_error_if_exists(root / f"{_FINISHED}/{commit_id}"):
                moves = json.loads((commit_dir / _MOVES).read_text())
            for move in [
                *moves,
                (f"{_PENDING}/{commit_id}", f"{_FINISHED}/{commit_id}"),
            ]:
                source, target = (root / relative_path for relative_path in move)
                if source.exists():
                    with _ignore_error_if_exists(target):
                        source.move_to(target)


@contextmanager
def _ignore_error_if_exists(result: HadoopPath) -> Iterator[None]:
    """Suppress a file system error if ``result`` exists: an earlier or concurrent job already completed the step."""
    try:
        yield
    except (OSError, Py4JJavaError):
        if not result.exists():
            raise


def _path_hash_suffix(spark: SparkSession, home: str, path: str) -> str:
    relative_path = posixpath.relpath(
        str(HadoopPath(spark, path)), str(HadoopPath(spark, home))
    )
    return f"-{zlib.crc32(relative_path.encode()):08x}"
