"""Commit protocol for plain directories, so an interrupted job never loses or duplicates data.

Spark's overwrite mode clears a directory before writing. Here Spark writes to a hidden staging
directory first, and the files are then swapped in by renaming. The renames are recorded in a
write-ahead manifest, so the next reader or writer can complete an interrupted swap. Replaced files
are kept under ``_superseded`` with an ``.old`` suffix, which also hides them from readers that glob
recursively for ``*.parquet``. Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillworks.sources import files

_DATA_FILE = re.compile(
    r"(.*/)?(part-[^/]*|\d+_\d+|[^/]*\.(parquet|csv|csv\.gz))", re.DOTALL
)


@contextmanager
def committing(
    spark: SparkSession,
    path: str,
    replaced: Sequence[str] | None = None,
    label: str = "",
) -> Iterator[str]:
    """Yield a staging path and, on success, commit its files in place of ``replaced``.

    ``replaced`` lists files relative to ``path`` and defaults to all visible files. Pass a
    ``label`` to make the commit detectable by :func:`is_committed`.
    """
    if files.exists(spark, path) and not files.is_folder(spark, path):
        raise FileExistsError(f"{path} is a file; choose a folder")
    _complete_swap(spark, path)
    if replaced is None:
        replaced = files.list_visible_files(spark, path)
        if not all(map(_DATA_FILE.fullmatch, replaced)):
            raise FileExistsError(
                f"{path} holds other files; choose a new or empty folder"
            )

    attempt_id = uuid.uuid4().hex
    staging_dir = f"_staging/{attempt_id}"
    yield f"{path}/{staging_dir}"
    staged_files = files.list_visible_files(spark, f"{path}/{staging_dir}")
    moves = [(name, f"_superseded/{attempt_id}/{name}.old") for name in replaced]
    moves += [(f"{staging_dir}/{name}", name) for name in staged_files]
    manifest = json.dumps({"label": label or attempt_id, "moves": moves})
    files.write_text(spark, f"{path}/{staging_dir}/_exchange", manifest)
    files.move(spark, f"{path}/{staging_dir}/_exchange", f"{path}/_exchange")
    _complete_swap(spark, path)


def wrap_file_in_folder(spark: SparkSession, path: str) -> None:
    """Move a single file written by another tool into a directory of the same name."""
    temp_path = f"{path}.becoming-folder"
    if files.exists(spark, path) and not files.is_folder(spark, path):
        files.move(spark, path, temp_path)
    if files.exists(spark, temp_path):
        files.move(spark, temp_path, f"{path}/part-00000")


def is_committed(spark: SparkSession, path: str, label: str) -> bool:
    """Return whether a write with this label has been committed."""
    _complete_swap(spark, path)
    return bool(label) and files.exists(spark, f"{path}/_committed/{label}")


def has_data(spark: SparkSession, path: str) -> bool:
    """Complete any pending commit and return whether the path has data. Call before reading."""
    if not files.is_folder(spark, path):
        return files.exists(spark, path)
    _complete_swap(spark, path)
    return any(
        not files.is_hidden(entry.name) for entry in files.list_entries(spark, path)
    )


def _complete_swap(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, f"{path}/_exchange"):
        return
    manifest = json.loads(files.read_text(spark, f"{path}/_exchange"))
    for source, target in [
        *manifest["moves"],
        ("_exchange", f"_committed/{manifest['label']}"),
    ]:
        if not files.exists(spark, f"{path}/{target}"):
            files.move(spark, f"{path}/{source}", f"{path}/{target}")
