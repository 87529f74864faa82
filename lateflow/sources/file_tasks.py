"""Executor-side file operations that process one Arrow batch of file names at a time.

Spark's built-in file sources skip empty files and names that begin with ``_`` or ``.``, and cannot
name or move files. The backfill must account for every file, so it uses these functions instead.
"""

import os
import posixpath
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size and modification time distinguish a file from a later one with the same name.
FILE_IDENTITY = pa.schema(
    [
        ("file_path", pa.string()),
        ("file_bytes", pa.int64()),
        ("modified_ns", pa.int64()),
    ]
)

_BYTES_PER_BATCH = 32 << 20
_NAMES_PER_BATCH = 10_000
_ORDERS_PER_DOCUMENT = 5_000

Batches = Iterable[pa.RecordBatch]


def list_files(
    folder: str, recursive: bool, shares: int, batches: Batches, suffix: str = ""
) -> Iterator[pa.RecordBatch]:
    """Yield the path, size and modification time of this task's files in ``folder`` that end in ``suffix``.

    Files are hashed into ``shares`` shards, and the ``id`` column holds the shards assigned to this task.
    Paths are relative to the folder. Non-UTF-8 names are listed with their bytes escaped and
    no size or modification time, so they are reported but never treated as readable files.
    """
    filesystem, root = _resolve_filesystem(folder)
    assigned_shards = {shard for batch in batches for shard in batch["id"].to_pylist()}

    def should_list(path: str) -> bool:
        return (
            path.endswith(suffix)
            and zlib.crc32(os.fsencode(path)) % shares in assigned_shards
        )

    def get_file_info(path: str) -> fs.FileInfo:
        escaped_path = os.fsencode(path).decode(errors="backslashreplace")
        return (
            filesystem.get_file_info(path)
            if escaped_path == path
            else fs.FileInfo(escaped_path, fs.FileType.File)
        )

    if isinstance(filesystem, fs.LocalFileSystem):
        entries = map(
            get_file_info, filter(should_list, _iter_mounted_files(root, recursive))
        )
    else:
        listing = filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=recursive)
        )
        entries = (entry for entry in listing if should_list(entry.path))
    file_entries = (entry for entry in entries if entry.is_file)
    while files := list(islice(file_entries, _NAMES_PER_BATCH)):
        paths = [file.path.removeprefix(f"{root}/") for file in files]
        yield pa.record_batch(
            [paths, [f.size for f in files], [f.mtime_ns for f in files]],
            schema=FILE_IDENTITY,
        )


def read_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Read each ``file_path`` into a binary ``content`` column (null if unreadable), in size-limited batches."""
    filesystem, root = _resolve_filesystem(folder)

    def read_bytes(path: str) -> bytes | None:
        with suppress(OSError), filesystem.open_input_stream(
            f"{root}/{path}", compression=None
        ) as file:
            return file.read()
        return None

    for batch in batches:
        start, contents, buffered_bytes = 0, [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), 1):
            contents.append(read_bytes(path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, contents, buffered_bytes = end, [], 0


def read_layouts(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add each Parquet file's column names and types as ``layout``. ``path`` must be a URI under ``folder``."""
    filesystem, root = _resolve_filesystem(folder)
    for batch in batches:
        paths = (root + uri.removeprefix(folder) for uri in batch["path"].to_pylist())
        schemas = (parquet.read_schema(path, filesystem=filesystem) for path in paths)
        schema_signatures = [
            repr([(field.name, str(field.type)) for field in schema])
            for schema in schemas
        ]
        yield batch.append_column("layout", pa.array(schema_signatures, pa.string()))


def write_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``file_path``. Retries are idempotent."""
    filesystem, root = _resolve_filesystem(folder)
    created_dirs = set()
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"].to_pylist()
        ):
            target = f"{root}/{path}"
            parent = posixpath.dirname(target)
            if parent not in created_dirs:
                filesystem.create_dir(parent)
                created_dirs.add(parent)
            with filesystem.open_output_stream(target, compression=None) as file:
                file.write(content or b"")
        yield batch.select(["file_path"])


def move_files(
    source_folder: str, target_folder: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Move each file to its ``target_name`` and add a ``moved`` column that is true if the target now exists.

    Existing targets are never overwritten, retries skip completed moves, and files modified since
    they were listed are left in place.
    """
    filesystem, source_root = _resolve_filesystem(source_folder)
    _, target_root = _resolve_filesystem(target_folder)

    def move_file(path: str, size: int, modified_ns: int, target_name: str) -> bool:
        source = f"{source_root}/{path}"
        target = f"{target_root}/{target_name}"
        source_info, target_info = filesystem.get_file_info([source, target])
        if target_info.is_file:
            return True
        if not source_info.is_file or (source_info.size, source_info.mtime_ns) != (
            size,
            modified_ns,
        ):
            return False
        try:
            filesystem.move(source, target)
        except FileNotFoundError:
            return filesystem.get_file_info(target).is_file
        return True

    for batch in batches:
        filesystem.create_dir(target_root)
        columns = (
            batch[name].to_pylist() for name in (*FILE_IDENTITY.names, "target_name")
        )
        yield batch.append_column(
            "moved", pa.array(map(move_file, *columns), pa.bool_())
        )


def pack_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Combine the JSON objects in ``value`` into JSON arrays of bounded length."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ORDERS_PER_DOCUMENT):
            objects = batch["value"][start : start + _ORDERS_PER_DOCUMENT].to_pylist()
            yield pa.record_batch({"value": [f"[{','.join(objects)}]"]})


def _iter_mounted_files(folder: str, recursive: bool) -> Iterator[str]:
    """Lazily yield the file paths in a mounted folder without fetching file metadata."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_file():
                yield entry.path
            elif recursive and entry.is_dir():
                yield from _iter_mounted_files(entry.path, recursive)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    scheme, authority, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(path)}"
    )
