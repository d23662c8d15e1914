"""Small-file I/O and atomic publishing on any file system that Spark supports.

A job writes each output to a new version directory under its destination and then updates the destination's
``_CURRENT`` pointer file. Readers therefore see either the old or the new output, never a mix, and a failed run leaves
the published output unchanged. Jobs never delete output from earlier runs; that is left to storage retention policies.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tabrisk.errors import DestinationError, InputError
from tabrisk.runtime import require_shared_storage

_POINTER_FILE = "_CURRENT"
_VERSION_PATTERN = re.compile(r"v\d{8}T\d{6}-[0-9a-f]{12}")


def child(parent: str, *parts: str) -> str:
    """Join the path components ``parts`` onto ``parent``."""
    return "/".join([parent.rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme and with ``..`` segments resolved."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def require_input(spark: SparkSession, location: str, description: str) -> str:
    """Return ``location`` if it exists; otherwise raise ``InputError`` with ``description`` in the message."""
    if not exists(spark, location):
        raise InputError(f"{description} not found at {location}")
    return location


def is_subpath(spark: SparkSession, location: str, parent: str) -> bool:
    """Return whether ``location`` is equal to or nested under ``parent``."""
    return child(qualify_path(spark, location), "").startswith(
        child(qualify_path(spark, parent), "")
    )


def validate_destination_outside_source(
    spark: SparkSession, destination: str, source: str
) -> None:
    """Raise ``DestinationError`` if writing to ``destination`` would add files to the input at ``source``."""
    if is_subpath(spark, destination, source):
        raise DestinationError(
            f"The destination {destination} lies inside the input {source}"
        )


def write_json_document(spark: SparkSession, location: str, document: dict) -> None:
    """Atomically write a small JSON document to ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(f"{json.dumps(document, indent=2, ensure_ascii=False)}\n".encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, path, rename_options
    )


def read_json_document(
    spark: SparkSession, location: str, description: str = "The document"
) -> dict:
    """Read a small JSON document, raising ``InputError`` if it is missing or not a JSON object."""
    fs, path = _get_fs_and_path(spark, require_input(spark, location, description))
    stream = fs.open(path)
    try:
        document = json.loads(bytes(stream.readAllBytes()))
    except ValueError as error:
        raise InputError(
            f"{description} at {location} is malformed: {error}"
        ) from error
    finally:
        stream.close()
    if not isinstance(document, dict):
        raise InputError(
            f"{description} at {location} is malformed: expected a JSON object"
        )
    return document


def generate_version_name() -> str:
    """Return a unique version directory name that sorts chronologically."""
    return f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class VersionFolderManager:
    """Allocates version directories under ``parent`` and only ever deletes the ones it allocated."""

    def __init__(self, parent: str):
        self.parent, self._made = parent, set()

    def new(self) -> str:
        """Allocate and return a unique version directory name."""
        self._made.add(name := generate_version_name())
        return name

    def keep_only(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Delete the directories allocated by this instance that are not in ``names``."""
        for name in self._made - set(names):
            fs, path = _get_fs_and_path(spark, child(self.parent, name))
            fs.delete(path, True)
            self._made.remove(name)


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a new version directory and, if the block succeeds, make it the current version of ``destination``."""
    require_shared_storage(spark, destination)
    version = generate_version_name()
    yield child(destination, version)
    write_json_document(spark, child(destination, _POINTER_FILE), {"version": version})


def resolve_current_version(
    spark: SparkSession, location: str, description: str = "The input"
) -> str:
    """Return the current version directory of ``location``, or ``location`` itself if it is unversioned."""
    fs, path = _get_fs_and_path(spark, require_input(spark, location, description))
    pointer_path = child(location, _POINTER_FILE)
    if fs.getFileStatus(path).isDirectory() and exists(spark, pointer_path):
        return child(location, read_json_document(spark, pointer_path)["version"])
    return location


def is_superseded(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a version directory whose destination points to a different version."""
    destination, _, name = qualify_path(spark, location).rpartition("/")
    if not _VERSION_PATTERN.fullmatch(name) or not exists(
        spark, child(destination, _POINTER_FILE)
    ):
        return False
    return resolve_current_version(spark, destination) != child(destination, name)


def write_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``output_dir`` and read it back."""
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def publish_table(df: DataFrame, destination: str) -> DataFrame:
    """Replace the Parquet table at ``destination`` and read it back."""
    with publishing(df.sparkSession, destination) as version_dir:
        return write_table(df, version_dir)


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table from a versioned destination or from plain files."""
    return spark.read.parquet(resolve_current_version(spark, location, "The table"))
