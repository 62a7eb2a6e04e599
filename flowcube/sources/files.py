"""Small files and folder listings, through the file system that Spark itself uses.

These are a few calls on the driver, without a Spark job, and work wherever the cluster keeps its
shared folders.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    size: int
    modified: int


def _open(spark: SparkSession, path: str):
    """The path as the file system knows it, and that file system."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return own, system


def exists(spark: SparkSession, path: str) -> bool:
    own, system = _open(spark, path)
    return system.exists(own)


def listing(spark: SparkSession, path: str) -> list[Entry]:
    """What lies in a folder, by name; nothing if there is no such folder."""
    own, system = _open(spark, path)
    if not system.exists(own):
        return []
    found = (Entry(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in system.listStatus(own))
    return sorted(found, key=lambda e: e.name)


def read_text(spark: SparkSession, path: str) -> str:
    own, system = _open(spark, path)
    stream = system.open(own)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a whole new file in one step; False, with nothing changed, if there is one already.

    The text goes to a file beside it first, which then takes the name. The file system must
    refuse to rename onto an existing file, as HDFS, ADLS and local disks do.
    """
    jvm = spark.sparkContext._jvm
    folder, _, name = path.rpartition("/")
    draft, system = _open(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(system.makeQualified(draft), system.makeQualified(_open(spark, path)[0]), never_replace)
    except Py4JJavaError as error:
        system.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def rename(spark: SparkSession, path: str, name: str) -> str:
    """Give a file another name in its folder; returns its new path."""
    own, system = _open(spark, path)
    new = f"{path.rpartition('/')[0]}/{name}"
    if not system.rename(own, _open(spark, new)[0]):
        raise OSError(f"{path} could not be renamed to {name}")
    return new


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; callers only pass what they made themselves in the same run."""
    own, system = _open(spark, path)
    system.delete(own, True)
