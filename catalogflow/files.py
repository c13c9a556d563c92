"""File system helpers built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

import os
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_exclusively(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return True on success, or False if the path already exists.

    Exactly one concurrent caller succeeds. This relies on a conditional write on S3, a hard link on local disk, and a
    non-overwriting rename on HDFS and stores with the same semantics.
    """
    fs, target_path = get_fs_and_path(spark, path)
    if fs.exists(target_path):
        return False
    scheme = fs.getUri().getScheme()
    try:
        if scheme == "s3a":
            _write(
                fs.createFile(target_path)
                .must("fs.option.create.conditional.overwrite", True)
                .build(),
                text,
            )
        else:
            temp_path = get_fs_and_path(
                spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
            )[1]
            try:
                _write(fs.create(temp_path), text)
                if scheme == "file":
                    os.link(
                        *(
                            fs.makeQualified(p).toUri().getPath()
                            for p in (temp_path, target_path)
                        )
                    )
                else:
                    fs.rename(temp_path, target_path)
            finally:
                fs.delete(temp_path, False)
    except (FileExistsError, Py4JJavaError):
        if not fs.exists(target_path):
            raise
    return read_text(spark, path) == text


def _write(stream: JavaObject, text: str) -> None:
    with closing(stream):
        stream.write(text.encode())
