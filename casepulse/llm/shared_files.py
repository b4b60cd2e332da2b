"""Files that tasks write themselves, and intermediate tables, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from casepulse.session import new_job_dir


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and bare path of a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:``)."""
    return fs.FileSystem.from_uri(path)


def temporary_name(folder: str) -> str:
    """A name no other attempt of the same task uses."""
    return f"{folder}/_unfinished-{uuid.uuid4().hex}"


def commit_file(files: fs.FileSystem, temporary: str, final: str) -> None:
    """Give a finished file its final name. Another attempt of the same task writes the same bytes,
    so whichever file is there first may stay."""
    try:
        files.move(temporary, final)
    except OSError:
        if files.get_file_info(final).type != fs.FileType.File:
            raise
        files.delete_file(temporary)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return it read back: later steps reuse
    the rows, and a lost executor never repeats the work before them."""
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
