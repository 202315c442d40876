"""A data source that writes each row as a text file in a folder of its own.

Spark's own writers name partition folders ``key=value``. Where another system
expects plain folder names, the executors write the files themselves, through
the file system that the root's address names (local, S3, GCS, ABFS or HDFS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class TextFolders(DataSource):
    """Rows (folder, text); the option ``path`` is the root folder."""

    @classmethod
    def name(cls) -> str:
        return "text_folders"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return TextFolderWriter(self.options["path"])


class TextFolderWriter(DataSourceWriter):
    """Writes under another name first, so that a file is whole or absent and a
    task that runs twice leaves one."""

    def __init__(self, root: str):
        self.root = root

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.root)
        for folder, text in iterator:
            path = f"{root.rstrip('/')}/{folder}"
            files.create_dir(path, recursive=True)
            unfinished = f"{path}/_{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                out.write(text.encode())
            files.move(unfinished, f"{path}/part-00000")
        return WriterCommitMessage()


def write_text_folders(rows: DataFrame, root: str) -> None:
    """Writes ``text`` of each row (folder, text) to ``<root>/<folder>/part-00000``,
    replacing what an earlier run wrote there."""
    rows.sparkSession.dataSource.register(TextFolders)
    rows.write.format(TextFolders.name()).mode("append").save(root)
