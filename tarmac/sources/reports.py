"""Text report writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_lines(lines: DataFrame, path: str, order: list[str | Column],
                single_file: bool = False) -> None:
    """Writes the ``line`` column as text, in ``order``, replacing earlier
    output at ``path``. Many part files are written in range order unless
    ``single_file`` (for small reports) gathers them into one."""
    if single_file:
        out = lines.repartition(1).sortWithinPartitions(*order)
    else:
        out = lines.orderBy(*order)
    out.select("line").write.mode("overwrite").text(path)
