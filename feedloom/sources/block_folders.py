"""A virtual folder of large files, backed by a table with one row per file block."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ordered import PartitionedSequences
from feedloom.scratch import materialize_as_table, new_folder
from feedloom.sources.folders import Folder, ReadableFolder
from feedloom.sources.storage import ReadRange, range_reader

PAGE_BYTES = 4 << 20


class BlockTableFolder(ReadableFolder):
    """Exposes a block table as files by concatenating ``content`` per ``file_path`` in ``block_id`` order.

    Blocks may be of any size and stored in any order. They are rewritten once as fixed-size pages in scratch
    storage, after which a task can read any byte range of any file. No task has to hold a whole file in memory.
    """

    def __init__(self, blocks: DataFrame, page_bytes: int = PAGE_BYTES) -> None:
        spark = blocks.sparkSession
        page_folder = Folder(spark, new_folder(spark, "pages"))
        super().__init__(spark, page_folder.root)
        self._page_bytes = page_bytes
        content = F.coalesce("content", F.lit(b""))
        self._sizes = materialize_as_table(
            blocks.select("file_path", "block_id", F.length(content).alias("size"))
        )
        offsets = (
            PartitionedSequences.of(self._sizes, ["file_path"], ["block_id"])
            .with_sum_before("offset", F.col("size"))
            .rows
        )

        page_index = F.explode(
            F.expr(
                f"sequence(offset DIV {page_bytes}, (offset + size - 1) DIV {page_bytes})"
            )
        )
        start, end = (
            F.greatest((F.col("page") + step) * page_bytes - F.col("offset"), F.lit(0))
            for step in (0, 1)
        )
        chunk = F.substring(
            "content", (start + 1).cast("int"), (end - start).cast("int")
        )
        # Concatenating as strings copies the bytes once and preserves them, even if they are not valid UTF-8.
        body = F.array_join(
            F.sort_array(F.collect_list(F.struct("offset", "part")))["part"], ""
        ).cast("binary")
        page_folder.write(
            blocks.select("file_path", "block_id", "content")
            .join(offsets.filter("size > 0"), ["file_path", "block_id"])
            .withColumn("page", page_index)
            .withColumn("part", chunk.cast("string"))
            .groupBy(
                F.concat_ws("/", F.sha2("file_path", 256), "page").alias("file_path")
            )
            .agg(body.alias("body"))
        )

    def listing(self) -> DataFrame:
        """List every file with its size in ``n_bytes``. Blocks have no timestamp, so ``mtime`` is null."""
        files = self._sizes.groupBy("file_path").agg(F.sum("size").alias("n_bytes"))
        return materialize_as_table(
            files.select(
                "file_path", F.lit(None).cast("double").alias("mtime"), "n_bytes"
            )
        )

    def connector(self) -> Callable[[], ReadRange]:
        return functools.partial(_page_reader, self.root, self._page_bytes)


def _page_reader(root: str, page_bytes: int) -> ReadRange:
    read_page = range_reader(root)

    def read_range(path: str, start: int, end: int) -> bytes:
        folder = hashlib.sha256(path.encode()).hexdigest()
        chunks = []
        while start < end:
            page_index, offset = divmod(start, page_bytes)
            chunks.append(
                read_page(
                    f"{folder}/{page_index}",
                    offset,
                    min(page_bytes, offset + end - start),
                )
            )
            start += page_bytes - offset
        return b"".join(chunks)

    return read_range
