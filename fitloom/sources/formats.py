"""Spark data sources for NPY matrices and IDX image/label pairs, usable from the DataFrame API and SQL.

::

    register_formats(spark)
    spark.read.format("npy").load("deliveries").where("row_no between 1000 and 1999")
    spark.sql("CREATE TEMPORARY VIEW images USING idx OPTIONS (path 'deliveries')")

A path is a file or a folder, which is searched recursively. The rows match those of ``fitloom.sources.array_files``.
Large files are split into row ranges, and small files are packed into shared partitions. The options are:

``mode``         ``FAILFAST`` (default) to raise an error on a malformed file, or ``DROPMALFORMED`` to skip it
``piece_bytes``  target partition size in bytes
``pushdown``     ``true`` to prune files and ranges by ``row_no``, ``folder_id`` and ``file_name`` or ``image_set``

Spark 4.1 caches one partition list per loaded DataFrame, planned for its most recent filter. A DataFrame loaded with
``pushdown`` must therefore be used with only one filter, which is why the option is disabled by default.

Spark runs these readers entirely in Python, so they open files with Arrow. They use the session's default file system
and its ``viewfs`` mounts, and take credentials from the environment. ``array_files`` reads through Hadoop instead.
"""

import math
import os
from abc import abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api

from fitloom.sources import array_layouts as layouts
from fitloom.sources.array_files import PIECE_BYTES
from fitloom.storage import new_run_dir

# Estimated cost of opening a file, in bytes read. This limits the number of small files per partition.
OPEN_COST_BYTES = 2**16


class FileGroup(NamedTuple):
    """An NPY file or an IDX file pair, with the values of the two key columns that identify it."""

    names: dict[str, str]
    paths: tuple[str | None, ...]
    n_bytes: int


@dataclass
class RowRangePartition(api.InputPartition):
    """The row ranges read by one task. A range may extend past the last row of its file group."""

    ranges: list[tuple[FileGroup, range]]


class RowRangeReader(api.DataSourceReader):
    """Base reader that partitions and reads row ranges. Subclasses discover and decode the file groups."""

    def __init__(
        self, options: dict[str, str], default_fs: str, mounts: dict[str, str]
    ):
        mode = options.get("mode", "FAILFAST").upper()
        if mode not in ("FAILFAST", "DROPMALFORMED"):
            raise ValueError(f"The mode must be FAILFAST or DROPMALFORMED, not {mode}.")
        self.skips_bad_files = mode == "DROPMALFORMED"
        self.piece_bytes = int(options.get("piece_bytes", PIECE_BYTES))
        self.pushdown = options.get("pushdown", "false").lower() == "true"
        self.wanted_rows = [range(2**63 - 1)]
        self.wanted_names = []

        path = options["path"].rstrip("/").replace("file:///", "file:/", 1)
        self.root = (
            path if urlsplit(path).scheme else default_fs + os.path.abspath(path)
        )
        mount_point = max(
            (mount for mount in mounts if f"{self.root}/".startswith(f"{mount}/")),
            key=len,
            default="",
        )
        target_uri = (
            mounts.get(mount_point, "") + self.root.removeprefix(mount_point)
        ).replace("s3a://", "s3://", 1)
        self.files, self.location = FileSystem.from_uri(quote(target_uri, safe=":/@"))

    @abstractmethod
    def find_units(
        self, files: Iterable[tuple[str, str, FileInfo]]
    ) -> Iterator[FileGroup]:
        """Yield the file groups found in ``(folder, file name, file info)`` tuples."""

    @abstractmethod
    def read_header(self, group: FileGroup) -> layouts.MatrixHeader | layouts.IdxHeader:
        """Parse a file group's header, setting ``reason`` if the group is malformed."""

    @abstractmethod
    def read_rows(
        self, group: FileGroup, header: tuple, rows: range
    ) -> dict[str, pa.Array]:
        """Decode a row range of a valid file group into ``row_no`` and the data columns."""

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        """Push down supported filters on ``row_no`` and the key columns, and return the rest for Spark to evaluate."""
        for predicate in filters:
            if not (self.pushdown and self._take_over(predicate)):
                yield predicate

    def _take_over(self, predicate: api.Filter) -> bool:
        match predicate:
            case api.EqualTo(column, value):
                return self._take_over(api.In(column, (value,)))
            case api.In([("folder_id" | "file_name" | "image_set") as column], values):
                self.wanted_names.append((column, set(values)))
                return True
            case api.In(["row_no"], row_numbers):
                allowed = [
                    range(row_no, row_no + 1)
                    for row_no in sorted(set(row_numbers) - {None})
                ]
            case api.LessThan(["row_no"], bound):
                allowed = [range(bound)]
            case api.LessThanOrEqual(["row_no"], bound):
                allowed = [range(bound + 1)]
            case api.GreaterThan(["row_no"], bound):
                allowed = [range(bound + 1, 2**63)]
            case api.GreaterThanOrEqual(["row_no"], bound):
                allowed = [range(bound, 2**63)]
            case _:
                return False
        self.wanted_rows = [
            overlap
            for rows in self.wanted_rows
            for other in allowed
            if (overlap := _intersect_ranges(rows, other))
        ]
        return True

    def partitions(self) -> list[RowRangePartition]:
        """Pack the selected row ranges into partitions of about ``piece_bytes``."""
        partitions = [RowRangePartition([])]
        partition_bytes = 0
        for group, rows, n_bytes in self._wanted_ranges():
            if partition_bytes and partition_bytes + n_bytes > self.piece_bytes:
                partitions.append(RowRangePartition([]))
                partition_bytes = 0
            partitions[-1].ranges.append((group, rows))
            partition_bytes += n_bytes + OPEN_COST_BYTES
        return partitions

    def _wanted_ranges(self) -> Iterator[tuple[FileGroup, range, int]]:
        """Yield each selected range with its size. Only groups over ``piece_bytes`` are opened, to get a row count."""
        root = self.files.get_file_info(self.location)
        entries = (
            [root]
            if root.is_file
            else self.files.get_file_info(FileSelector(self.location, recursive=True))
        )
        files = sorted(
            (entry for entry in entries if entry.type == FileType.File),
            key=lambda entry: entry.path,
        )
        listing = (
            (*(self.root + file.path.removeprefix(self.location)).rsplit("/", 1), file)
            for file in files
        )
        for group in self.find_units(listing):
            if any(
                group.names[column] not in values
                for column, values in self.wanted_names
            ):
                continue
            if group.n_bytes <= self.piece_bytes:
                yield from ((group, rows, group.n_bytes) for rows in self.wanted_rows)
            elif n_rows := self._checked_header(group).n_rows:
                step = math.ceil(n_rows * self.piece_bytes / group.n_bytes)
                for rows in (
                    _intersect_ranges(rows, range(n_rows)) for rows in self.wanted_rows
                ):
                    for chunk in (
                        rows[start : start + step]
                        for start in range(0, len(rows), step)
                    ):
                        yield group, chunk, len(chunk) * group.n_bytes // n_rows

    def _checked_header(
        self, group: FileGroup
    ) -> layouts.MatrixHeader | layouts.IdxHeader:
        header = self.read_header(group)
        if header.reason and not self.skips_bad_files:
            raise ValueError(
                f"Cannot read {'/'.join(group.names.values())}: {header.reason}"
            )
        return header

    def read(self, partition: RowRangePartition) -> Iterator[pa.RecordBatch]:
        """Read a partition's row ranges as Arrow record batches."""
        for group, requested_rows in partition.ranges:
            header = self._checked_header(group)
            if rows := _intersect_ranges(requested_rows, range(header.n_rows)):
                key_columns = {
                    column: pa.repeat(value, len(rows))
                    for column, value in group.names.items()
                }
                yield pa.record_batch(key_columns | self.read_rows(group, header, rows))


def _intersect_ranges(first: range, second: range) -> range:
    return range(max(first.start, second.start), min(first.stop, second.stop))


class NpyReader(RowRangeReader):
    """Reader that treats each ``.npy`` file as one file group."""

    def find_units(
        self, files: Iterable[tuple[str, str, FileInfo]]
    ) -> Iterator[FileGroup]:
        for folder, name, file in files:
            if name.endswith(".npy"):
                yield FileGroup(
                    {"folder_id": folder, "file_name": name}, (file.path,), file.size
                )

    def read_header(self, group: FileGroup) -> layouts.MatrixHeader:
        with self.files.open_input_file(group.paths[0]) as file:
            header = layouts.parse_npy_header(file.read_at(2**12, 0), file.size())
            if header.reason == "bad_header":
                header = layouts.parse_npy_header(
                    file.read_at(layouts.MAX_NPY_HEADER_BYTES, 0), file.size()
                )
        return header

    def read_rows(
        self, group: FileGroup, header: layouts.MatrixHeader, rows: range
    ) -> dict[str, pa.Array]:
        n_blocks, block_width = (
            (header.width, 1) if header.column_major else (1, header.width)
        )
        row_bytes = block_width * header.item_bytes
        offsets = (
            header.offset + (block * header.n_rows + rows.start) * row_bytes
            for block in range(n_blocks)
        )
        with self.files.open_input_file(group.paths[0]) as file:
            payload = b"".join(
                file.read_at(len(rows) * row_bytes, offset) for offset in offsets
            )
        return layouts.decode_matrix(
            payload, rows, header.width, header.dtype, header.column_major
        )


class IdxReader(RowRangeReader):
    """Reader that treats ``SET_images`` and ``SET_labels`` in the same folder as one file group."""

    def find_units(
        self, files: Iterable[tuple[str, str, FileInfo]]
    ) -> Iterator[FileGroup]:
        pairs = {}
        for folder, name, file in files:
            image_set, _, kind = name.partition("_")
            if image_set in layouts.IMAGE_SETS and kind in layouts.IDX_MAGIC:
                pairs.setdefault((folder, image_set), {})[kind] = file
        for (folder, image_set), pair in pairs.items():
            paths = tuple(
                pair[kind].path if kind in pair else None for kind in layouts.IDX_MAGIC
            )
            yield FileGroup(
                {"folder_id": folder, "image_set": image_set},
                paths,
                sum(file.size for file in pair.values()),
            )

    def read_header(self, group: FileGroup) -> layouts.IdxHeader:
        headers = []
        for kind, path in zip(layouts.IDX_MAGIC, group.paths):
            if path is None:
                return layouts.IdxHeader(reason=f"{kind}: missing")
            with self.files.open_input_file(path) as file:
                headers.append(
                    layouts.parse_idx_header(
                        file.read(layouts.IDX_HEADER_BYTES[kind]), file.size(), kind
                    )
                )
        images, labels = headers
        reason = (
            images.reason
            or labels.reason
            or ("counts differ" if images.n_rows != labels.n_rows else None)
        )
        return layouts.IdxHeader(reason=reason) if reason else images

    def read_rows(
        self, group: FileGroup, header: layouts.IdxHeader, rows: range
    ) -> dict[str, pa.Array]:
        payloads = []
        for path, offset, row_bytes in zip(
            group.paths,
            layouts.IDX_HEADER_BYTES.values(),
            (header.height * header.width, 1),
        ):
            with self.files.open_input_file(path) as file:
                payloads.append(
                    file.read_at(len(rows) * row_bytes, offset + rows.start * row_bytes)
                )
        return layouts.decode_pictures(*payloads, rows, header.height, header.width)


def register_formats(spark: SparkSession) -> None:
    """Register the ``npy`` and ``idx`` data sources, capturing the session's current default file system and mounts."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    default_fs = hadoop_conf.get("fs.defaultFS").rstrip("/")
    links = hadoop_conf.getPropsWithPrefix("fs.viewfs.mounttable.")
    mounts = {
        f"viewfs://{key.replace('.link.', '', 1)}": links[key].rstrip("/")
        for key in links
        if ".link./" in key
    }

    def register(
        format_name: str, columns_ddl: str, reader_cls: type[RowRangeReader]
    ) -> None:
        class ArrayFormat(api.DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> str:
                return f"folder_id string, {columns_ddl}"

            def reader(self, schema: object) -> RowRangeReader:
                return reader_cls(self.options, default_fs, mounts)

        spark.dataSource.register(ArrayFormat)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    register("npy", f"file_name string, {layouts.MATRIX_COLUMNS}", NpyReader)
    register("idx", f"image_set string, {layouts.PICTURE_COLUMNS}", IdxReader)


def npy_format_scan(
    spark: SparkSession, folder: str, output_dir: str | None = None, where: str = "true"
) -> DataFrame:
    """Load rows matching a SQL predicate from the valid NPY files under ``folder``, using filter pushdown."""
    output_dir = output_dir or new_run_dir(spark, "npy_format_scan")
    register_formats(spark)
    matrix_rows_df = spark.read.format("npy").load(
        folder, mode="DROPMALFORMED", pushdown=True
    )

    matrix_rows_df.filter(where).write.parquet(f"{output_dir}/matrix_rows")
    return spark.read.parquet(f"{output_dir}/matrix_rows")


def idx_format_scan(
    spark: SparkSession, folder: str, output_dir: str | None = None, where: str = "true"
) -> DataFrame:
    """Load images matching a SQL predicate from the valid IDX pairs under ``folder``, using filter pushdown."""
    output_dir = output_dir or new_run_dir(spark, "idx_format_scan")
    register_formats(spark)
    images_df = spark.read.format("idx").load(
        folder, mode="DROPMALFORMED", pushdown=True
    )

    images_df.filter(where).write.parquet(f"{output_dir}/pictures")
    return spark.read.parquet(f"{output_dir}/pictures")
