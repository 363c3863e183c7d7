"""Read the session files listed in a manifest from any supported filesystem."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chicane.functions.text import forward_slashes
from chicane.keys import TABLE_KINDS
from chicane.operators.catalog import SESSION_TABLE_KEY
from chicane.operators.frames import aggregate, require_columns
from chicane.runtime import get_shuffle_partitions
from chicane.sources.csv_files import decode_text
from chicane.sources.folders import Folder
from chicane.sources.session_files import with_validation_outcome

BATCH_BYTES = 16 * 2**20
_URI_SCHEME_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]+:"
_FILESYSTEM_URI_PATTERN = f"{_URI_SCHEME_PATTERN}(?://[^/]*)?"


def read_listed_files(manifest: DataFrame, root: str) -> DataFrame:
    """Like ``get_session_files``, but use the first manifest record per session and table kind.

    Relative paths resolve against ``<root>/<series_id>``. Absolute paths use the root's filesystem
    unless they have a URI scheme. Files are opened on the executors, so the file list is never
    collected to the driver. ``outcome`` is ``missing`` if a file does not exist, and ``n_lines``
    is the number of manifest records for the session and table kind.
    """
    spark = manifest.sparkSession
    require_columns(
        manifest, ["manifest_id", *SESSION_TABLE_KEY, "file_path"], "the manifest"
    )
    first_record_aggs = {
        "n_lines": "count(*)",
        "file_id": "min(manifest_id)",
        "file_path": "min_by(file_path, manifest_id)",
    }
    records = manifest.where(F.col("table_kind").isin(TABLE_KINDS))
    root_uri = F.lit(Folder(spark, root).uri)
    path = forward_slashes("file_path")
    file_uri = (
        F.when(path.rlike(_URI_SCHEME_PATTERN + "/"), path)
        .when(
            path.startswith("/"),
            F.concat(F.regexp_extract(root_uri, _FILESYSTEM_URI_PATTERN, 0), path),
        )
        .otherwise(F.concat(root_uri, F.format_string("/%d/", "series_id"), path))
    )
    listed_files = aggregate(records, SESSION_TABLE_KEY, first_record_aggs).withColumns(
        {
            "file_path": path,
            "store": F.regexp_extract(file_uri, _FILESYSTEM_URI_PATTERN, 0),
            "place": F.regexp_replace(file_uri, _FILESYSTEM_URI_PATTERN, ""),
        }
    )
    binary_files = _with_file_content(
        listed_files.repartition(get_shuffle_partitions(spark), "file_id")
    )
    decoded_files = binary_files.withColumns(
        {"file_text": decode_text("content"), "lost": F.isnull("content")}
    )
    files = with_validation_outcome(decoded_files.drop("store", "place", "content"))
    return files.withColumn("outcome", F.expr("if(lost, 'missing', outcome)")).drop(
        "lost"
    )


def _with_file_content(listed_files: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache = {}

        def read_file(store: str | None, place: str) -> bytes | None:
            if store is None:
                return None
            if store not in filesystem_cache:
                uri = (
                    "file:///"
                    if store == "file:"
                    else store.replace("s3a:", "s3:") + "/"
                )
                filesystem_cache[store] = FileSystem.from_uri(uri)
            filesystem, base_path = filesystem_cache[store]
            if not filesystem.get_file_info(
                path := base_path.rstrip("/") + place
            ).is_file:
                return None
            with filesystem.open_input_stream(path) as stream:
                return stream.readall()

        for batch in batches:
            contents, buffered_bytes = [], 0
            for n_read, row in enumerate(
                batch.select(["store", "place"]).to_pylist(), start=1
            ):
                contents.append(read_file(**row))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or n_read == len(batch):
                    batch_slice = batch[n_read - len(contents) : n_read]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return listed_files.mapInArrow(
        read_partition, StructType(list(listed_files.schema)).add("content", "binary")
    )
