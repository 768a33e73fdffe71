"""JSON array files: the file form of an API payload.

Rows are written as multi-line JSON arrays, one object per line, in files of
bounded size; NULL fields are left out.  Reading uses a declared schema with
``multiLine`` so each array element becomes one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import FACT_FILE

#: A file ends with the object that brings it to so many characters.
FILE_CHARS = 16 << 20


def write_json_arrays(df: DataFrame, path: str, file_chars: int = FILE_CHARS) -> None:
    """Write rows as pretty-printed JSON array files of about ``file_chars`` characters.

    Each task joins the objects of its partition to whole files, so rows are
    not shuffled and there are as many files as the data needs, at least one for
    each partition with rows.  Files that the folder held before are replaced.
    """
    def whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        objects, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                objects.append(text)
                size += len(text)
                if size >= file_chars:
                    yield pa.RecordBatch.from_arrays([pa.array(["[\n  " + ",\n  ".join(objects) + "\n]"])], ["value"])
                    objects, size = [], 0
        if objects:
            yield pa.RecordBatch.from_arrays([pa.array(["[\n  " + ",\n  ".join(objects) + "\n]"])], ["value"])

    files = df.select(F.to_json(F.struct(*df.columns))).mapInArrow(whole_files, "value string")
    files.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(spark: SparkSession, path: str, schema=FACT_FILE) -> DataFrame:
    """Read every JSON array file below ``path`` with a declared schema."""
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("mode", "FAILFAST")
            .json(path))
