"""Read interface definition files from a folder as whole texts.

A definition is one JSON document per file.  ``wholetext`` keeps each file in
one row, so a file is never split across lines; the result has the same
columns as the landed ``program_definitions`` table and feeds the same
catalogue jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_definition_files(spark: SparkSession, pattern: str, program_id: str | None = None) -> DataFrame:
    """One row per file matched by ``pattern`` (for example ``/defs/*.json``).

    ``def_id`` is a stable 63-bit hash of the path, ``landed_at`` the file's
    modification time (from the file source's ``_metadata`` column);
    ``program_id`` is given by the caller or taken from the definition's
    ``address`` member.
    """
    texts = spark.read.text(pattern, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    pid = F.lit(program_id) if program_id is not None else F.get_json_object("value", "$.address")
    return texts.select(
        F.xxhash64("path").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("def_id"),
        F.col("path").alias("file_name"),
        pid.alias("program_id"),
        F.col("value").alias("idl_json"),
        F.col("modified").alias("landed_at"),
    )
