"""Table storage formats: Parquet, and JSON Lines for document collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

PARQUET = "parquet"
JSON = "json"

# By default, the JSON writer drops null fields and truncates timestamps to milliseconds.
_WRITE_OPTIONS = {
    PARQUET: {},
    JSON: {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}

# Every document repeats the field names, so plain JSON is about eight times the size of Parquet.
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 250_000,
}
_COMPRESSION_SETTING = "spark.hadoop.mapreduce.output.fileoutputformat.compress"

# By default, the JSON reader rejects strings longer than 20 million characters and reads a
# malformed document as a row of nulls.
_READ_OPTIONS = {PARQUET: {}, JSON: {"maxStringLen": 2**31 - 1, "mode": "FAILFAST"}}


def write_folder(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a folder that must not exist yet.

    JSON output is gzipped unless the session configures output compression explicitly.
    """
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    if (
        file_format == JSON
        and df.sparkSession.conf.get(_COMPRESSION_SETTING, None) is None
    ):
        writer = writer.options(**_GZIP_OPTIONS)
    writer.partitionBy(*partition_by).save(folder)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    """Read ``folders`` as one table. Columns missing from a file or document are read as null."""
    if not folders:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(null_columns)
    reader = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_READ_OPTIONS[file_format])
    )
    return reader.load(list(folders), recursiveFileLookup=True)


def count_rows(spark: SparkSession, folders: Sequence[str], file_format: str) -> int:
    """Count the rows in ``folders``. JSON documents are counted as lines, without parsing."""
    reader = spark.read.format("text" if file_format == JSON else file_format)
    return (
        reader.load(list(folders), recursiveFileLookup=True).count() if folders else 0
    )
