"""Read export files as a stream of bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from lintel.layouts import BRONZE
from lintel.sources.csv_files import READ_OPTIONS
from lintel.streaming.runtime import BATCH_BYTES

_FILE_ID_PATTERN = r".*/(?:file_id=(?=-?[0-9]+/)|(?=-?[0-9]+\.csv\z))(-?[0-9]+)"


def stream_export(
    spark: SparkSession, landing_dir: str, **csv_options: str
) -> DataFrame:
    """Stream the CSV files under ``landing_dir`` as string columns, preceded by ``file_id``.

    The id is parsed from a file name like ``17.csv`` or a directory like ``file_id=17``, and is
    null if neither matches.
    """
    options = {**READ_OPTIONS, "maxBytesPerTrigger": BATCH_BYTES, **csv_options}
    reader = spark.readStream.schema(BRONZE).options(**options)
    file_id = regexp_extract("_metadata.file_path", _FILE_ID_PATTERN, 1).try_cast(
        "long"
    )
    return reader.csv(landing_dir).select(file_id.alias("file_id"), *BRONZE.names)
