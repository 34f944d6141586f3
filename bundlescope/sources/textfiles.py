"""Log files of any size, read line by line.

Spark cuts large text files into splits and reads them in different tasks, so no
task holds a whole file.  Lines are numbered from the number of lines in the
splits before theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators.numbering import number_rows
from bundlescope.session import scratch_dir


def numbered_lines(spark: SparkSession, folder: str, tag: str) -> DataFrame:
    """``tag``, line_no, line for every line of the files under ``folder``.

    The files lie in folders named ``<tag>=<value>``.  Only a line feed ends a
    line.  line_no counts from 1 in each file.  Lines are written with their place
    before they are counted, since another read could cut the files elsewhere.
    """
    text = spark.read.schema(f"value string, {tag} string").option("lineSep", "\n").text(folder)
    lines = text.select(tag, F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_place"))
    placed = scratch_dir(spark, "placed-lines")
    lines.write.parquet(placed)
    return number_rows(spark.read.parquet(placed), "_file", "_split", "_place", "line_no").select(tag, "line_no", "line")
