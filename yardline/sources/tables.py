"""Reading the input tables and spreadsheet exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


# Every cell is quoted and quotes are doubled, so line breaks, commas and white space stay inside a cell.  A null
# is written as a mark, and text that begins with the mark's backslash gets another one in front.
_CSV = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "", "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_sheet_csv(sheet: DataFrame, path: str) -> None:
    """Export a sheet of text cells as CSV files with a header, from which every cell can be read back exactly."""
    cells = [F.when(F.col(f"`{c}`").startswith("\\"), F.concat(F.lit("\\"), f"`{c}`")).otherwise(F.col(f"`{c}`")).alias(c) for c in sheet.columns]
    sheet.select(*cells).write.options(**_CSV, quoteAll="true").csv(path)


def read_sheet_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The sheet's ``columns`` from CSV files written by ``write_sheet_csv``, every cell as the text it was.

    Cells belong to the column that their file's header names, so files may list the
    columns in any order; a column that a file lacks is null there.
    """
    reader = spark.read.options(**_CSV, multiLine="true")
    files = [r["path"] for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("path").collect()]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    rows = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    for header, same in by_header.items():
        found = reader.schema(StructType([StructField(c, StringType()) for c in header])).csv(same)
        text = lambda c: F.when(F.col(f"`{c}`").startswith("\\"), F.substr(F.col(f"`{c}`"), F.lit(2))).otherwise(F.col(f"`{c}`"))
        rows = rows.unionByName(found.select(*[(text(c) if c in header else F.lit(None).cast("string")).alias(c) for c in columns]))
    return rows


INPUT_PARTITIONS = "yardline.input.partitions"


def spread_input(df: DataFrame) -> DataFrame:
    """Deal a raw feed to ``yardline.input.partitions`` tasks, if the session sets it.

    Decoding JSON runs in the tasks that read it.  A feed stored as a few files
    that cannot be split decodes on a few cores unless it is dealt out first.
    Without the setting the feed stays as it is read, as a large one should.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
