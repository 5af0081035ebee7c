"""Readers and writers for the inputs: Parquet tables under a root folder and
comma-separated text with quoting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.sources.schemas import raw_schema

# Inputs whose text cells may hold line breaks; the others are read in
# splittable single-line mode.
_MULTILINE_INPUTS = {"movies_metadata", "credits", "keywords"}


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def csv_input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def input_format(spark: SparkSession, root: str, name: str) -> str:
    """``parquet`` when ``<root>/<name>.parquet`` exists, else ``csv``."""
    return "parquet" if path_exists(spark, input_path(root, name)) else "csv"


def read_input(spark: SparkSession, root: str, name: str, quoted: bool = True) -> DataFrame:
    """One input table: ``<root>/<name>.parquet``, or when that is absent the
    comma-separated ``<root>/<name>.csv`` (a file or a folder of files) read
    with the raw schema of the input, cells that do not parse becoming NULL."""
    if input_format(spark, root, name) == "parquet":
        return spark.read.parquet(input_path(root, name))
    return read_csv(spark, csv_input_path(root, name), raw_schema(name), multiline=name in _MULTILINE_INPUTS and quoted, quoted=quoted)


def csv_table_options(name: str, quoted: bool = True) -> dict[str, str]:
    """Reader options for an input stored as CSV, for table definitions.
    ``quoted=False`` ignores quotes, as plain delimited text tables do, so a
    comma inside a quoted cell splits it."""
    opts = {k: v for k, v in _CSV_OPTIONS.items()}
    opts["multiLine"] = str(name in _MULTILINE_INPUTS and quoted).lower()
    if not quoted:
        opts["quote"] = ""
    opts["nullValue"] = _NULL_MARKER
    opts["emptyValue"] = ""
    return opts


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str, str]:
    """``(format, folder, file glob)`` for streaming an input's files.

    A single file is watched through its folder with its name as the glob;
    a folder of files is watched directly.
    """
    fmt = input_format(spark, root, name)
    path = input_path(root, name) if fmt == "parquet" else csv_input_path(root, name)
    reader = spark.read.parquet(path) if fmt == "parquet" else spark.read.schema(raw_schema(name)).csv(path)
    files = reader.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        return fmt, root.rstrip("/"), path.rstrip("/").rsplit("/", 1)[-1]
    return fmt, path, "*" + ("." + fmt if fmt == "parquet" else "")


# Options shared by the CSV reader and writer: header line, doubled quotes as
# the escape, line breaks allowed inside quoted fields, white space kept.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Marker the reader uses for unquoted empty fields: drawn anew in each process,
# so that no cell can hold it.
_NULL_MARKER = uuid.uuid4().hex


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    quoted: bool = True,
) -> DataFrame:
    """Read comma-separated text with a header.

    Without a schema the types are inferred (an extra pass over the data);
    pass one for large inputs.  ``multiline=False`` lets Spark split big files
    across tasks when no field holds a line break.  ``quoted=False`` ignores
    quotes, as plain delimited text readers do.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multiline).lower())
    # Unquoted empty fields are NULL and quoted ones empty text: give NULL a
    # marker of its own so the reader does not fold "" into NULL.
    reader = reader.option("nullValue", _NULL_MARKER).option("emptyValue", "")
    if not quoted:
        reader = reader.option("quote", "")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "error", quoted: bool = True) -> None:
    """Write comma-separated text with a header, quoting fields where needed
    and doubling embedded quotes.  Empty strings stay distinct from NULL."""
    writer = df.write.mode(mode).options(**_CSV_OPTIONS).option("emptyValue", '""')
    if not quoted:
        writer = writer.option("quote", "")
    writer.csv(path)
