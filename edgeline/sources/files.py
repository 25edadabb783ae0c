"""File sources and sinks: delimited text, JSON records, spreadsheet workbooks, CSV export.

Readers always take an explicit schema, so no inference pass scans the data
and types are the same on every run.  The format comes from the file suffix
unless given.  A missing path or an unknown suffix is an error, never an
empty table.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUFFIX_FORMATS = {".csv": "csv", ".tsv": "tsv", ".json": "json", ".parquet": "parquet", ".xlsx": "xlsx"}
SEPARATORS = {"csv": ",", "tsv": "\t"}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _fs_paths(spark: SparkSession, path: str) -> list[str]:
    """Files at ``path`` (a file or a folder), listed through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        raise FileNotFoundError(f"no such path: {path}")
    status = fs.getFileStatus(p)
    if status.isFile():
        return [path]
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")):
            out.append(st.getPath().toString())
    return sorted(out)


def format_of(path: str, fmt: str | None = None) -> str:
    if fmt:
        if fmt not in SUFFIX_FORMATS.values():
            raise ValueError(f"unknown format {fmt!r}")
        return fmt
    suffix = posixpath.splitext(path)[1].lower()
    if suffix not in SUFFIX_FORMATS:
        raise ValueError(f"unknown file format for {path!r}")
    return SUFFIX_FORMATS[suffix]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Comma- or tab-separated files with a header row; each file's suffix picks its separator."""
    files = _fs_paths(spark, path)
    groups: dict[str, list[str]] = {}
    for f in files:
        kind = format_of(f, fmt)
        if kind not in SEPARATORS:
            raise ValueError(f"{f} is not a delimited text file")
        groups.setdefault(kind, []).append(f)
    if not groups:
        raise FileNotFoundError(f"no files under {path}")
    parts = []
    for kind, paths in sorted(groups.items()):
        parts.append(
            spark.read.schema(schema)
            .option("header", True)
            .option("sep", SEPARATORS[kind])
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .csv(paths)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_delimited(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Header row, double-quoted text where needed, nulls as empty fields, no index column."""
    (
        df.write.option("header", True)
        .option("sep", SEPARATORS[fmt])
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .mode("errorifexists")
        .csv(path)
    )


JSON_FORMS = ("lines", "array", "columns")


def _check_json(spark: SparkSession, path: str, form: str) -> None:
    """Fail naming the first file that is not valid JSON of the expected layout."""
    if form == "lines":
        text = spark.read.text(path).where(F.length(F.trim("value")) > 0)
        probe = F.from_json("value", "map<string,string>")
    else:
        text = spark.read.text(path, wholetext=True)
        probe = F.from_json("value", "array<string>" if form == "array" else "map<string,string>")
    bad = text.withColumn("_file", F.input_file_name()).where(probe.isNull()).select("_file").limit(1).collect()
    if bad:
        raise ValueError(f"invalid JSON in {bad[0][0]}")


def read_json(spark: SparkSession, path: str, schema: T.StructType, form: str = "lines") -> DataFrame:
    """JSON records: one object per line, one array of objects per file, or a map of columns per file."""
    if form not in JSON_FORMS:
        raise ValueError(f"form must be one of {JSON_FORMS}")
    _fs_paths(spark, path)
    _check_json(spark, path, form)
    if form == "lines":
        return spark.read.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)
    if form == "array":
        return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
                .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))
    columns = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("_file"), F.explode(F.from_json("value", "map<string,map<string,string>>")).alias("_column", "_cells"))
    cells = columns.select("_file", "_column", F.explode("_cells").alias("_pos", "_value"))
    # joining a row's cells by position takes linear time; looking each one up in its map would not
    rows = cells.groupBy("_file", "_pos").agg(
        *[F.max(F.when(F.col("_column") == f.name, F.col("_value"))).alias(f.name) for f in schema.fields],
        F.max(F.col("_column").isin(schema.fieldNames())).alias("_known")).where("_known")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
EXCEL_EPOCH = pd.Timestamp("1899-12-30")


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(content: bytes) -> list[list]:
    """Cell values of the first sheet of an xlsx workbook, row by row (numbers, text, booleans or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        root = ET.fromstring(z.read(sheet_path))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        vals: dict[int, object] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                vals[_col_index(c.get("r"))] = "".join(t.text or "" for t in is_.iter(f"{{{_NS['m']}}}t"))
                continue
            if v is None or v.text is None:
                continue
            if kind == "s":
                val = shared[int(v.text)]
            elif kind == "b":
                val = v.text == "1"
            elif kind in ("str", "e"):
                val = v.text
            else:
                val = float(v.text)
            vals[_col_index(c.get("r"))] = val
        width = max(vals) + 1 if vals else 0
        rows.append([vals.get(i) for i in range(width)])
    return rows


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, float):
            return (EXCEL_EPOCH + pd.to_timedelta(round(value * 86_400_000), unit="ms")).to_pydatetime()
        return pd.Timestamp(value).to_pydatetime()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(round(float(value)))
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The first sheet of every workbook under ``path`` as one table with the declared schema.

    Workbooks are read as binary files and parsed in ``mapInPandas`` tasks
    (zip + XML from the standard library), one workbook per row, so the
    folder is split across the cluster.  Header names map cells to columns.
    """
    _fs_paths(spark, path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    fields = list(schema.fields)

    def parse(batches):
        for pdf in batches:
            out = []
            for content in pdf["content"]:
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in rows[1:]:
                    out.append({f.name: _convert(r[pos[f.name]] if pos.get(f.name, 10**9) < len(r) else None,
                                                 f.dataType) for f in fields})
            yield pd.DataFrame(out, columns=[f.name for f in fields])

    return files.mapInPandas(parse, schema)


def write_csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with a header and read them back with the same schema."""
    write_delimited(df, path, "csv")
    return read_delimited(spark=df.sparkSession, path=path, schema=df.schema, fmt="csv")


__all__: Sequence[str] = [
    "first_sheet_rows",
    "format_of",
    "read_delimited",
    "read_json",
    "read_workbooks",
    "write_csv_export",
    "write_delimited",
]
