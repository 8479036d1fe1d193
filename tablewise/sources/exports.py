"""Load text exports with declared types, setting damaged records apart whole.

Nothing is guessed: a record fits its declared schema or goes to quarantine with its
original text.  The file is parsed once, into a landed table from which both parts are
taken, because a reader that is asked for few columns checks only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tablewise.sources.store import new_snapshot_path, write_and_read, write_parquet

RECORD = "_record"
ABSENT = "\u0001"  # stands for a value that is missing and unquoted; no text is written this way
FINER = 8  # further decimals that numbers are read with, to see whether they have too many

CSV_OPTIONS = {
    "header": True, "enforceSchema": False, "multiLine": True, "escape": '"', "nullValue": ABSENT, "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def _finer(kind: DecimalType) -> DecimalType:
    return DecimalType(min(38, kind.precision + FINER), kind.scale + FINER)


def _is_flat(schema: StructType) -> bool:
    return all(f.dataType.typeName() not in ("array", "struct", "map") for f in schema.fields)


def _split(landed: DataFrame, schema: StructType, too_fine: Column, dataset: str) -> DataFrame:
    """Write the damaged records of ``landed`` to quarantine and return the others in their schema."""
    plain = landed.select([f.name for f in schema.fields])
    damaged = landed.where(F.col(RECORD).isNotNull() | too_fine)
    # Of numbers with too many decimals the reader keeps no text, so the record is written out again.
    text = F.coalesce(F.col(RECORD), F.to_csv(F.struct(*plain.columns)) if _is_flat(schema) else F.to_json(F.struct(*plain.columns)))
    write_parquet(damaged.select(text.alias("record"), "file"), new_snapshot_path(landed.sparkSession, f"{dataset}/quarantine"))
    good = landed.where(F.col(RECORD).isNull() & ~too_fine)
    return good.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def _load(spark: SparkSession, kind: str, path: str, schema: StructType, dataset: str, options: dict) -> DataFrame:
    wide = [StructField(f.name, _finer(f.dataType) if isinstance(f.dataType, DecimalType) else f.dataType) for f in schema.fields]
    reader = spark.read.schema(StructType([*wide, StructField(RECORD, StringType())]))
    read = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD, **options).format(kind).load(path)
    landed = write_and_read(read.withColumn("file", F.col("_metadata.file_path")), f"{dataset}/landed")
    too_fine = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, DecimalType):
            too_fine = too_fine | ~F.round(f.name, f.dataType.scale).eqNullSafe(F.col(f.name))
    return _split(landed, schema, too_fine, dataset)


def load_csv_export(spark: SparkSession, path: str, schema: StructType, dataset: str) -> DataFrame:
    """The records of a CSV export with a header that fit ``schema``; the others go to ``<dataset>/quarantine``.

    A missing value is null without quotes and empty text with them; quotes within text are
    doubled, and text keeps white space and line breaks.  A record is damaged if a value
    doesn't fit its type, or if it has too few or too many values.  A header that doesn't
    name the columns of ``schema`` in order is an error.
    """
    return _load(spark, "csv", path, schema, dataset, CSV_OPTIONS)


def load_json_export(spark: SparkSession, path: str, schema: StructType, dataset: str) -> DataFrame:
    """The lines of a JSON export, one object each, that fit ``schema``; the others go to ``<dataset>/quarantine``.

    A key that an object lacks means null.  A line is damaged if it is cut off or no object,
    or if a value, nested ones included, doesn't fit its type; none of it is returned.
    """
    return _load(spark, "json", path, schema, dataset, {})
