"""Reading CSV side tables that other tools export.

Fields may be quoted, with doubled quotes inside and newlines inside quotes.
Exporters write missing values as tokens such as NA or NULL; a field exactly
equal to one of them, or empty, becomes NULL. With a schema, every column is
read as text, the tokens are nulled, and only then cast, so a token never
fails a numeric or timestamp cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing.
MISSING_TOKENS = ("NA", "N/A", "NULL", "NaN", "None", "")


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """A CSV file or folder with a header row as a DataFrame.

    ``multi_line`` keeps quoted newlines inside one field; it also stops Spark
    from splitting a file across tasks, so turn it off for large files known
    to hold none.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is None:
        raw = reader.option("inferSchema", True).csv(path)
        cols = [_null_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in raw.schema.fields]
        return raw.select(*cols)
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = reader.schema(text_schema).csv(path)
    return raw.select(*[_null_tokens(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def _null_tokens(col):
    return F.when(col.isin(list(MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(col)
