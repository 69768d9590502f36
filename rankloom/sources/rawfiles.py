"""Raw tables as tab-separated text: one line per row, no quotes, texts as they are.

A line is split at every tab and nothing else, so white space, quotes and
carriage control in a text survive. NULL and the empty text are both an empty
field; an empty number is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def unwritable(schema: StructType) -> Column:
    """Whether a text of the row holds a tab or a line break, which no line of this form can carry."""
    texts = [F.col(f.name).rlike("[\t\n\r]") for f in schema if isinstance(f.dataType, StringType)]
    return F.coalesce(F.exists(F.array(*texts), lambda found: found), F.lit(False)) if texts else F.lit(False)


def write_lines(df: DataFrame, path: str, header: bool = True) -> None:
    """Write the writable rows of ``df`` in their order; with ``header`` every part file starts with the column names."""
    names = "\t".join(df.columns)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    lines = df.where(~unwritable(df.schema)).select(F.array_join(F.array(*fields), "\t").alias("value"))

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": [names]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["value"])

    if header:
        lines = lines.mapInArrow(headed, "value string")
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Every data line as a row of ``schema``, with its text ``line`` and the ``problem`` it has, if any.

    With ``header`` lines that repeat the column names are no data, wherever
    they stand (files may have been joined). A line with another number of
    fields, or with text in a number's place, has a problem.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if header:
        lines = lines.where(F.col("value") != "\t".join(schema.fieldNames()))
    split = lines.select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("fields"))
    text = {f.name: F.get("fields", F.lit(i)) for i, f in enumerate(schema)}
    values, bad = [], []
    for f in schema:
        if isinstance(f.dataType, StringType):
            values.append(text[f.name].alias(f.name))
        else:
            value = text[f.name].try_cast(f.dataType)
            values.append(value.alias(f.name))
            bad.append(F.when((text[f.name] != "") & value.isNull(), F.lit(f.name)))
    wrong = F.concat_ws(",", *bad) if bad else F.lit("")
    problem = (F.when(F.size("fields") != len(schema), F.concat(F.lit("fields:"), F.size("fields").cast("string")))
               .when(wrong != "", F.concat(F.lit("unparsable:"), wrong)))
    return split.select(*values, "line", problem.alias("problem"))
