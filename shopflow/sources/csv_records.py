"""Customer CSV records parsed by position under a header.

Each input row is one record of a file (``file_name``, ``line_no``,
``line``).  Parsing is done with JVM regular expressions, so it runs inside
whole-stage code generation on any number of executors:

* a final carriage return ends the record and is dropped;
* a field that starts with a double quote runs to its closing quote, a
  doubled quote inside standing for one quote; commas and line breaks
  inside are data;
* every other character is kept exactly; an empty field is NULL.

A record that does not split into exactly seven fields, or whose first field
is not a 64-bit integer, is malformed and goes to the quarantine output with
a reason instead of the parsed output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_FIELDS = ["id", "first_name", "last_name", "gender", "email", "billing_address", "shipping_address"]

# One field: quoted (doubled quotes inside), unquoted (no comma, not starting with a quote) or empty.
# Possessive repeats keep no way back, so a long field needs no deep stack.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
_RECORD = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*\\z"
_EACH_FIELD = f"(?:^|,)({_FIELD})"


@dataclass(frozen=True)
class ParsedRecords:
    rows: DataFrame
    quarantine: DataFrame


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
    value = F.when(f.startswith('"'), inner).otherwise(f)
    return F.when(f == "", F.lit(None).cast("string")).otherwise(value)


def parse_customer_records(lines: DataFrame, fields=CUSTOMER_FIELDS) -> ParsedRecords:
    """Parse customer CSV records into typed rows and a quarantine of malformed ones."""
    body = lines.where(F.col("line_no") != 1)
    rec = F.regexp_replace(F.col("line"), "\\r\\z", "")
    tokens = F.regexp_extract_all(rec, F.lit(_EACH_FIELD), 1)
    parsed = body.select("file_name", "line_no", "line", rec.rlike(_RECORD).alias("_ok"), tokens.alias("_f"))
    first = _unquote(F.element_at("_f", 1))
    parsed = parsed.withColumn("_id", first.try_cast("bigint"))
    reason = (F.when(~F.col("_ok"), "unbalanced_quotes")
              .when(F.size("_f") != len(fields), F.concat(F.lit("field_count_"), F.size("_f").cast("string")))
              .when(F.col("_id").isNull(), "id_not_integer"))
    tagged = parsed.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", F.col("_id").alias("id"),
        *[_unquote(F.element_at("_f", i + 1)).alias(name) for i, name in enumerate(fields) if i > 0])
    quarantine = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return ParsedRecords(rows, quarantine)


def read_customer_csv(spark, path: str) -> ParsedRecords:
    """Read customer CSV files by position under a header, with an explicit schema.

    Doubled quotes inside quoted fields stand for one quote (``escape='"'``),
    quoted fields may span lines, and a record that does not fit the schema
    goes to the quarantine with its raw text instead of into the rows.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in CUSTOMER_FIELDS[1:]]
                          + [T.StructField("_corrupt", T.StringType())])
    raw = (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
           .withColumn("file_name", F.input_file_name()))
    rows = raw.where(F.col("_corrupt").isNull() & F.col("id").isNotNull()).drop("_corrupt")
    quarantine = raw.where(F.col("_corrupt").isNotNull() | F.col("id").isNull()).select(
        "file_name", F.lit("malformed").alias("reason"), F.col("_corrupt").alias("line"))
    return ParsedRecords(rows, quarantine)
