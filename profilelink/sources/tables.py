"""Table sources: CSV with or without header (every column a string), mappings, vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, header: bool = True, names: list[str] | None = None,
               fmt: str = "csv", mode: str = "PERMISSIVE") -> DataFrame:
    """Read a table with every column as a string.

    With ``header=False`` the columns are named by position from ``names``
    (an explicit schema, so nothing is inferred and no extra pass is made).
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", header).option("mode", mode)
    if names:
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", False).csv(path)


def read_mapping(spark: SparkSession, path: str, names: tuple[str, str] = ("left_id", "right_id")) -> DataFrame:
    """Ground-truth CSV with header; malformed rows are dropped by the reader."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return spark.read.option("header", True).option("mode", "DROPMALFORMED").schema(schema).csv(path)


def union_all(parts: list[DataFrame], distinct: bool = False) -> DataFrame:
    """Union by column name of several DataFrames."""
    out = reduce(DataFrame.unionByName, parts)
    return out.distinct() if distinct else out


# A finite decimal number: digits, optional sign, optional dot part.
DECIMAL_TOKEN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def parse_vector_lines(lines: DataFrame, id_col: str = "vec_id", line_col: str = "line") -> DataFrame:
    """Whitespace-separated numbers to arrays: adds ``values``, ``n_values`` and ``valid``.

    A line is trimmed and split on runs of spaces; it is valid when it has at
    least one token and every token is a decimal number (no comma, no NaN).
    """
    toks = F.filter(F.split(F.trim(F.col(line_col)), " +"), lambda t: t != "")
    ok = (F.size(toks) > 0) & F.forall(toks, lambda t: t.rlike(DECIMAL_TOKEN))
    vals = F.transform(toks, lambda t: t.cast("double"))
    return lines.select(
        id_col,
        line_col,
        ok.alias("valid"),
        F.when(ok, vals).alias("values"),
        F.when(ok, F.size(toks)).cast("int").alias("n_values"),
    )


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files of numeric lines; the line's position is its id."""
    lines = spark.read.text(path).withColumnRenamed("value", "line").withColumn("vec_id", F.monotonically_increasing_id())
    return parse_vector_lines(lines)


def pad_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """Zero-pad ``values`` to ``length`` (default: the longest array), keeping other columns."""
    if length is None:
        length = int(vectors.agg(F.max("n_values")).first()[0] or 0)
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(length) - F.size("values"), F.lit(0)))
    return vectors.withColumn("values", F.concat(F.col("values"), pad))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """libsvm text to (label, values) dense arrays; the width is the greatest index when not given."""
    from pyspark.ml.functions import vector_to_array

    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    df = reader.load(path)
    return df.select(F.col("label").cast("double").alias("label"), vector_to_array("features").alias("values"))
