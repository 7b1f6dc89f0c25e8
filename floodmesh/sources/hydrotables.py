"""Rating curves from headed CSV hydrotables, one file per row of text.

Files differ in the order and number of their columns, so every line is read by
its own file's header. Lines are split off first and parsed on their own: a
large file is spread over tasks like many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Result column: header name.
COLUMNS = {"hydro_id": "HydroID", "feature_id": "feature_id", "stage": "stage", "discharge": "discharge_cms"}
WHOLE = r"^\s*[+-]?\d+\s*$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def fields(line: Column) -> Column:
    """Fields of a comma-separated line; one in double quotes may hold commas and doubled quotes.

    A quote that isn't closed takes the rest of the line.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"(?=,|$)|".*|[^,]*)'), 1)
    bare = lambda f: F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.transform(found, lambda f: F.when(f.rlike(r'(?s)^".*"$') & (F.length(f) > 1), bare(f)).otherwise(f))


def read_hydrotables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct curve points, rejected lines and files with a reason).

    ``files``: path (the folder above the file is the watershed) and content.
    Points: huc, hydro_id, feature_id, stage, discharge (NULL if empty). A
    file without all four columns is rejected whole, as one row without a line;
    empty lines, empty files and NULL contents hold nothing.
    """
    lines = F.filter(F.split("content", r"\r?\n"), lambda line: line != "")
    opened = files.select("path", lines.alias("lines")).where(F.size("lines") > 0)
    headed = opened.select("path", fields(F.get("lines", F.lit(0))).alias("header"), F.slice("lines", 2, F.size("lines")).alias("lines"))
    whole = F.forall(F.array(*map(F.lit, COLUMNS.values())), lambda name: F.array_contains("header", name))
    no_columns = headed.where(~whole).select("path", F.lit(None).cast("string").alias("line"), F.lit("a column is missing").alias("reason"))

    rows = headed.where(whole).select("path", "header", F.explode("lines").alias("line")).withColumn("f", fields(F.col("line")))
    value = {name: F.get("f", (F.array_position("header", column) - 1).cast("int")) for name, column in COLUMNS.items()}
    named = rows.select("path", "line", (F.size("f") == F.size("header")).alias("complete"), *[v.alias(c) for c, v in value.items()])
    long = lambda c: F.when(F.col(c).rlike(WHOLE), F.expr(f"try_cast(trim({c}) as bigint)"))
    double = lambda c: F.when(F.col(c).rlike(NUMBER), F.expr(f"try_cast(trim({c}) as double)"))
    reason = (
        F.when(~F.col("complete"), "the number of fields differs from the header's")
        .when(long("hydro_id").isNull(), "HydroID isn't a whole number")
        .when(long("feature_id").isNull(), "feature_id isn't a whole number")
        .when(double("stage").isNull(), "stage isn't a number")
        .when((F.col("discharge") != "") & double("discharge").isNull(), "discharge_cms isn't a number")
    )
    judged = named.withColumn("reason", reason)
    points = judged.where("reason is null").select(
        F.element_at(F.split("path", "/"), -2).alias("huc"), long("hydro_id").alias("hydro_id"), long("feature_id").alias("feature_id"),
        double("stage").alias("stage"), double("discharge").alias("discharge"),
    )
    return points.distinct(), judged.where("reason is not null").select("path", "line", "reason").unionByName(no_columns)
