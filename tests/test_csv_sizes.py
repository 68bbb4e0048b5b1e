"""Tests that CSV exports can be read in parallel, regardless of how many tasks wrote them."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cellweek.sources.csv_files import read_csv, write_csv


def test_large_partition_is_split_into_ordered_files(spark, out_dir):
    df = spark.range(0, 450_000, 1, 1).withColumn("text", lit("two\nlines"))
    write_csv(df, out_dir)
    grouped_by_file = read_csv(spark, out_dir, df.schema).groupBy(
        "_metadata.file_name", "text"
    )
    file_stats = sorted(grouped_by_file.agg(F.min("id"), count("*")).collect())
    assert [row[1:] for row in file_stats] == [
        ("two\nlines", 0, 200_000),
        ("two\nlines", 200_000, 200_000),
        ("two\nlines", 400_000, 50_000),
    ]
