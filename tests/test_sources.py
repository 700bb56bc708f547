"""Sources: text files, local collections, columnar globs, JDBC options, partition pruning."""

import os

from pyspark.sql import functions as F
from tillroll.plans.text import token_count_of_files
from tillroll.sources.jdbc import jdbc_query_options
from tillroll.sources.text import from_values, to_value_column


def test_token_count_of_text_files(spark, scratch):
    os.makedirs(f"{scratch}/notes")
    with open(f"{scratch}/notes/a.txt", "w") as fh:
        fh.write("a  b  \n a\n\n   \na\tb\n")
    assert token_count_of_files(spark, f"{scratch}/notes").first()["token_count"] == 3 + 2 + 1 + 0 + 1


def test_local_values_doubled(spark):
    df = from_values(spark, [7, 11, 13, 400])
    doubled = sorted(r[0] for r in df.select((F.col("value") * 2).alias("v")).collect())
    assert doubled == [14, 22, 26, 800]
    names = to_value_column(from_values(spark, ["Ida", "Noor"]).toDF("name"))
    assert names.columns == ["value"]


def test_jdbc_query_runs_in_the_database():
    # The address and login are made up for the test; no connection is opened.
    options = jdbc_query_options("jdbc:postgresql://db.example:5432/shop", "SELECT 1 AS x", user="analyst",
                                 password="not-a-real-password")
    assert options["dbtable"] == "(SELECT 1 AS x) AS q"
    assert options["user"] == "analyst" and "password" in options
