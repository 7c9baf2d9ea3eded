from pyspark.sql import functions as F

from moodmill.llm.skew import (
    salted_join,
    split_large_groups,
    with_group_minimum,
    with_salt,
)


def skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(3, 3003).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def test_hot_key_is_distributed_across_salts(spark):
    counts_df = with_salt(skewed_df(spark), "id").groupBy("key", "salt").count()
    assert counts_df.agg(F.max("count")).first()[0] < 200


def test_salting_preserves_aggregation_and_join_results(spark):
    rows = with_group_minimum(skewed_df(spark), "key", "id").collect()
    assert len(rows) == 3000 and all(row.minimum == (row.key or 3) for row in rows)
    lookup_df = spark.range(5).selectExpr("id AS key", "explode(array(1, 2)) AS value")
    assert salted_join(skewed_df(spark), lookup_df, "key", "id").count() == 2 * 1001


def test_only_large_groups_are_split(spark):
    counts_df = (
        split_large_groups(skewed_df(spark), "key", "id", 100)
        .groupBy("key", "part")
        .count()
    )
    sizes = [row["count"] for row in counts_df.collect()]
    assert (sum(sizes), len(sizes)) == (3000, 2010) and max(sizes) < 150
