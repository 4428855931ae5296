import numpy as np
from pyspark.sql.functions import array, col, when

from shelfcast.llm import linking


def test_large_cluster_is_not_replicated_for_each_small_neighbouring_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 64)
    cluster_size = 60
    num_outliers = 100
    items_compared = spark.sparkContext.accumulator(0)
    classes = spark.range(cluster_size + num_outliers).selectExpr(
        "id", "id AS representative", "1L AS copies"
    )
    # Each outlier has the lowest ID in a bucket shared with one cluster member. All cluster members share three more buckets.
    outlier_rows = [
        (member, outlier)
        for outlier in range(num_outliers)
        for member in (outlier, num_outliers + outlier % cluster_size)
    ]
    cluster_rows = [
        (num_outliers + member, bucket)
        for member in range(cluster_size)
        for bucket in (-1, -2, -3)
    ]
    members = spark.createDataFrame(outlier_rows + cluster_rows, "id long, bucket long")
    payload = array(when(col("id") < num_outliers, col("id")).otherwise(7))

    def compare(left, right):
        return np.equal.outer(np.concatenate(left), np.concatenate(right))

    def count_and_compare(left, right):
        items_compared.add(len(left) + len(right))
        return compare(left, right)

    clusters = linking.cluster_by_links(
        classes,
        members,
        lambda df: df.withColumn("payload", payload),
        count_and_compare,
        compare,
    )
    linked = clusters.filter("n_links > 0 OR component_id != id").select(
        "id", "n_links", "component_id"
    )
    assert sorted(linked.collect()) == [
        (item, cluster_size, 7)
        for item in (7, *range(num_outliers, num_outliers + cluster_size))
    ]
    assert items_compared.value == num_outliers + 2 * cluster_size
