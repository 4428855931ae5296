from collections import Counter

import pytest

from shelfcast.llm import skew
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import cluster_by_jaccard
from tests.llm.corpora import make_documents, get_physical_plan


@pytest.mark.parametrize(
    ("value_type", "bound", "salted"),
    [("long", 4, False), ("long", 3, True), ("string", 4, True)],
)
def test_salts_join_unless_lookup_table_is_known_to_be_small(
    spark, monkeypatch, value_type, bound, salted
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_VALUES", bound)
    skewed_df = spark.range(40).selectExpr(
        "id", "CASE WHEN id < 30 THEN 1L WHEN id < 36 THEN 7L END AS key"
    )
    lookup_df = spark.range(2).selectExpr(
        "id AS key", f"cast(id + 10 AS {value_type}) AS value"
    )
    joined_df = skew.lookup_join(skewed_df, lookup_df, "key", "id", "left")
    assert ("salt#" in get_physical_plan(joined_df)) == salted
    assert joined_df.columns == ["key", "id", "value"]
    actual = Counter(map(tuple, joined_df.selectExpr("key", "int(value)").collect()))
    assert actual == {(1, 11): 30, (7, None): 6, (None, None): 4}


def test_connected_components_are_unchanged_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_VALUES", 0)
    edges = spark.range(5).selectExpr("id AS one", "id + 1 AS other")
    assert dict(connected_components(edges).collect()) == dict.fromkeys(range(1, 6), 0)


def test_jaccard_clusters_are_unchanged_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_VALUES", 0)
    texts = [
        " ".join(f"w{word}" for word in range(start, start + 104))
        for start in (0, 8, 16, 500)
    ]
    docs = make_documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    clusters = cluster_by_jaccard(docs, count_links=True).select(
        "doc_id", "component_id", "n_links"
    )
    assert sorted(clusters.collect()) == [(0, 0, 1), (1, 0, 2), (2, 0, 1), (3, 3, 0)]
