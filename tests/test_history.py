"""The history of a table over several deliveries of made-up rows."""

from __future__ import annotations

from touchline.plans.history import TableHistory, keep_history
from touchline.sources.lake import Lake

DELIVERIES = [
    [(1, "a", None), (2, "b", 5), (3, "c", 7)],
    [(1, "a", None), (2, "b", 6), (4, "d", 1), (4, "d", 1)],
    [(1, "a", None), (2, "b", 5), (3, "c", 7), (4, "D", 1)],
]
EXPECTED = {
    (1, "a", None, 1, None), (2, "b", 5, 1, 1), (2, "b", 6, 2, 2), (2, "b", 5, 3, None), (3, "c", 7, 1, 1), (3, "c", 7, 3, None),
    (4, "d", 1, 2, 2), (4, "D", 1, 3, None),
}


def test_versions_and_lookups(spark, tmp_path):
    frames = [spark.createDataFrame(rows, "id bigint, name string, value bigint") for rows in DELIVERIES]
    lake = Lake(spark, str(tmp_path))
    versions = keep_history(lake, "things", frames)
    assert versions.columns == ["id", "name", "value", "valid_from", "valid_to"]
    assert sorted(map(tuple, versions.collect()), key=str) == sorted(EXPECTED, key=str)
    for k, rows in enumerate(DELIVERIES, 1):
        assert sorted(map(tuple, spark.table(f"things_as_of_{k}").collect()), key=str) == sorted(set(rows), key=str)

    history = TableHistory(Lake(spark, str(tmp_path)), "things")
    history.add(frames[2], 3)
    assert sorted(map(tuple, history.versions(3).collect()), key=str) == sorted(EXPECTED, key=str)


def test_empty_delivery_ends_every_version(spark, tmp_path):
    first = spark.createDataFrame([(1,)], "id bigint")
    found = keep_history(Lake(spark, str(tmp_path)), "emptied", [first, first.filter("false"), first]).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1), (1, 3, None)}
