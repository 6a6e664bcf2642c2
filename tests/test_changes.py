"""Change feeds: what they hold, and copies brought up to date with them."""

import pytest

from marketlake.plans import changes

COLUMNS = "k string, j int, price double, note string"
OLD = [("a", 1, 1.0, "x"), ("b", 1, float("nan"), None), (None, 2, 3.0, "n"), ("gone", None, 1.0, "x"), ("c", 1, 2.0, None)]
NEW = [("a", 1, 1.5, "x"), ("b", 1, float("nan"), None), (None, 2, 3.0, None), ("new", None, 1.0, "x"), ("c", 1, 2.0, None)]


@pytest.fixture
def versions(spark):
    return [spark.createDataFrame(rows, COLUMNS) for rows in (OLD, NEW)]


def test_feed_holds_inserts_updates_and_deletes(spark, versions, tmp_path):
    feed = changes.capture_changes(spark, *versions, f"{tmp_path}/feed", ["k", "j"])
    assert {tuple(r) for r in feed.collect()} == {
        ("update", "a", 1, 1.5, "x"), ("update", None, 2, 3.0, None), ("insert", "new", None, 1.0, "x"), ("delete", "gone", None, 1.0, "x")}


def test_copy_equals_the_new_version_also_after_a_second_time(spark, versions, tmp_path):
    old, new = versions
    feed = changes.capture_changes(spark, old, new, f"{tmp_path}/feed", ["k", "j"])
    old.write.parquet(f"{tmp_path}/copy")
    assert changes.differing_rows(old, new) == 6
    for _ in range(2):
        assert changes.differing_rows(changes.update_copy(spark, f"{tmp_path}/copy", feed, ["k", "j"]), new) == 0


def test_equal_versions_have_no_changes(spark, versions, tmp_path):
    assert changes.capture_changes(spark, versions[0], versions[0], f"{tmp_path}/feed", ["k", "j"]).isEmpty()
