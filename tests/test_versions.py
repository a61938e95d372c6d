"""Versioned tables, and discussions recommended to people in one or several."""

import pytest
from atelier.sources.versions import publish_version, read_version


def test_readers_see_published_versions_only(spark, tmp_path):
    table = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_version(spark, table)
    assert publish_version(spark.range(3), table) == 1
    old = read_version(spark, table)
    spark.range(5).write.parquet(f"{table}/version-2")  # a writer that died before publishing
    assert read_version(spark, table).count() == 3
    assert publish_version(read_version(spark, table).where("id > 0"), table) == 3
    assert (old.count(), read_version(spark, table).count(), read_version(spark, table, 1).count()) == (3, 2, 3)
    with pytest.raises(FileNotFoundError):
        read_version(spark, table, 2)
