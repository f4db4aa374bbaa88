"""Storage helpers: fresh folders under the shared root, and checkpointed tables that keep their rows."""

import pytest

from vendorsnap.session import fresh_dir, materialize, storage_root


def test_fresh_dirs_are_new_and_under_the_root(spark):
    root = storage_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    stored = materialize(df)
    assert sorted(stored.collect()) == sorted(df.collect())


class Cluster:
    """A session as far as the storage root looks at it, on a cluster without a shared folder."""

    class conf:
        get = staticmethod(lambda name, default: default)

    class sparkContext:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)


def test_no_machine_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage_root(Cluster)
