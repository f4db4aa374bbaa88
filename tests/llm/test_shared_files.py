"""Files that tasks share: names of storage, and the number of parts of stored tables."""

import numpy as np

from vendorsnap.llm.shared_files import SortedTable, _columns, arrow_path, part_bits, sort_part


def test_paths_of_object_stores():
    assert arrow_path("s3a://bucket/run/x") == "s3://bucket/run/x"
    assert arrow_path("dbfs:/mnt/run") == "/dbfs/mnt/run"
    assert arrow_path("file:///tmp/run") == "file:///tmp/run"


def test_more_input_gives_more_parts(spark):
    small, large = spark.range(10, numPartitions=2), spark.range(10, numPartitions=100)
    assert 1 << part_bits(small) == 8 and 1 << part_bits(large) == 128


def test_files_of_a_large_table_are_opened_once(tmp_path):
    bits = 11
    keys = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for part, key in enumerate(keys):
        sort_part(str(tmp_path), part, np.array([key]), {"n": np.array([part], np.uint32)})
    table = SortedTable(str(tmp_path), bits, {"n": "uint32"}, dict.fromkeys(range(1 << bits), 1))
    opened = _columns.cache_info().misses
    for _ in range(2):
        found, values = table.find(keys)
        assert found.all() and (values["n"] == np.arange(1 << bits)).all()
    assert _columns.cache_info().misses - opened == 1 << bits
