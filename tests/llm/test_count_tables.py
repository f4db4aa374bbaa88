"""Tables of counts: every size of count comes back, and keys that are not in a table give zero."""

import numpy as np
import pytest

from vendorsnap.llm.count_tables import CountTable, write_counts


@pytest.mark.parametrize("rows", [1, 3, 20_000])
def test_counts_of_every_size(tmp_path, rows):
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 64, 2 * rows, np.uint64))
    absent, keys = keys[::2], keys[1::2]
    n = rng.choice([1, 2, 255, 256, 1 << 40], len(keys))
    once = np.where(n == 1, 1, n // 2)
    parts, found = keys >> np.uint64(61), {}
    for part in np.unique(parts).tolist():
        here = parts == part
        found[part] = write_counts(str(tmp_path), part, 3, keys[here], [n[here], once[here]])
    table = CountTable(str(tmp_path), 3, {"n": 1, "once": 1}, found)
    asked = rng.permutation(len(keys))
    got = table.find(keys[asked])
    assert (got["n"] == n[asked]).all() and (got["once"] == once[asked]).all()
    assert not table.find(absent)["n"].any()
    assert not len(table.find(keys[:0])["n"])
