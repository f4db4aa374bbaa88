"""Connected components of graphs whose outcome is known."""

import random

from vendorsnap.operators.components import component_labels


def test_long_paths_become_one_component(spark):
    """A path over 200 nodes in random order, a star of 99, and a node without edges."""
    ids = random.Random(1).sample(range(1 << 40), 300)
    path, star = ids[:200], ids[200:299]
    pairs = list(zip(path[:-1], path[1:], strict=True)) + [(a, star[0]) for a in star[1:]]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: min(part) for part in (path, star) for i in part if i != min(part)}
