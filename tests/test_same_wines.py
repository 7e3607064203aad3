"""Groups of samples that measure alike, against reference SQL and hand-made rows."""

import random
from oenolytics.operators.components import linked_groups


def test_long_chains_and_stars_are_one_group(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 600)] + [(700, 700)]
    found = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(201)] + [(i, 500) for i in range(500, 600)] + [(700, 700)]
