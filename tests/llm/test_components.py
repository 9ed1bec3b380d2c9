import random

import pytest

from epipanel.llm.components import components


@pytest.mark.parametrize("links_a_task", [40, 1_000_000])
def test_equals_search_by_hand(spark, tmp_path, links_a_task):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    links += [(1000 + k, 1001 + k) for k in range(60)] + [(2000, 2100 + k) for k in range(50)] + [(7, 7)]
    label = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    table = spark.createDataFrame(links, "a long, b long").repartition(5)
    got = [tuple(r) for r in components(table, str(tmp_path), links_a_task).collect()]
    assert sorted(got) == sorted(label.items())


def test_without_links(spark, tmp_path):
    assert components(spark.createDataFrame([], "a long, b long"), str(tmp_path)).count() == 0
