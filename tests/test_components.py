import random

from starloom.operators.components import connected_components


def test_labels_are_the_smallest_id_of_each_component(spark):
    rng = random.Random(5)
    edges = [(i, f"p{i // 2}") for i in range(40)] + [(i, f"q{(i + 1) // 2}") for i in range(40)]
    edges += [(rng.randint(100, 160), f"t{rng.randint(0, 50)}") for _ in range(80)]
    root = {i: i for i, _ in edges}
    for _ in edges:
        for token in {t for _, t in edges}:
            held = [i for i, t in edges if t == token]
            low = min(root[i] for i in held)
            root.update(dict.fromkeys(held, low))
    got = connected_components(spark.createDataFrame(edges, "id int, token string")).collect()
    assert {r.id: r.label for r in got} == root
    assert connected_components(spark.createDataFrame([], "id int, token string")).count() == 0
