from __future__ import annotations

from roadcast.operators.components import connected_components


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(k, k + 1) for k in range(100, 140)] + [(1, k) for k in range(2, 60)] + [(5, 5), (None, 3), (900, 899)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 1 for k in range(1, 60)}, 899: 899, 900: 899}
