import random
from itertools import pairwise

from cardrisk.operators import joins
from cardrisk.operators.components import connected_components
from cardrisk.operators.rings import find_account_rings
from cardrisk.schema import ACCOUNTS
from cardrisk.sources.tables import create_literal_df
from tests.builders import make_df, make_transaction
from tests.comparing import assert_rows_equal


def reference_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in component_by_node.items()]


def test_connected_components_match_reference_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    rng = random.Random(2)
    chain_edges = [*pairwise(range(-200, 0)), *pairwise(rng.sample(range(200), 200))]
    star_edges = [(1500, node) for node in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (9000, 9000)]
    actual = connected_components(create_literal_df(spark, edges, "a long, b long"))
    assert_rows_equal(actual, reference_connected_components(edges))


def test_accounts_are_linked_only_by_shared_wrong_details(spark):
    stored_cvvs = [(1, 100), (2, None), (4, 555), (5, 100), (6, 100)]
    attempted_cvvs = [
        (1, 555),
        (2, 555),
        (2, 666),
        (3, 666),
        (4, 555),
        (5, None),
        (6, None),
        (None, 555),
    ]
    accounts = make_df(
        spark,
        [make_transaction(0, account_number=a, cvv=c) for a, c in stored_cvvs],
        ACCOUNTS,
    )
    rows = [
        make_transaction(n, account_number=a, cvv=c)
        for n, (a, c) in enumerate(attempted_cvvs)
    ]
    assert_rows_equal(
        find_account_rings(make_df(spark, rows), accounts),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)],
    )
