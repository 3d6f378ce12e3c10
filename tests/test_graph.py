"""Connected components of links made up for the test."""

from campus_lake.operators.graph import linked_components


def test_long_chain_and_lone_nodes(spark):
    chain = [(i, i + 1) for i in range(500)]
    links = chain[::2] + [(b, a) for a, b in chain[1::2]] + [(900, 901), (950, 950), (None, 3)]
    got = dict(linked_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(501)} | {900: 900, 901: 900, 950: 950}


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long")).count() == 0
