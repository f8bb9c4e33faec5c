"""Small made-up documents that the tests of this folder share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, root long"


@pytest.fixture()
def documents(spark):
    """A function from (doc_id, text) pairs to a documents table, with columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", None if i is None or i % 3 == 0 else f"s{i % 3}", 0, 7, 7) for i, t in rows], SCHEMA)

    return make


@pytest.fixture()
def prose():
    """A function that makes up a text of ``n`` words."""
    def make(n, seed):
        r = random.Random(seed)
        return " ".join(r.choice("alder birch cedar elm fir oak pine rowan willow yew ash beech".split()) + str(r.randrange(40)) for _ in range(n))

    return make
