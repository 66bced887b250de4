"""Bigrams don't depend on how the lemma dictionary is applied."""

import pytest

from claimflow.operators.text import with_bigrams


@pytest.mark.parametrize("extra", [None, 0, 10_000])
def test_repeated_content_with_any_dictionary_size(spark, extra):
    forms = [] if extra is None else [("cells", "cell"), *((f"form{k}", f"lemma{k}") for k in range(extra))]
    forms = spark.createDataFrame(forms, "form string, lemma string")
    rows = spark.createDataFrame([(1, "cells died today"), (2, "cells died today"), (3, "")], "id int, content string")
    got = {r.id: r.bigrams for r in with_bigrams(rows, forms).collect()}
    first = "cells" if extra is None else "cell"
    assert got == {1: [f"{first} died", "died today"], 2: [f"{first} died", "died today"], 3: []}
