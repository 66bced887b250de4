"""Corrections of earlier answers, spelling variants, telling terms and repeated lemma forms, by hand. All rows are made up."""

import math

import pytest
from claimflow.operators.text import with_bigrams

HISTORY = "query string, seq int, rating string, valid_from int, valid_to int"


@pytest.mark.parametrize("extra", [0, 10_000])
def test_a_repeated_form_has_one_lemma(spark, extra):
    forms = [("cells", "cellule"), ("cells", "cell"), *((f"form{k}", f"lemma{k}") for k in range(extra))]
    row = with_bigrams(spark.createDataFrame([("cells move today",)], "content string"), spark.createDataFrame(forms, "form string, lemma string")).first()
    assert row.bigrams == ["cell move", "move today"]
