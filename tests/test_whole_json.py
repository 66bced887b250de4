"""Only a text that is one whole JSON object in valid UTF-8 is a message. All values here are made up."""

import pytest

from claimflow.operators.articles import decode_articles

SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


@pytest.mark.parametrize(
    ("value", "valid"),
    [
        (b'{"title": "a", "content": "b"}', True),
        (b' {"title": "a"} \n', True),
        (b'{"title": "a"} trailing', False),
        (b'{"title": "a"}{"title": "b"}', False),
        (b'{"title": "a"}, {"title": "b"}', False),
        (b'{"title": "a\xff"}', False),
        (b"", False),
        (b"[1]", False),
    ],
)
def test_message_is_one_whole_object(spark, value, valid):
    row = decode_articles(spark.createDataFrame([(0, 1, None, bytearray(value))], SCHEMA)).first()
    assert row.valid is valid
    assert (row.title == "a") is valid
