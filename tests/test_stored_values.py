"""Values that storage or a text format could change, on rows made up for the tests."""

from quay.plans import docs, messages


def test_json_texts_that_utf8_or_json_cannot_hold():
    assert docs.bulk_source(r'{"_id": 1, "t": "\ud800é"}') == r'{"t":"\ud800é"}'
    assert docs.bulk_source("[" * 100_000) is None
    assert messages.decode_nested('{"device": "d", "body": "NaN"}') == ("d", '"NaN"', 0)
    assert messages.decode_nested(r'{"device": "\ud800", "body": 1}') == ("?", "1", 0)
