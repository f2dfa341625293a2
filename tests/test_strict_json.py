"""A message is one JSON value: text after it makes the message unreadable."""

import pytest

from telemetra.functions.json_parse import not_one_json_value
from telemetra.operators.parse import parse_envelope
from telemetra.sources.topics import read_parsed_events
from tests.helpers import envelope, messages

# Made-up damage to a message.
TAILS = [" junk", "}", "]", ', {"a": 1}', ', "b": 2', "] ["]


def test_text_after_the_value(spark):
    whole = ['{"a": [1]}', " [1, 2] ", "42", '"x]"', "null", "", None]
    df = spark.createDataFrame([(v,) for v in whole + ['{"a": 1}' + t for t in TAILS]], "v string")
    assert [r[0] for r in df.select(not_one_json_value(df.v)).collect()] == [False] * len(whole) + [True] * len(TAILS)


@pytest.mark.parametrize("tail", ["", *TAILS])
def test_readers_reject_it(spark, tail):
    value = envelope(payload="{}") + tail
    assert parse_envelope(messages(spark, [value])).first().parse_error == ("PARSE_FAILED" if tail else None)
    events, aside = read_parsed_events(messages(spark, [value], "sensor.parsed"))
    assert (events.count(), aside.count()) == ((0, 1) if tail else (1, 0))
