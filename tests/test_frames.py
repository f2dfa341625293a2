"""Sensor frame decoding against hand-worked frames."""

import pytest

from telemetra.operators.parse import decode_sensor_frames

CASES = [
    ("y4QJxAIr", "GOOD", 2948, 25.0, 55.5),
    ("C7j92gPo", "ULTRA_LOW", 3000, -5.5, 100.0),
    ("SvAAAAAA", "LOW", 2800, 0.0, 0.0),
    ("jBx//wAB", "OK", 3100, 327.67, 0.1),
    ("//+AAP//", "GOOD", 16383, -327.68, 6553.5),
    ("y4QJxAIrAQ==", "GOOD", 2948, 25.0, 55.5),
    ("y4QJxAIrAQ", "GOOD", 2948, 25.0, 55.5),
    ("y4QJxAI=", None, None, None, None),
    ("y4QJ xAIr", None, None, None, None),
    ("y4QJxAI_", None, None, None, None),
    ("!!!", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
    ("y4QJxAIrA", None, None, None, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, data string")
    return {r["i"]: r for r in decode_sensor_frames(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_frame(decoded, i):
    _, status, mv, temp, hum = CASES[i]
    r = decoded[i]
    assert (r["battery_status"], r["battery_mv"]) == (status, mv)
    assert r["temperature"] == pytest.approx(temp) if temp is not None else r["temperature"] is None
    assert r["humidity"] == pytest.approx(hum) if hum is not None else r["humidity"] is None


def test_frames_round_trip(spark):
    import base64
    import random

    from hypothesis import given, settings
    from hypothesis import strategies as st

    names = ["ULTRA_LOW", "LOW", "OK", "GOOD"]
    field = st.tuples(st.integers(0, 3), st.integers(0, 0x3FFF), st.integers(-32768, 32767), st.integers(0, 65535),
                      st.binary(max_size=3))

    @settings(max_examples=1, deadline=None)
    @given(st.lists(field, min_size=50, max_size=200))
    def check(frames):
        rows = []
        pick = random.Random(7)
        for i, (status, mv, temp, hum, extra) in enumerate(frames):
            raw = ((status << 14) | mv).to_bytes(2, "big") + (temp & 0xFFFF).to_bytes(2, "big") + hum.to_bytes(2, "big")
            text = base64.b64encode(raw + extra).decode()
            if pick.random() < 0.3:
                text = text.rstrip("=")
            rows.append((i, text))
        out = {r["i"]: r for r in decode_sensor_frames(spark.createDataFrame(rows, "i int, data string")).collect()}
        for i, (status, mv, temp, hum, _) in enumerate(frames):
            r = out[i]
            assert (r["battery_status"], r["battery_mv"]) == (names[status], mv)
            assert r["temperature"] == pytest.approx(temp / 100.0) and r["humidity"] == pytest.approx(hum / 10.0)

    check()
