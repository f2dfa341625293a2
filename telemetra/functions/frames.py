"""Decoding of the six-byte environment sensor frame carried as base64 in ``data``.

Big-endian words: bytes 0-1 hold the battery status (top two bits) and battery
millivolts (low 14 bits), bytes 2-3 the signed temperature in hundredths of a
degree, bytes 4-5 the unsigned relative humidity in tenths of a percent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet, padding optional, no white space or URL-safe characters.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?$"

# Battery status names for the top two bits of the first word, 0 to 3.
BATTERY_STATUS = ("ULTRA_LOW", "LOW", "OK", "GOOD")


def frame_bytes(data: Column) -> Column:
    """First six bytes as 12 hex digits, or null when data is not a valid frame."""
    raw = F.when(data.rlike(STRICT_BASE64), F.try_to_binary(data, F.lit("base64")))
    return F.when(F.length(raw) >= 6, F.hex(F.substring(raw, 1, 6)))


def _word(hex12: Column, index: int) -> Column:
    return F.conv(F.substring(hex12, index * 4 + 1, 4), 16, 10).cast("int")


def decode_frame(h: Column) -> dict[str, Column]:
    """battery_mv, battery_status, temperature and humidity from the hex of frame_bytes."""
    w0 = _word(h, 0)
    w1 = _word(h, 1)
    w2 = _word(h, 2)
    status = F.element_at(F.array(*[F.lit(s) for s in BATTERY_STATUS]), F.shiftright(w0, 14) + 1)
    signed = F.when(w1 >= 32768, w1 - 65536).otherwise(w1)
    return {
        "battery_mv": F.when(h.isNotNull(), w0.bitwiseAND(F.lit(0x3FFF))).cast("int"),
        "battery_status": F.when(h.isNotNull(), status),
        "temperature": F.when(h.isNotNull(), signed.cast("double") / F.lit(100.0)),
        "humidity": F.when(h.isNotNull(), w2.cast("double") / F.lit(10.0)),
    }
