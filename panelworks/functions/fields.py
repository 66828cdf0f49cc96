"""Vectorized parsing of numbers and timestamps from Arrow batches of text fields, for use on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.functions.times import HOURS_PER_DAY

# Minimum and maximum allowed byte at each position of a timestamp string.
_LEAST_TIME, _GREATEST_TIME = np.frombuffer(
    b"0000-00-00 00:00:009999-19-39 29:59:59", np.uint8
).reshape(2, -1, 1)


def _bytes_and_offsets(fields: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated field bytes and the zero-based field offsets."""
    _, offset_buffer, data_buffer = fields.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(fields) + 1, 4 * fields.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def parse_numbers(fields: pa.BinaryArray, decimal_sep: str = ".") -> pa.DoubleArray:
    """Parse each field with the same rules as ``parse_number``. ``decimal_sep`` must be one ASCII character."""
    data, offsets = _bytes_and_offsets(fields)
    lengths = np.diff(offsets)
    nondigits = np.flatnonzero(data - np.uint8(ord("0")) > 9)
    chars = data[nondigits]
    row_ids = (
        np.arange(len(fields), dtype=np.int32)
        .repeat(lengths)[nondigits]
        .astype(np.intp)
    )
    starts = offsets[row_ids]
    is_sign = (chars == ord("-")) & (nondigits == starts)
    is_separator = (chars == ord(decimal_sep)) & (
        nondigits > starts + (data[starts] == ord("-"))
    )
    # A leading minus is the only non-digit allowed before the decimal separator; only digits may follow it.
    is_separator[1:] &= (row_ids[1:] != row_ids[:-1]) | is_sign[:-1]
    is_valid = lengths > 0
    is_valid[
        row_ids[~(is_sign | is_separator) | (nondigits + 1 == offsets[1:][row_ids])]
    ] = False

    normalized = data.copy()
    normalized[nondigits[is_separator]] = ord(".")
    buffers = [
        pa.py_buffer(array)
        for array in (np.packbits(is_valid, bitorder="little"), offsets, normalized)
    ]
    return pa.Array.from_buffers(pa.binary(), len(fields), buffers).cast(pa.float64())


def parse_hour_steps(fields: pa.BinaryArray) -> pa.Int64Array:
    """Parse each field into hours since the epoch, equivalent to ``parse_time`` followed by ``hour_step``."""
    has_valid_length = pc.equal(pc.binary_length(fields), len(_LEAST_TIME)).fill_null(
        False
    )
    chars = (
        _bytes_and_offsets(fields.filter(has_valid_length))[0]
        .reshape(-1, len(_LEAST_TIME))
        .T.copy()
    )
    century, year, month, day, hour = (
        10 * chars[pos].astype(np.int64) + chars[pos + 1] - 11 * ord("0")
        for pos in (0, 2, 5, 8, 11)
    )
    year += 100 * century
    months = np.datetime64("0000-01") + (12 * year + month - 1)
    start, end = (
        boundary.astype("datetime64[D]").astype(np.int64)
        for boundary in (months, months + 1)
    )
    matches_format = ((chars >= _LEAST_TIME) & (chars <= _GREATEST_TIME)).all(0)
    in_range = (
        (year > 0)
        & (month > 0)
        & (month <= 12)
        & (day > 0)
        & (start + day <= end)
        & (hour < HOURS_PER_DAY)
    )

    steps = np.zeros(len(fields), np.int64)
    is_valid = np.zeros(len(fields), bool)
    idx = np.flatnonzero(has_valid_length)
    steps[idx], is_valid[idx] = (
        start + day - 1
    ) * HOURS_PER_DAY + hour, matches_format & in_range
    return pa.array(steps, mask=~is_valid)
