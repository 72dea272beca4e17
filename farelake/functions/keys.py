"""Deterministic content-hash keys that are stable across rebuilds and merges."""

from farelake.functions.numbers import float_text
from farelake.schemas import EVENT_FIELDS, EVENT_TYPES


def ride_id() -> str:
    """Return the MD5 hash of the seven raw event fields."""
    return _md5_concat(
        [
            float_text(name) if dtype == "double" else f"string({name})"
            for name, dtype in EVENT_TYPES.items()
        ]
    )


def location_id(longitude: str, latitude: str) -> str:
    """Return the MD5 hash of a point's coordinates."""
    return _md5_concat([float_text(longitude), float_text(latitude)])


def event_key() -> str:
    """Return a join key for any event, valid or not. Unlike the ride id, it distinguishes null and empty timestamps."""
    return f"unhex(sha2(to_json(struct({', '.join(EVENT_FIELDS)})), 256))"


def _md5_concat(exprs: list[str]) -> str:
    # concat_ws would skip a null together with its separator.
    coalesced = ", ".join(f"coalesce({expr}, '')" for expr in exprs)
    return f"md5(concat_ws('-', {coalesced}))"
