"""Content hashes, version labels and HMAC tokens."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_LENGTH = 12
ROWS_DIGEST_KIND = "sha256-of-xxh64-record-hashes"

_HASH_LANES = 2
_SHA256_BLOCK_BYTES = 64
_HEX, _TEXT = b"\0", b"\1"


def version_from_digest(sha256: Column | str) -> Column:
    """Return the digest prefix used as the version label for archives and exports."""
    return F.substring(sha256, 1, VERSION_LENGTH)


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into a 64-digit hex digest that depends on every value but not on partitioning.

    SHA-256 is sequential, so it cannot be parallelized. Instead, each row gets 128 bits of xxHash,
    these are XORed together, and the result is hashed. This detects accidental changes, not tampering.
    ``columns`` must include a unique row position, which also makes the digest sensitive to row order.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = [*columns, *(F.isnull(name) for name in columns)]
    lanes = (F.bit_xor(F.xxhash64(F.lit(lane), *values)) for lane in range(_HASH_LANES))
    return F.sha2(
        F.concat_ws("|", *(part.cast("string") for part in (F.count("*"), *lanes))), 256
    )


def pack_digest(col_name: str) -> Column:
    """Encode a lowercase hex column as binary to halve its shuffle size. Other strings are tagged and kept in full."""
    text = F.col(col_name)
    raw_bytes = F.unhex(col_name)
    tagged_text = F.concat(F.lit(_TEXT), text.cast("binary"))
    return F.when(
        F.lower(F.hex(raw_bytes)) == text, F.concat(F.lit(_HEX), raw_bytes)
    ).otherwise(tagged_text)


def unpack_digest(col_name: str) -> Column:
    """Decode a column encoded by :func:`pack_digest`."""
    tag = F.substring(col_name, 1, 1)
    payload = F.substr(F.col(col_name), F.lit(2))
    return F.when(tag == F.lit(_HEX), F.lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA-256 (RFC 2104)."""
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK_BYTES else secret
    )
    block = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in block), bytes(byte ^ 0x5C for byte in block)


def hmac_sha256(text: Column, inner_pad: Column, outer_pad: Column) -> Column:
    """Return the hex-encoded HMAC of a string, or null for null input."""
    inner_digest = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner_digest), 256)
