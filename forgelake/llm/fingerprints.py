"""Document fingerprinting and containment scoring based on content-defined chunking.

A rolling gear hash selects the chunk boundaries, so an insertion or deletion changes only the nearby chunks. The
chunking is *normalized* (Xia et al., "FastCDC", 2016): the boundary condition is stricter before the target size and
looser after it, which keeps chunks close to that size. A fingerprint is the set of a text's chunks, each packed into a
long as a 48-bit digest and a 16-bit length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from forgelake.llm.texts import counts_to_offsets, apply_text_kernel, encode_utf8

# The 16-bit hash shifts one bit per byte, so it depends on the last 16 bytes. Only the final chunk can be shorter.
_WINDOW_BYTES = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_LENGTH_MASK = 0xFFFF


def fingerprint(text: Column | str = "text", chunk_bytes: int = 32) -> Column:
    """Return the sorted, distinct chunk hashes of the full text as an array of longs.

    ``chunk_bytes`` is the target chunk size. Identical texts have identical fingerprints, and null or empty text has
    an empty fingerprint.
    """
    if chunk_bytes not in [2**bits for bits in range(5, 13)]:
        raise ValueError("chunk_bytes must be a power of two from 32 to 4096")

    def fingerprint_batch(texts: pa.Array) -> dict[str, pa.Array]:
        hashes = [
            np.unique(
                np.array(
                    [xxh3_64_intdigest(c) & ~_LENGTH_MASK | len(c) for c in doc],
                    np.uint64,
                ).view(np.int64)
            )
            for doc in chunks(texts, chunk_bytes)
        ]
        return {
            "chunks": pa.ListArray.from_arrays(
                counts_to_offsets([len(h) for h in hashes]), np.concatenate(hashes)
            )
        }

    return apply_text_kernel(fingerprint_batch, "chunks array<long>", text)["chunks"]


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the length-weighted fraction (0 to 1) of the chunks in fingerprint ``inner`` that are also in ``outer``.

    An empty ``inner`` scores 1 if ``outer`` is also empty, and 0 otherwise.
    """
    fraction = try_divide(
        _total_chunk_bytes(array_intersect(inner, outer)), _total_chunk_bytes(inner)
    )
    return coalesce(fraction, (size(outer) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return lower(
        array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
    )


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield the content-defined chunks of each text, in order."""
    data, offsets = encode_utf8(texts)
    hashes = _gear_hashes(data)
    strict_cuts, loose_cuts = (
        (hashes < factor * 2**16 // (2 * chunk_bytes)).tobytes() for factor in (1, 4)
    )
    min_size = max(_WINDOW_BYTES, chunk_bytes // 4)
    max_size = 8 * chunk_bytes
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text_chunks = []
        while start < end:
            boundary = (
                strict_cuts.find(1, start + min_size - 1, start + chunk_bytes) + 1
                or loose_cuts.find(1, start + chunk_bytes, start + max_size) + 1
                or start + max_size
            )
            text_chunks.append(data[start : boundary if boundary < end else end])
            start = boundary
        yield text_chunks


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every offset, vectorized by doubling the window on each pass."""
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    window_size = 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _total_chunk_bytes(chunks: Column | str) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )
