"""Patched frame-of-reference (PFOR) compression for unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values is stored as offsets from its minimum, bit-packed at the width required by a given
percentile of those offsets. The high bits of values that do not fit are stored as exceptions. The binary layout
is as follows, with all integers little-endian:

==========  ====================================================================================================
header      the value count, and the size in bytes of each exception's high part
index       per block: its minimum, first bit plane and first exception; a final entry holds the end offsets
planes      per block, one 16-byte plane per bit of its width, lowest first, holding that bit of all 128 values
positions   per exception, one byte with its position within the block
high parts  per exception, the bits above the block's width
==========  ====================================================================================================
"""

from math import ceil

import numpy as np

from farelake.llm.batches import sizes_to_offsets

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype([("count", "<u8"), ("high_bytes", "u1")])
_INDEX_DTYPE = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


class Compressor:
    """Streaming PFOR encoder. At least ``percentile`` percent of each block's values fit without an exception."""

    def __init__(self, percentile: float = 90) -> None:
        if not 0 < percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")
        self.count = 0
        self._rank = ceil(BLOCK_SIZE * percentile / 100) - 1
        self._waiting = np.empty(0, np.uint32)
        self._packed: list[tuple[np.ndarray, ...]] = []

    def add(self, values: np.ndarray) -> None:
        self.count += len(values)
        values = np.concatenate([self._waiting, values], dtype=np.uint32)
        full_blocks, self._waiting = np.split(
            values, [len(values) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._packed.append(self._pack(full_blocks))

    def finish(self) -> bytes:
        """Serialize all values added so far, padding the last block by repeating its values."""
        last_block = self._pack(
            np.resize(self._waiting, BLOCK_SIZE if len(self._waiting) else 0)
        )
        minima, widths, exception_counts, planes, positions, high_parts = map(
            np.concatenate, zip(*self._packed, last_block)
        )
        index = np.rec.fromarrays(
            [
                np.append(minima, 0),
                sizes_to_offsets(widths),
                sizes_to_offsets(exception_counts),
            ],
            dtype=_INDEX_DTYPE,
        )
        high_dtype = np.min_scalar_type(high_parts.max(initial=0)).newbyteorder("<")
        header = np.array((self.count, high_dtype.itemsize), _HEADER_DTYPE)
        return b"".join(
            section.tobytes()
            for section in (
                header,
                index,
                planes,
                positions,
                high_parts.astype(high_dtype),
            )
        )

    def _pack(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each block's minimum, bit width and exception count, followed by the three data sections."""
        minima = values.reshape(-1, BLOCK_SIZE).min(axis=1)
        blocks = values.reshape(-1, BLOCK_SIZE) - minima[:, None]
        _, widths = np.frexp(np.partition(blocks, self._rank, axis=1)[:, self._rank])
        high_bits = blocks >> widths.astype(np.uint32)[:, None]
        exception_blocks, positions = np.divmod(
            np.flatnonzero(high_bits > 0), BLOCK_SIZE
        )

        plane_offsets = sizes_to_offsets(widths)
        planes = np.empty((widths.sum(), _PLANE_BYTES), np.uint8)
        for bit in range(widths.max(initial=0)):
            if bit % 8 == 0:
                byte = (blocks >> bit).astype(np.uint8)
            active_blocks = np.flatnonzero(widths > bit)
            planes[plane_offsets[active_blocks] + bit] = np.packbits(
                byte & (1 << bit % 8)
            ).reshape(-1, _PLANE_BYTES)[active_blocks]
        exception_counts = np.bincount(exception_blocks, minlength=len(blocks))
        return (
            minima,
            widths,
            exception_counts,
            planes,
            positions.astype(np.uint8),
            high_bits[exception_blocks, positions],
        )


class BufferReader:
    """Reads consecutive arrays from a buffer without copying."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self.rest = memoryview(buffer)

    def take(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        section = np.frombuffer(self.rest, dtype, count)
        self.rest = self.rest[section.nbytes :]
        return section


class CompressedBlocks:
    """Random-access view of PFOR data. Range reads use the index to decode only the blocks they need."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        reader = BufferReader(buffer)
        self._count, high_bytes = reader.take(_HEADER_DTYPE, 1).item()
        self.index = reader.take(_INDEX_DTYPE, -(-self._count // BLOCK_SIZE) + 1)
        _, n_planes, n_exceptions = self.index[-1].item()
        self._planes = reader.take("u1", n_planes * _PLANE_BYTES).reshape(
            -1, _PLANE_BYTES
        )
        self._positions = reader.take("u1", n_exceptions)
        self._high_parts = reader.take(f"<u{high_bytes}", n_exceptions)

    def __len__(self) -> int:
        return self._count

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        stop = self._count if stop is None else stop
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"{start} to {stop} is not within the {self._count} numbers"
            )
        index = self.index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        widths = np.diff(index["first_plane"])
        blocks = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
        for low_bit in range(0, widths.max(initial=0), 8):
            byte = np.zeros(blocks.size, np.uint8)
            for bit in range(8):
                active_blocks = np.flatnonzero(widths > low_bit + bit)
                plane = np.zeros((len(widths), _PLANE_BYTES), np.uint8)
                plane[active_blocks] = self._planes[
                    index["first_plane"][active_blocks] + low_bit + bit
                ]
                byte |= np.unpackbits(plane) * np.uint8(1 << bit)
            blocks |= byte.reshape(blocks.shape).astype(np.uint32) << low_bit
        exception_slice = slice(
            index["first_exception"][0], index["first_exception"][-1]
        )
        exception_blocks = np.repeat(
            np.arange(len(widths)), np.diff(index["first_exception"])
        )
        blocks[exception_blocks, self._positions[exception_slice]] |= (
            self._high_parts[exception_slice] << widths[exception_blocks]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
