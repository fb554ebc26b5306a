"""A counting quotient filter (Pandey et al., 2017) with bulk build, read and merge operations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from clicksieve.llm.common.batches import expand_ranges


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints of ``bits`` bits each.

    The high ``quotient_bits`` of a fingerprint determine its home slot, and only the remainder is stored. Remainders
    with the same quotient form a sorted run, starting at the home slot or the next free slot. Counts above one are
    encoded in the slots after the remainder, least significant digit first. Three bitmaps mark the quotients that have
    a run, the slots that end a run, and the slots that hold a counter digit.
    """

    bits: int
    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter from sorted, distinct fingerprints, with at least as many home slots as fingerprints."""
        quotient_bits = min(len(fingerprints).bit_length(), bits - 1)
        remainder_bits = np.uint64(bits - quotient_bits)
        mask = np.uint64(2 ** int(remainder_bits) - 1)
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        extra_counts = (counts - 1).astype(np.uint64)
        num_digits = np.searchsorted(
            np.uint64(1) << np.arange(0, 64, remainder_bits, np.uint64),
            extra_counts,
            "right",
        )
        offsets = np.cumsum(1 + num_digits) - (1 + num_digits)
        positions = offsets + np.maximum.accumulate(quotients - offsets)

        occupied = np.zeros(2**quotient_bits, bool)
        num_slots = int((positions + num_digits).max(initial=-1)) + 1
        run_ends = np.zeros(num_slots, bool)
        is_digit = np.zeros(num_slots, bool)
        slots = np.zeros(num_slots, np.uint64)
        occupied[quotients] = True
        run_ends[(positions + num_digits)[np.diff(quotients, append=-1) != 0]] = True
        slots[positions] = fingerprints & mask
        entry_idx, digit_idx = expand_ranges(np.zeros_like(num_digits), num_digits)
        is_digit[positions[entry_idx] + 1 + digit_idx] = True
        slots[is_digit] = (
            extra_counts[entry_idx] >> (digit_idx.astype(np.uint64) * remainder_bits)
        ) & mask
        return cls(bits, quotient_bits, occupied, run_ends, is_digit, slots)

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size, summing their counts. Each is already ordered, so this merges sorted runs."""
        filters = list(filters)
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        return cls.from_sorted(
            fingerprints[group_starts],
            np.add.reduceat(counts, group_starts),
            filters[0].bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        remainder_bits = np.uint64(self.bits - self.quotient_bits)
        quotients, used_slots = _runs(self.occupied, self.run_ends)
        values = self.slots[used_slots]
        is_digit = self.is_digit[used_slots]
        fingerprints = (
            quotients[~is_digit].astype(np.uint64) << remainder_bits
        ) | values[~is_digit]
        entry_idx = (np.cumsum(~is_digit) - 1)[is_digit]
        digit_idx = np.flatnonzero(is_digit) - np.flatnonzero(~is_digit)[entry_idx] - 1
        counts = np.ones(len(fingerprints), np.int64)
        np.add.at(
            counts,
            entry_idx,
            (values[is_digit] << (digit_idx.astype(np.uint64) * remainder_bits)).astype(
                np.int64
            ),
        )
        return fingerprints, counts

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header followed by the bit-packed bitmaps and used slots."""
        values = (
            self.slots[_runs(self.occupied, self.run_ends)[1]]
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        payload = np.unpackbits(
            values, axis=1, count=self.bits - self.quotient_bits, bitorder="little"
        )
        packed = np.packbits(
            np.concatenate(
                [self.occupied, self.run_ends, self.is_digit, payload.ravel()]
            )
        )
        return (
            bytes([self.bits, self.quotient_bits])
            + len(self.slots).to_bytes(4)
            + packed.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits = data[0]
        quotient_bits = data[1]
        num_slots = int.from_bytes(data[2:6])
        bitstream = np.unpackbits(np.frombuffer(data, np.uint8, offset=6)).view(bool)
        occupied, run_ends, is_digit, payload = np.split(
            bitstream, 2**quotient_bits + num_slots * np.arange(3)
        )
        used_slots = _runs(occupied, run_ends)[1]
        remainder_bits = bits - quotient_bits
        padded = np.zeros((len(used_slots), 64), bool)
        padded[:, :remainder_bits] = payload[
            : len(used_slots) * remainder_bits
        ].reshape(len(used_slots), remainder_bits)
        slots = np.zeros(num_slots, np.uint64)
        slots[used_slots] = np.packbits(padded.ravel(), bitorder="little").view("<u8")
        return cls(
            bits,
            quotient_bits,
            occupied.copy(),
            run_ends.copy(),
            is_digit.copy(),
            slots,
        )


def merge_in_tiers(
    filters: Iterable[QuotientFilter], fan_in: int = 64
) -> QuotientFilter:
    """Merge filters in tiers of ``fan_in`` to limit memory use and the number of times a fingerprint is rewritten."""
    tiers: list[list[QuotientFilter]] = []
    for current in filters:
        for tier in tiers:
            tier.append(current)
            if len(tier) < fan_in:
                break
            current = QuotientFilter.merge(tier)
            tier.clear()
        else:
            tiers.append([current])
    return QuotientFilter.merge(qf for tier in tiers for qf in tier)


def _runs(occupied: np.ndarray, run_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the quotient and position of each used slot. The n-th occupied quotient maps to the n-th run end."""
    quotients = np.flatnonzero(occupied)
    ends = np.flatnonzero(run_ends)
    starts = np.maximum(quotients, np.append(0, ends + 1)[:-1])
    run_idx, used_slots = expand_ranges(starts, ends + 1 - starts)
    return quotients[run_idx], used_slots
