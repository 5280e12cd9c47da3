"""Kafka's default partitioner for keyed records, implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column, let

# The 32-bit MurmurHash2 multiplier and the seed used by Kafka producers.
_MULTIPLIER, _SEED = 0x5BD1E995, 0x9747B28C


def partition_for_key(key: ColumnOrName, num_partitions: int) -> Column:
    """Return MurmurHash2 of the key bytes, sign bit cleared, modulo the partition count. Return null for a null key."""
    return (
        let(as_column(key).cast("binary"), _murmur2).bitwiseAND(0x7FFFFFFF)
        % num_partitions
    )


def _murmur2(data: Column) -> Column:
    """Compute MurmurHash2, storing 32-bit values in longs so that multiplication cannot overflow."""
    length = F.length(data)
    aligned_length = length - length % 4

    def mix_block(acc: Column, offset: Column) -> Column:
        return _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(
                _xor_shift(_multiply_uint32(_read_uint32_le(data, offset)), 24)
            )
        )

    block_offsets = F.filter(
        F.sequence(F.lit(0), aligned_length, F.lit(4)),
        lambda offset: offset < aligned_length,
    )
    hash_value = F.aggregate(block_offsets, F.lit(_SEED).bitwiseXOR(length), mix_block)
    hash_value = F.when(aligned_length == length, hash_value).otherwise(
        _multiply_uint32(hash_value.bitwiseXOR(_read_uint32_le(data, aligned_length)))
    )
    return _xor_shift(_multiply_uint32(_xor_shift(hash_value, 13)), 15)


def _read_uint32_le(data: Column, offset: Column) -> Column:
    """Read up to four bytes at ``offset`` as a little-endian unsigned integer."""
    return F.conv(
        F.hex(F.concat(*(F.substring(data, offset + n, 1) for n in (4, 3, 2, 1)))),
        16,
        10,
    ).cast("long")


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return let(value, lambda x: x.bitwiseXOR(F.shiftright(x, bits)))
