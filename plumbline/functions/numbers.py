"""Rates, rounding and deterministic sampling."""

from __future__ import annotations

from pyspark.sql.types import DataType, DoubleType, FloatType

from plumbline.functions.sql import literal

MEASURE_PLACES = 2
RATIO_PLACES = 4
RATE_PLACES = 6
_NOISE_PLACES = 9


def round_half_up(value: str, scale: int) -> str:
    """Round ties away from zero. NaN and infinities are unchanged.

    Rounding to nine decimal places first removes floating-point noise, so a mean that falls
    exactly on a tie rounds the same way regardless of summation order.
    """
    return f"round(round({value}, {_NOISE_PLACES}), {scale})"


def share(numerator: str, denominator: str) -> str:
    """Divide, treating a null numerator as zero. Return null for a zero or null denominator."""
    return f"try_divide(coalesce({numerator}, 0), {denominator})"


def within_tolerance(failure_rate: str, mostly: str) -> str:
    """Check that the pass rate is at least ``mostly``. A null rate (e.g. empty input) fails."""
    return f"coalesce({failure_rate} <= 1D - {mostly}, FALSE)"


def to_percent(rate: str) -> str:
    """Convert a rate to a percentage rounded to two decimal places."""
    return round_half_up(f"({rate}) * 100", MEASURE_PLACES)


def format_fixed(value: str, scale: int) -> str:
    """Format a number with exactly ``scale`` decimals, rounding half up and preserving nulls."""
    decimal_value = f"round(try_cast({value} AS decimal(36, {_NOISE_PLACES})), {scale})"
    return f"coalesce(string({decimal_value}), string({value}))"


def format_percent(rate: str) -> str:
    """Format a rate as a percentage such as ``15.20%``, preserving nulls."""
    return f"concat({format_fixed(f'({rate}) * 100', MEASURE_PLACES)}, '%')"


def is_floating(data_type: DataType) -> bool:
    """Check whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, (FloatType, DoubleType))


def is_missing(value: str, data_type: DataType) -> str:
    """Check whether ``value`` is null or NaN."""
    return (
        f"({value} IS NULL OR isnan({value}))"
        if is_floating(data_type)
        else f"{value} IS NULL"
    )


def is_finite(value: str) -> str:
    """Check whether ``value`` is neither NaN nor infinite, preserving nulls."""
    return f"(abs({value}) < double('inf'))"


def is_sampled(key: str, probability: float, seed: str) -> str:
    """Check whether a row is in the sample, based only on a hash of its key and the seed.

    Unlike ``rand()``, the result is deterministic across task retries and repartitioning.
    """
    uniform = f"shiftrightunsigned(xxhash64({literal(seed)}, {key}), 11) / pow(2, 53)"
    return f"({uniform} < {literal(float(probability))})"
