"""Money and points expressions: product classes, rates, units and compounding."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product-class labels, checked in this order with a case-sensitive substring match.
MORTGAGE, CONSUMER, AUTO, OTHER = "mortgage", "consumer", "auto", "other"
CLASS_PATTERNS = (("Hipotecario", MORTGAGE), ("Consumo", CONSUMER), ("Automotriz", AUTO))

RATE_TYPE = "decimal(4,3)"
BIGINT_MAX = 2**63 - 1


@dataclass(frozen=True)
class LoyaltyRates:
    """Loyalty policy: unit size, base points, tier bonuses and inclusive ceilings."""

    unit: int = 100_000
    base_points: int = 1_200
    bonus_low: int = 100
    bonus_mid: int = 300
    bonus_high: int = 550
    ceiling_low: int = 1_000_000
    ceiling_mid: int = 3_000_000
    bonus_type: str = "Trabajadores independientes"


@dataclass(frozen=True)
class DeferralRates:
    """Monthly deferral rates by product class; mortgages get theirs only for two installments."""

    mortgage: str = "0.005"
    mortgage_installments: int = 2
    consumer: str = "0.01"
    auto: str = "0.02"
    other: str = "0"


def credit_class(label: Column) -> Column:
    """Class of a product label; the first matching pattern wins, NULL is 'other'."""
    expr = F.lit(OTHER)
    for pattern, name in reversed(CLASS_PATTERNS):
        expr = F.when(label.contains(pattern), F.lit(name)).otherwise(expr)
    return F.when(label.isNull(), F.lit(OTHER)).otherwise(expr)


def deferral_rate(clase: Column, installments: Column, rates: DeferralRates = DeferralRates()) -> Column:
    """Monthly rate as decimal(4,3) from the product class and the installments requested."""
    def dec(v: str) -> Column:
        return F.lit(Decimal(v)).cast(RATE_TYPE)

    return (
        F.when((clase == MORTGAGE) & (installments == rates.mortgage_installments), dec(rates.mortgage))
        .when(clase == CONSUMER, dec(rates.consumer))
        .when(clase == AUTO, dec(rates.auto))
        .otherwise(dec(rates.other))
    )


def units_of(total: Column, unit: int) -> Column:
    """Whole units in a total, ``floor(total / unit)``, taken on the sum and never per loan."""
    whole = total.cast("bigint")
    return F.call_function("div", whole - F.pmod(whole, F.lit(unit)), F.lit(unit)).cast("bigint")


# Exact compounding: 1 + r is the fraction a/b in lowest terms, so V * (1 + r) ** i equals
# V * a ** i / b ** i. These are the rates the deferral uses.
RATE_FRACTIONS = {"0.005": (201, 200), "0.010": (101, 100), "0.020": (51, 50), "0.000": (1, 1)}
# Amounts below this bound keep V * a ** i under 10**38 (decimal(38,0)) up to the step counts
# below, and any bigint does up to ANY_AMOUNT_STEPS.
EXACT_MAX_VALUE = 10**13
EXACT_MAX_STEPS = {"0.005": 10, "0.010": 12, "0.020": 14}
ANY_AMOUNT_STEPS = 8


def _power_of(base: int, steps: Column, max_steps: int) -> Column:
    """``base ** steps`` as decimal(38,0) for 0 <= steps <= max_steps, looked up in a literal array."""
    whole = "decimal(38,0)"
    if base == 1:
        return F.lit(1).cast(whole)
    powers = F.array(*[F.lit(Decimal(base**i)).cast(whole) for i in range(max_steps + 1)])
    return F.try_element_at(powers, F.greatest(steps, F.lit(0)) + F.lit(1))


def _compound_whole(value: Column, rate: Column, steps: Column) -> Column:
    """Exact ``round(value * (1 + rate) ** steps)`` on whole numbers; NULL for a rate not in the table."""
    rate_text = rate.cast(RATE_TYPE).cast("string")
    whole = "decimal(38,0)"
    grow, base = F.lit(None).cast(whole), F.lit(None).cast(whole)
    for text, (num, den) in RATE_FRACTIONS.items():
        limit = EXACT_MAX_STEPS.get(text, 0)
        grow = F.when(rate_text == text, _power_of(num, steps, limit)).otherwise(grow)
        base = F.when(rate_text == text, _power_of(den, steps, limit)).otherwise(base)
    magnitude = F.abs(value).cast(whole)
    numerator = (magnitude * grow).cast(whole)
    remainder = F.pmod(numerator, base)
    quotient = (numerator - remainder) / base
    rounded = quotient + F.when(remainder * 2 >= base, F.lit(1)).otherwise(F.lit(0))
    return F.when(value < 0, -rounded).otherwise(rounded).try_cast("bigint")


def whole_number_range(value: Column, rate: Column, steps: Column) -> Column:
    """Whether ``compound`` is exact for these steps and its result surely fits a bigint."""
    limit = F.lit(-1)
    for text, most in EXACT_MAX_STEPS.items():
        limit = F.when(rate.cast(RATE_TYPE).cast("string") == text, F.lit(most)).otherwise(limit)
    return value.isNull() | (steps <= 0) | (rate == 0) | ((steps <= limit) & value.between(1 - EXACT_MAX_VALUE, EXACT_MAX_VALUE - 1))


def compound(value: Column, rate: Column, steps: Column) -> Column:
    """``round(value * (1 + rate) ** steps)`` in exact arithmetic, halves away from zero.

    The carried value is never rounded to pesos; only the result is. This is
    exact for the deferral rates in ``whole_number_range``, and for any bigint
    up to ANY_AMOUNT_STEPS steps. It is NULL elsewhere, where
    ``compound_exact`` has to be used, and where the result is no bigint.
    """
    exact = whole_number_range(value, rate, steps) | (steps <= ANY_AMOUNT_STEPS)
    return F.when((steps <= 0) | (rate == 0), value).when(exact, _compound_whole(value, rate, steps))


def compound_exact(value: int | None, rate: str, steps: int) -> int | None:
    """Plain-Python exact compounding with the same rounding, for any amount and number of steps."""
    if value is None:
        return None
    exact = Fraction(value) * (1 + Fraction(rate)) ** max(steps, 0)
    return _nearest(exact.numerator, exact.denominator)


def compound_each(value: int, rate: str, steps: int) -> list[int] | None:
    """``compound_exact`` for each step from 1 to ``steps``, or None if an amount does not fit a bigint."""
    factor = 1 + Fraction(rate)
    above, below, amounts = value, 1, []
    for _ in range(steps):
        above, below = above * factor.numerator, below * factor.denominator
        amounts.append(_nearest(above, below))
        if not -BIGINT_MAX - 1 <= amounts[-1] <= BIGINT_MAX:
            return None
        if not value:
            return [0] * steps
    return amounts


def _nearest(above: int, below: int) -> int:
    whole, rest = divmod(abs(above), below)
    whole += 2 * rest >= below
    return whole if above >= 0 else -whole
