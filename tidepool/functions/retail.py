"""Purchase arithmetic and card masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masked cards keep only their last four characters after this prefix.
CARD_MASK_PREFIX = "XXXX-XXXX-XXXX-"


def mask_card(card: Column) -> Column:
    """Prefix plus the card's last four characters; null if shorter than 4."""
    return F.when(F.length(card) >= 4,
                  F.concat(F.lit(CARD_MASK_PREFIX), F.substring(card, -4, 4)))


def purchase_amount(price: Column, quantity: Column) -> Column:
    """price × quantity in double precision; a null operand counts as 0."""
    return F.coalesce(price, F.lit(0.0)) * F.coalesce(quantity, F.lit(0)).cast("double")


def reward_points(amount: Column) -> Column:
    """Whole points: the amount truncated toward zero, as a 64-bit integer."""
    return amount.cast("bigint")
