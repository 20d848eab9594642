"""Pipeline run configuration."""

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

from martwright.functions.dates import parse_date_range, utc_now
from martwright.functions.keys import KEY_DELIMITER

HIGH_DISCOUNT = Decimal("0.30")
HIGH_SHIPPING_SHARE = Decimal("0.10")


@dataclass(frozen=True)
class Settings:
    """Run parameters, validated for consistency on creation.

    Attributes:
        as_of: Run timestamp in UTC, used for ``load_ts`` and as the current time in checks.
        raw_loaded_at: Extraction time of the raw tables, if earlier than this run. Only
            deliveries after this time are merged on top of them.
        start_date: First day of the daily revenue mart.
        end_date: Last day of the daily revenue mart.
        tier_high_value: Minimum lifetime spend for the high-value customer tier.
        tier_medium_value: Minimum lifetime spend for the medium-value customer tier.
        flag_discount_threshold: A discount above this fraction flags an order.
        flag_shipping_pct: Shipping above this fraction of the amount flags an order.
        sk_delimiter: Delimiter between the fields of a composite surrogate key.
    """

    as_of: datetime = field(default_factory=utc_now)
    raw_loaded_at: datetime | None = None
    start_date: date = date(2024, 1, 1)
    end_date: date = date(2024, 12, 31)
    tier_high_value: Decimal = Decimal(1000)
    tier_medium_value: Decimal = Decimal(500)
    flag_discount_threshold: Decimal = HIGH_DISCOUNT
    flag_shipping_pct: Decimal = HIGH_SHIPPING_SHARE
    sk_delimiter: str = KEY_DELIMITER

    def __post_init__(self) -> None:
        parse_date_range(self.start_date, self.end_date)
        if self.tier_medium_value > self.tier_high_value:
            raise ValueError(
                f"the medium tier ({self.tier_medium_value}) starts above "
                f"the high tier ({self.tier_high_value})"
            )
