"""Holiday rules and the bitmasks that select them.

In a mask, bit value 1 marks Saturdays as non-business days, 2 marks Sundays, and each higher bit
selects one holiday rule. Bits below 2^28 are reserved for built-in rules; the rest are available
for custom rules.
"""

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.functions.columns import nested_literal, has_any_bits
from daywright.functions.dates import MONDAY, THURSDAY

SATURDAY_BIT = 1
SUNDAY_BIT = 2
WEEKEND_BITS = SATURDAY_BIT | SUNDAY_BIT
CUSTOM_BITS = tuple(1 << position for position in range(28, 63))

FIXED = "fixed"
SAT_TO_FRI = "sat_to_fri"
SUN_TO_MON = "sun_to_mon"
NTH_WEEKDAY = "nth_weekday"
LAST_WEEKDAY = "last_weekday"


@dataclass(frozen=True)
class HolidayRule:
    """An annual holiday rule that matches at most one date per year.

    ``fixed`` matches day ``dom`` of month ``m``. ``sat_to_fri`` matches the preceding Friday when
    that date is a Saturday, and ``sun_to_mon`` the following Monday when it is a Sunday.
    ``nth_weekday`` and ``last_weekday`` match the ``nth`` and last occurrence of weekday
    ``iso_dow`` (Monday = 1) in month ``m``.
    """

    rule_bit: int
    priority: int
    holiday_name: str
    kind: str | None
    m: int | None
    dom: int | None = None
    iso_dow: int | None = None
    nth: int | None = None

    @property
    def is_complete(self) -> bool:
        """Whether the kind is known and its fields are valid. Incomplete rules never match."""
        if self.m not in range(1, 13):
            return False
        if self.kind in (FIXED, SAT_TO_FRI, SUN_TO_MON):
            return self.dom in range(1, 32)
        if self.kind == NTH_WEEKDAY:
            return self.iso_dow in range(1, 8) and self.nth in range(1, 6)
        return self.kind == LAST_WEEKDAY and self.iso_dow in range(1, 8)


# US bank holidays (mask bit, priority, name, definition). The first match sets the holiday name.
BUILT_IN_RULES = (
    HolidayRule(4, 1, "New Year's Day", FIXED, m=1, dom=1),
    HolidayRule(8, 2, "New Year's Day", SAT_TO_FRI, m=1, dom=1),
    HolidayRule(16, 3, "New Year's Day", SUN_TO_MON, m=1, dom=1),
    HolidayRule(
        32, 4, "Martin Luther King Jr. Day", NTH_WEEKDAY, m=1, iso_dow=MONDAY, nth=3
    ),
    HolidayRule(64, 5, "Memorial Day", LAST_WEEKDAY, m=5, iso_dow=MONDAY),
    HolidayRule(128, 6, "Independence Day", FIXED, m=7, dom=4),
    HolidayRule(256, 7, "Independence Day", SAT_TO_FRI, m=7, dom=4),
    HolidayRule(512, 8, "Independence Day", SUN_TO_MON, m=7, dom=4),
    HolidayRule(1024, 9, "Labor Day", NTH_WEEKDAY, m=9, iso_dow=MONDAY, nth=1),
    HolidayRule(
        2048, 10, "Thanksgiving Day", NTH_WEEKDAY, m=11, iso_dow=THURSDAY, nth=4
    ),
    HolidayRule(8192, 11, "Christmas", FIXED, m=12, dom=25),
    HolidayRule(16384, 12, "Christmas", SAT_TO_FRI, m=12, dom=25),
    HolidayRule(32768, 13, "Christmas", SUN_TO_MON, m=12, dom=25),
    HolidayRule(33554432, 14, "Veterans Day", FIXED, m=11, dom=11),
    HolidayRule(67108864, 15, "Veterans Day", SAT_TO_FRI, m=11, dom=11),
    HolidayRule(134217728, 16, "Veterans Day", SUN_TO_MON, m=11, dom=11),
    HolidayRule(8388608, 17, "Presidents Day", NTH_WEEKDAY, m=2, iso_dow=MONDAY, nth=3),
    HolidayRule(16777216, 18, "Columbus Day", NTH_WEEKDAY, m=10, iso_dow=MONDAY, nth=2),
)


class RuleBook:
    """Holiday rules in precedence order: built-in rules first, then custom rules.

    Each rule uses a distinct bit of a 64-bit mask, so a rule book has at most 53 rules.
    It is treated as configuration and embedded in Spark plans as a literal.
    """

    def __init__(self, custom_rules: Iterable[HolidayRule] = ()):
        custom_rules = sorted(
            custom_rules, key=lambda rule: (rule.priority, rule.rule_bit)
        )
        bits = [rule.rule_bit for rule in custom_rules]
        if not set(bits) <= set(CUSTOM_BITS):
            raise ValueError(
                "the bit of a custom rule must be a power of two from 2^28 to 2^62"
            )
        if len(set(bits)) < len(bits):
            raise ValueError("two custom rules share a bit")
        self.rules = (*BUILT_IN_RULES, *custom_rules)
        self.custom_bits = sum(bits)
        self.rule_bits = sum(rule.rule_bit for rule in self.rules)
        self.known_bits = self.rule_bits | WEEKEND_BITS

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "RuleBook":
        """Load custom rules from a table with the fields of :class:`HolidayRule`.

        Rows whose ``rule_bit`` is not a valid custom bit are ignored.
        """
        bit = F.col("rule_bit")
        valid_df = rules_df.filter((bit >= CUSTOM_BITS[0]) & (F.bit_count(bit) == 1))
        valid_df = valid_df.select(*(field.name for field in fields(HolidayRule)))
        # One extra row is enough to guarantee a duplicate bit, which the constructor rejects.
        return cls(HolidayRule(*row) for row in valid_df.take(len(CUSTOM_BITS) + 1))

    def is_valid_mask(self, mask: Column) -> Column:
        """Return whether ``mask`` contains only known bits. Negative masks are always invalid."""
        return ~has_any_bits(mask, ~self.known_bits)

    def first_name(self, bits: Column) -> Column:
        """Return the holiday name of the first rule selected by ``bits``, or null if none is."""
        entries = [
            {"bit": rule.rule_bit, "name": rule.holiday_name} for rule in self.rules
        ]
        rules = nested_literal(entries, "array<struct<bit: bigint, name: string>>")
        matching_rules = F.filter(rules, lambda rule: has_any_bits(bits, rule["bit"]))
        return F.when(
            has_any_bits(bits, self.rule_bits), F.get(matching_rules, 0)["name"]
        )


BUILT_IN_RULE_BOOK = RuleBook()


@dataclass(frozen=True)
class Schedule:
    """A weekend and holiday bitmask, paired with the rule book that defines its bits."""

    mask: int
    book: RuleBook = BUILT_IN_RULE_BOOK

    def __post_init__(self):
        if self.mask < 0:
            raise ValueError(f"mask {self.mask} is negative")
        if unknown_bits := self.mask & ~self.book.known_bits:
            raise ValueError(
                f"mask {self.mask} has bits without a rule: {unknown_bits}"
            )

    @property
    def rules(self) -> tuple[HolidayRule, ...]:
        """The rules selected by the mask."""
        return tuple(rule for rule in self.book.rules if rule.rule_bit & self.mask)

    def with_custom_rules(self, rule_book: RuleBook) -> "Schedule":
        """Return a copy of this schedule that also enables every custom rule in ``rule_book``."""
        return Schedule(self.mask | rule_book.custom_bits, rule_book)


# Weekends and all ten bank holidays.
US_BANK = Schedule(260108287)
# Mask used by calendar version 01.00.00. It omits bit 128, so July 4 itself is a business day.
US_BANK_WITHOUT_JULY_4 = Schedule(260108159)
