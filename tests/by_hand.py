"""Date and row builders for test cases with hand-calculated results."""

from datetime import date, datetime, time


def make_date(month: int, day: int, year: int = 2024) -> date:
    return date(year, month, day)


def at(day: date | None) -> datetime | None:
    return day and datetime.combine(day, time(12))


def make_payment(
    payment_id,
    account_id,
    booked,
    cents,
    received=None,
    asked=None,
    settled=None,
    payee=None,
):
    value_date_key = asked and int(f"{asked:%Y%m%d}")
    return (
        payment_id,
        account_id,
        payee,
        at(booked),
        at(received or booked),
        value_date_key,
        settled,
        cents,
        "web",
    )


def order(order_key, price, order_date, priority):
    return order_key, None, None, price, at(order_date), priority


def line(order_key, ship_date):
    return order_key, *[None] * 9, at(ship_date)
