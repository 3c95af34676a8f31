"""Generate a small source dataset with nulls, duplicates and extreme or malformed values in every column.

All data is synthetic, including the corrupted text and email addresses.
"""

import random
from collections.abc import Callable, Mapping, Sequence

from starwright.campaign.feeds import CONTACTS
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources.feeds import Feed
from tests.rows import (
    append_archived_lines,
    append_received_file,
    append_staging_rows,
    call,
    item,
    nightly_load_time,
    order,
)

TEXTS = [
    None,
    "",
    "  ",
    " padded ",
    "tab\t",
    "\u00a0",
    'say "hi"',
    '"',
    '""',
    "a,b;c",
    "back\\slash\\",
    "two\nlines",
    "cr\r",
    "crlf\r\nend",
    "#hash",
    "null",
    "\U0001f600",
    "～",
    "ÑANDÚ",
    "x" * 300,
]
IDS = [None, "", " ", " 7 ", "07", "7\t", "\U0001f600", "～"]
DATES = [
    None,
    "",
    "2023-02-30",
    "2024-2-29",
    " 2024-1-5 ",
    "2024-01-05\n",
    "24-01-05",
    "2024-01",
    "2024-01-05 10:00",
    "0000-00-00",
    "0000-01-01",
    "05/01/2024",
    "２０２４-01-05",
]
INTEGERS = [
    None,
    "",
    "0",
    "-0",
    "-1",
    "+2",
    " 3 ",
    "3\t",
    "2.0",
    "1e1",
    "NA",
    "٣",
    "255",
    "256",
    "65535",
    "65536",
    "2147483647",
    "2147483648",
    "4294967295",
    "4294967296",
    "0" * 30 + "4",
    "9" * 30,
]
DECIMALS = [
    None,
    "",
    "0",
    "-0.04",
    "-2.25",
    ".5",
    "5.",
    "+1.10",
    "1,1",
    "1.5e1",
    "25E-1",
    "1e",
    "NaN",
    "Infinity",
    "1d",
    " 1.1 ",
    "1.1\n",
    "999.95",
    "99999999.99",
    "99999999.995",
    "1e30",
]
PERCENTS = [
    None,
    "",
    "15%",
    "12,5",
    "-5",
    "150",
    "33.335",
    "999.99",
    "-999.99",
    "999.995",
    "10 %",
    ".5",
    "+5",
    "5\n",
    "%5%",
]

ValuePools = Mapping[str, tuple[Sequence, Sequence]]


def _numbers(count: int) -> list[str]:
    return [str(number) for number in range(1, count + 1)]


# Map each column to (typical values, edge-case values).
_ORDER_POOLS = {
    "order_id": (_numbers(260), IDS),
    "customer_id": (["7"] * 20 + _numbers(60), IDS),
    "first_name": (["ana", "LUIS", "mEI lin"], TEXTS),
    "last_name": (["al-haro", "ÉTÉ"], TEXTS),
    "email": (
        [""] * 250 + [f"U{n}@shop.example" for n in range(150)],
        ["x@sindatos.com", None],
    ),
    "city": (["san orvel", "Tavi"], TEXTS),
    "country": (["Velmora", "quessany", "Brúnavia"], TEXTS),
    "signup_date": (["2022-05-06", "0001-01-01", "1582-10-10", "9999-12-31"], DATES),
    "segment": (["Gold", "gold", "Silver", "Élite", "ÉLITE", "elite"], TEXTS),
    "order_date": (
        [
            f"{year}-{month}-{day}"
            for year in (2023, 2024)
            for month in (1, 2, 7)
            for day in (1, 9)
        ],
        DATES,
    ),
    "status": (
        ["completed"] * 4 + ["refunded", " Devuelto ", "returned", "canceled"],
        TEXTS,
    ),
    "discount_pct": (["0", "5", "12.5"], PERCENTS),
}
_ITEM_POOLS = {
    "order_item_id": (_numbers(700), IDS),
    "order_id": (["9"] * 90 + _numbers(280), IDS),
    "product_id": (["3"] * 20 + _numbers(40), IDS),
    "product_name": (["Kettle", "Lamp"], TEXTS),
    "category": (["Kitchen", "Audio", "Décor", "DECOR"], TEXTS),
    "quantity": (_numbers(4), INTEGERS),
    "unit_price": (["10.10", "28.50", "3.335"], DECIMALS),
}
_ANSWER_POOL = (
    ["no", "no", "yes", "unknown"],
    ["UNKNOWN ", " unknown", "Yes", "", None],
)
_CALL_POOLS = {
    "age": (["17", "29", "60"], INTEGERS),
    "job": (["clerk", "clerk", "café staff", "unknown"], TEXTS),
    "marital": (["married"], TEXTS),
    "education": (["bachelor"], TEXTS),
    "default_credito": _ANSWER_POOL,
    "housing": _ANSWER_POOL,
    "loan": _ANSWER_POOL,
    "contact": (["mobile", "landline"], TEXTS),
    "month": (
        ["jan", "apr", "may", "dec"],
        ["MAY ", " may", "mayo", "", None, "jan feb"],
    ),
    "day_of_week": (["mon", "fri"], TEXTS),
    "duration": (["0", "59", "60", "179", "300", "600"], INTEGERS),
    "campaign": (_numbers(3), INTEGERS),
    "pdays": (["999", "+999", "0", "6"], INTEGERS),
    "previous": (["0", "2"], INTEGERS),
    "poutcome": (
        ["nonexistent", "failure", "success"],
        ["SUCCESS ", " success", "", None],
    ),
    "emp_var_rate": (["1.1", "1.10", "-2.2"], DECIMALS),
    "cons_price_idx": (["100.5"], DECIMALS),
    "cons_conf_idx": (["-30.5", "-41"], DECIMALS),
    "euribor3m": (["2.5", "2.5", "2.5", "4.114"], DECIMALS),
    "nr_employed": (["6300"], DECIMALS),
    "y": (["no", "no", "yes"], ["YES ", " yes", "si", "", None]),
}


def _sample_rows(
    rng: random.Random, row_factory: Callable, pools: ValuePools, count: int, odd: float
) -> list[dict]:
    return [
        row_factory(
            loaded=rng.randrange(4),
            **{
                name: rng.choice(pool[rng.random() < odd])
                for name, pool in pools.items()
            },
        )
        for _ in range(count)
    ]


def generate_edge_case_rows(seed: int, share: float = 1.0) -> dict[Feed, list[dict]]:
    """Generate rows per feed, including exact duplicates and calls that differ only in spelling."""
    rng = random.Random(seed)
    calls = _sample_rows(rng, call, _CALL_POOLS, int(1600 * share), odd=0.04)
    spelling_variants = [
        {**row, "job": job} for row in calls[:20] for job in ("CAFÉ ", "cafe", " cafe")
    ]
    rows_by_feed = {
        ORDERS: _sample_rows(rng, order, _ORDER_POOLS, int(500 * share), odd=0.25),
        ORDER_ITEMS: _sample_rows(rng, item, _ITEM_POOLS, int(1200 * share), odd=0.25),
        CONTACTS: calls
        + spelling_variants
        + [{**row, "loaded_at": nightly_load_time(5)} for row in calls[20:40]],
    }
    return {feed: rows + rows[:30] for feed, rows in rows_by_feed.items()}


def filter_single_line_rows(rows: Sequence[dict]) -> list[dict]:
    """Drop rows with embedded newlines, which line-delimited files cannot represent."""
    return [
        row for row in rows if not any("\n" in str(value) for value in row.values())
    ]


def write_edge_case_source(source: str) -> None:
    """Write staging rows, plus received files that partly duplicate them and include malformed lines."""
    received_rows = generate_edge_case_rows(seed=2, share=0.3)
    largest_sale = {
        ORDERS: [order("big", customer_id="big", discount_pct="-999.99")],
        ORDER_ITEMS: [
            item("big", "big", quantity="2147483647", unit_price="99999999.99")
        ],
    }
    for feed, rows in generate_edge_case_rows(seed=1).items():
        append_staging_rows(source, feed, rows[::2] + largest_sale.get(feed, []))
        append_staging_rows(source, feed, rows[1::2])
        append_received_file(
            source, feed, filter_single_line_rows(received_rows[feed] + rows[:60])
        )
        d = feed.delimiter
        malformed_lines = [
            "﻿header",
            "",
            "   ",
            "\r",
            " \r",
            "\t",
            "\r\r",
            '"open',
            f'1{d}"a"b',
            f'1{d}"a" {d}2',
            f'2{d}a"b{d} "c{d}d"',
            f'"3"{d}""{d}"\\N"{d}\\N{d}\\\\N',
            d * 40,
            '""',
            d.join(feed.columns),
        ]
        append_archived_lines(
            source,
            feed,
            [
                (2, n, nightly_load_time(n % 3), text)
                for n, text in enumerate(malformed_lines, 1)
            ],
        )


def write_empty_source(source: str) -> None:
    """Write all six source tables with no rows."""
    for feed in (ORDERS, ORDER_ITEMS, CONTACTS):
        append_staging_rows(source, feed, [])
        append_archived_lines(source, feed, [])
