"""A small market dataset covering the data quality issues found in real market data.

All data is synthetic, and the corrupted dates, tickers and CSV text are intentional.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import INF, NAN

DAYS = [date(2022, 10, 3) + timedelta(days=n) for n in range(200) if n % 7 < 5]
# The feed overlaps the last days of the history and spans a daylight saving time transition.
FEED_DAYS = [*DAYS[-2:], *(date(2024, 2, 27) + timedelta(days=n) for n in range(14))]

# Maps each ticker to its sector and its idiosyncratic volatility multiplier.
TICKER_PARAMS = {
    "AAA": (0, 0.2),
    "AAB.B": (0, 0.3),
    "AAC'W": (0, 1.2),
    "BBA": (1, 0.3),
    "BBB": (1, 0.6),
    "CCC": (2, 1.0),
    "aaa": (2, 3.0),
    "": (1, 2.0),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}": (0, 4.0),
    "\N{CHART WITH UPWARDS TREND}": (2, 0.4),
}
EDGE_CASE_TICKERS = [
    None,
    " AAA",
    "AAA\N{NO-BREAK SPACE}",
    'A,"B"',
    "A\\",
    "A\r\nB",
    "null",
    "007",
    "#A",
]
MALFORMED_DATES = [
    "2023-02-30",
    "2023-1-5",
    "2023-01-05 16:00",
    "2023-01-05\n",
    "20230105",
]
INVALID_DATES = [None, "", "n/a", *MALFORMED_DATES]
INVALID_PRICES = [None, NAN, INF, -INF, 0.0, -3.5]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for the four tables."""
    rng = random.Random(7)
    history = _generate_history(rng)
    return {
        "daily_bars": history,
        "bar_updates": _generate_feed(rng),
        "bar_files": _generate_files(history),
        "watchlists": _generate_watchlists(),
    }


def _generate_bar(rng: random.Random, open_price: float, return_pct: float) -> list:
    close = round(open_price * (1 + return_pct / 100), 2)
    high = round(max(open_price, close) * (1 + rng.random() / 100), 2)
    low = round(min(open_price, close) * (1 - rng.random() / 100), 2)
    return [
        open_price,
        high,
        low,
        close,
        rng.choice([1, 1, 1, 9]) * rng.randrange(10**9),
    ]


def _corrupt_row(rng: random.Random, row: list, error_rate: float) -> list:
    bad_values = [
        INVALID_DATES,
        *[INVALID_PRICES] * 4,
        [None, -5, 0],
        EDGE_CASE_TICKERS,
    ]
    return [
        rng.choice(choices) if rng.random() < error_rate else value
        for value, choices in zip(row, bad_values)
    ]


def _generate_history(rng: random.Random) -> list[tuple]:
    sector_returns = [[rng.gauss(0, 1.5) for _ in DAYS] for _ in range(3)]
    rows = []
    for ticker, (sector, volatility) in TICKER_PARAMS.items():
        close = rng.uniform(5, 200)
        for i, day in enumerate(DAYS):
            open_price = round(close * (1 + rng.gauss(0, 0.006)), 2)
            bar = _generate_bar(
                rng,
                open_price,
                sector_returns[sector][i] + rng.gauss(0, 1.5 * volatility),
            )
            close = bar[3] / 2 if (ticker, i) == ("BBB", 90) else bar[3]
            if (ticker, i) == ("CCC", 70):
                bar[3] *= 10
            if rng.random() > 0.03:
                rows.append(_corrupt_row(rng, [day.isoformat(), *bar, ticker], 0.008))
    for i, day in enumerate(DAYS):
        illiquid_price = 4.0 + i // 7 % 3 / 10
        rows.append([day.isoformat(), 0.1, 0.1, 0.1, 0.1, 0, "FLAT"])
        rows.append([day.isoformat(), 10.0, 10.3, 10.0, 10.3, 100, "STEADY"])
        rows.append(
            [
                day.isoformat(),
                illiquid_price,
                illiquid_price,
                illiquid_price,
                illiquid_price,
                0 if i % 7 else 50,
                "THIN",
            ]
        )
    rows += [
        [day.isoformat(), *_generate_bar(rng, 20.0, rng.gauss(0, 2)), "LATE"]
        for day in DAYS[-11:]
    ]
    rows += [
        [DAYS[5].isoformat(), *_generate_bar(rng, 8.0, 1), ticker]
        for ticker in EDGE_CASE_TICKERS
    ]
    rows += [
        [raw_date, *_generate_bar(rng, 8.0, i), "UNDATED"]
        for i, raw_date in enumerate(INVALID_DATES)
    ]
    rows += [[DAYS[9].isoformat(), *[None] * 6], ["2021-06-01", *[None] * 6]]
    rows += [[DAYS[3].isoformat(), 5.0, 4.0, 6.0, 5.0, 10, "SWAPPED"]]
    rows += [_corrupt_row(rng, row, 0.1) for row in rng.sample(rows, 30)]
    ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
    return [(bar_id, *row) for bar_id, row in zip(ids, rows)]


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(10_000), 700):
        ticker = rng.choice(["AAA"] * 6 + ["BBA", "CCC", "", "NEW", "LATE", "FLAT"])
        day = rng.choice(FEED_DAYS[2:])
        sent_at = datetime(day.year, day.month, day.day, 9, 30)
        sent_at += timedelta(minutes=15 * rng.randrange(4))
        sent_at += rng.choice(
            [timedelta(0), timedelta(seconds=rng.uniform(-30_000, 30_000))]
        )
        delay = rng.choice([0, 0.25, 0.25, 0.25, 60, 60.001, 1800, 200_000])
        trade_date = (
            rng.choice([*FEED_DAYS, *DAYS[-40::6]]) if rng.random() < 0.06 else day
        )
        bar = [
            trade_date.isoformat(),
            *_generate_bar(rng, 50.0, rng.choice([0, 5, -5, rng.gauss(0, 3)])),
            ticker,
        ]
        rows.append(
            (
                update_id,
                sent_at,
                sent_at + timedelta(seconds=delay),
                *_corrupt_row(rng, bar, 0.03),
            )
        )
    # Final corrections that null out one close in the history and one in the feed.
    corrected_at = datetime(2024, 3, 20)
    for i, trade_date in enumerate([DAYS[-20], FEED_DAYS[4]]):
        rows.append(
            (
                10_000 + i,
                corrected_at,
                corrected_at,
                trade_date.isoformat(),
                *[None] * 5,
                "AAA",
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_files(history: list[tuple]) -> list[tuple]:
    def to_csv_lines(rows: list[tuple], column_order: list[int]) -> list[str]:
        return [
            ",".join("" if row[i] is None else str(row[i]) for i in column_order)
            for row in rows
        ]

    header = "date,open,high,low,close,volume,ticker"
    contents = [
        "\n".join([header, *to_csv_lines(history[:200], [1, 2, 3, 4, 5, 6, 7])]),
        "\r\n".join(
            [
                "Ticker,DATE,close,open",
                *to_csv_lines(history[150:300], [7, 1, 5, 2]),
                "",
            ]
        ),
        "\n".join(
            [
                f"\N{BYTE ORDER MARK}{header}",
                *to_csv_lines(history[280:320], [1, 2, 4, 3, 5, 6, 7]),
            ]
        ),
        "\n".join(
            [
                '"date",open,high,low,"close",volume,ticker,note,close,',
                '"2023-01-03","1.5",2,1e0,+1.75,"1,234","Q""Q","halted, then resumed",9',
                "",
                "2023-01-03, 1.5 ,2.,.5,N/A, 12 , PAD ,x,9,surplus,surplus",
                "2023-01-04,NaN,Infinity,1e999,1.5d,9223372036854775808,AAA",
                "2023-01-04,1,2,1,2,9223372036854775807,BIG",
                " 2023-01-05,0x10,-,null, ,1.0,AAA",
                header,
                '2023-01-06,"",,3',
                ',,,,,,"",',
                "2023-01-09,1,2,1,2,5,TWICE",
                "2023-01-09,1,3,1,3,6,TWICE",
            ]
        ),
        "a,b,c,d,e,f\n1,2147483648,1,2023-01-01,-2147483648\n+2,3,NaN,2023-12-31,\n\n",
        f"{header}\n",
        "\nnothing,binds",
        "\N{BYTE ORDER MARK}",
        "",
        None,
    ]
    delivery_times = [
        datetime(2023, 5, 1 + (7 * i) % 3 * 10) for i in range(len(contents))
    ]
    return [
        (i, f"bars_{i % 8}.csv", *file)
        for i, file in enumerate(zip(delivery_times, contents))
    ]


def _generate_watchlists() -> list[tuple]:
    watchlists = [
        ["AAA", "AAB.B", "AAA", None, "MISTYPED"],
        ["AAB.B", "AAC'W", "FLAT", "STEADY", "AAA"],
        ["BBA", "BBB", "", "THIN", "LATE", "NEW"],
        [*list(TICKER_PARAMS)[-5:], "AAA"],
        [None],
        ["MISTYPED"],
        ["UNDATED"],
        ["FLAT", "THIN"],
    ]
    return [
        (list_id, ticker)
        for list_id, tickers in enumerate(watchlists)
        for ticker in tickers
    ]
