"""Small input tables with every oddity that the library has to survive. All content is made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sparkbars.settings import BENCHMARK_SYMBOL
from sparkbars.sources.tables import SCHEMAS

# The first two map to the same file name. Others would produce hidden files or invalid paths if left unescaped.
SYMBOLS = (
    "A.X",
    "A_X",
    "_LEAD.X",
    "b, lower.x",
    "Ünï.X",
    "P%2F+Q/R:S*.X",
    BENCHMARK_SYMBOL,
    "NEGATIVE.X",
    "GAPS.X",
)
ALL_SYMBOLS = (*SYMBOLS, "FLAT.X", "ONE.X", "UNKNOWN.X")
DAYS = tuple(date(2023, 7, 29) + timedelta(days=offset) for offset in range(400))
ACCOUNTS = range(1, 9)
FIRST_ID = 2**60

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `output_dir`; those missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "daily_bars": _add_skewed_duplicates(rng, _add_ids(_generate_daily_bars(rng))),
        "ticks": _add_skewed_duplicates(rng, _add_ids(_generate_ticks(rng))),
        "bar_files": _generate_bar_files(rng),
        "watchlist": [
            (1, symbol)
            for symbol in (
                *ALL_SYMBOLS[:7],
                "A.X",
                "UNKNOWN.X",
                "gaps.x",
                " FLAT.X",
                "",
                None,
            )
        ],
        "accounts": [
            (1, 1e5, 0.2, 5e4),
            (2, 2e6, 1.0, None),
            (3, 0.0, 0.1, -9e5),
            (4, 50.0, 0.25, 0.0),
            (9, 1e5, 0.0, 1.0),
        ],
        "holdings": [
            (
                account,
                symbol,
                rng.choice([-5, 0, 7, 120]),
                rng.choice([None, 0.0, 100.0, rng.uniform(80, 115)]),
            )
            for account in ACCOUNTS
            for symbol in ALL_SYMBOLS
        ],
        "trades": _add_ids([_random_trade(rng) for _ in range(300)]),
        "trade_exits": _add_skewed_duplicates(
            rng, _add_ids([_random_exit(rng) for _ in range(150)])
        ),
        "trade_log": _add_ids([_random_log_row(rng) for _ in range(600)]),
        "equity_marks": _add_skewed_duplicates(rng, _generate_equity_marks(rng)),
        "custom_signals": _add_ids(
            _generate_signals_or_scores(
                rng, ACCOUNTS, [None, math.nan, -1.0, 0.05, 0.1, 0.5, 0.51, 1.0]
            )
        ),
        "model_scores": _add_ids(
            _generate_signals_or_scores(
                rng, ["forest", "logistic", "x"], [None, math.nan, 0.0, 0.3, 0.5, 0.7]
            )
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def random_bars(
    rng: random.Random, count: int, start_price: float = 100.0
) -> list[list]:
    """Return random-walk [open, high, low, close, volume] bars with dips and block trades that trigger strategies."""
    bars, close = [], start_price
    for index in range(count):
        close *= math.exp(
            0.006 * math.sin(index / 25)
            + rng.gauss(0, 0.012)
            - 0.07 * (rng.random() < 0.03)
            + 0.002
        )
        is_block_trade = rng.random() < 0.06
        low = close * (0.5 if is_block_trade else 0.99)
        bars.append(
            [
                close * 1.003,
                close * 1.01,
                low,
                close,
                rng.randrange(1000) * (5000 if is_block_trade else 1),
            ]
        )
    return bars


def _add_ids(rows: list[tuple]) -> list[tuple]:
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


def _add_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows, and add skew by repeating one row until it makes up about a third of the table."""
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )


def _evening_timestamp(day: date, offset_days: int = 0) -> datetime:
    return datetime.combine(day + timedelta(days=offset_days), time(18), UTC)


def _generate_daily_bars(rng: random.Random) -> list[tuple]:
    rows = [("ONE.X", DAYS[-1], 1.0, 2.0, 0.5, 1.5, 10, _evening_timestamp(DAYS[-1]))]
    rows += [
        ("FLAT.X", day, 0.1, 0.1, 0.1, 0.1, 0, _evening_timestamp(day))
        for day in DAYS[100:300]
    ]
    for symbol in SYMBOLS:
        for index, (day, bar) in enumerate(zip(DAYS, random_bars(rng, len(DAYS)))):
            if symbol == "NEGATIVE.X" and index % 90 > 87:
                bar[3] = rng.choice([0.0, -3.0])
            if symbol == "GAPS.X" and index in (0, 5, 13, 350):
                bar[1:3] = None, math.nan
            if rng.random() < 0.97:
                rows.append(
                    (
                        symbol,
                        day,
                        *bar,
                        _evening_timestamp(day, 9 * (rng.random() < 0.02)),
                    )
                )
            if rng.random() < 0.05 or index == 390:
                bar[rng.choice([0, 3])] = rng.choice([None, math.nan, bar[3] * 1.02])
                rows.append(
                    (
                        symbol,
                        day,
                        *bar[:4],
                        rng.choice([None, 5, 5, 5]),
                        _evening_timestamp(day, rng.choice([0, 4, 60])),
                    )
                )
    return rows


def _generate_ticks(rng: random.Random) -> list[tuple]:
    """Generate ticks around midnight with many duplicate timestamps and some late or future-dated events."""
    rows = []
    for symbol, count in zip(SYMBOLS, (1500, 500, 500, 30, 1, 200)):
        event_time = datetime(2024, 8, 30, 22, tzinfo=UTC)
        price = 100.0
        for _ in range(count):
            event_time += timedelta(seconds=rng.choice([0, 0, 1, 20, 60]))
            price = round(price * math.exp(rng.choice([0, 1]) * rng.gauss(0, 0.008)), 2)
            delay = timedelta(
                seconds=rng.choices([1, 600, 601, 9000, -7200], [90, 3, 3, 2, 2])[0]
            )
            reported_price = rng.choices([price, None, 0.0, -1.0], [94, 2, 2, 2])[0]
            rows.append(
                (
                    symbol,
                    event_time,
                    reported_price,
                    rng.choice([None, 0, *range(1, 30)]),
                    event_time + delay,
                )
            )
    return rows


def _generate_bar_files(rng: random.Random) -> list[tuple]:
    """Generate (file name, content) rows with deliberately malformed CSV text."""
    dirty_values = [
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "98d",
        "1e999",
        "0x1F",
        "١٢",
        " 97.5 ",
        "+.5e2",
        "101.",
        "\t99",
        "1e25",
    ]
    default_header = "Date,Close,High,Low,Open,Volume,Ticker"

    def make_csv(header: str, extra_lines: list[str], newline: str = "\n") -> str:
        second_header = ",".join(
            "" if name in ("Date", "Ticker") else "X" for name in header.split(",")
        )
        lines = [second_header, "", "2024-02-29,101.5", *extra_lines]
        for day, bar in zip(DAYS, random_bars(rng, 300)):
            values = dict(
                zip(
                    ("Open", "High", "Low", "Close", "Volume", "Date"),
                    map(str, (*bar, day)),
                )
            )
            if rng.random() < 0.04:
                values[rng.choice(["Open", "Volume"])] = rng.choice(dirty_values)
            lines += [
                ",".join(values.get(name, "X") for name in header.split(","))
            ] * rng.choices([1, 2], [40, 1])[0]
        rng.shuffle(lines)
        return newline.join(["", header, *lines])

    return [
        (
            "A_X.csv",
            make_csv(
                default_header,
                [
                    "2023-09-01,90,,80,85,1.25e3,X,surplus",
                    "2023-09-01,90,95,80,85,1250.9,X",
                ],
            ),
        ),
        ("A_X.CSV", make_csv(default_header, [])),
        ("A_X.csv.bak", make_csv(default_header, [])),
        (
            "_hidden.csv",
            make_csv("Volume,Adj Close,Close,Date,Low,High,Open,Close", [], "\r\n"),
        ),
        (
            ".dot 100%+ü:[a].csv",
            make_csv("Date,Open,High,Low,Close,Volume", ["2023-12-01,1,1,1,0,5"]),
        ),
        (
            "BAD_DATE.csv",
            make_csv(
                default_header,
                [
                    f"{day},1,1,1,1,1,X"
                    for day in ("2023-02-29", "2024-1-5", " 2024-01-05")
                ],
            ),
        ),
        ("NO_OPEN.csv", make_csv("Date,Close,Volume", [])),
        ("NO_DATE.csv", make_csv("date,Close,Volume", [])),
        ("UNKNOWN_X.csv", f"{default_header}\n2024-01-02,1,1,1,1,-7.9,X\n"),
        ("QUOTED.csv", _generate_exported_csv(random.Random(1))),
        ("HEADER.csv", default_header),
        ("EMPTY.csv", ""),
        ("notes.txt.gz", "not bars, and not compressed"),
    ]


def _generate_exported_csv(rng: random.Random) -> str:
    """Generate a spreadsheet-style CSV of hourly bars with random quoting, mixed time zones and malformed rows."""
    suffixes = ["", "Z", ".5", ".1234567+05:30", "-03:00", "+24:00", "+0530", " ", "."]
    lines = ['"Note, ""free""","Datetime",Close,"High",Low,Open,Volume']
    for hour, (open_, high, low, close, volume) in enumerate(random_bars(rng, 400)):
        timestamp = (datetime(2024, 2, 27) + timedelta(hours=hour)).isoformat(
            rng.choice(" T")
        ) + rng.choice(suffixes)
        fields = [
            rng.choice(["{}", '"{}"']).format(value)
            for value in (timestamp, close, high, low, open_, volume)
        ]
        lines.append(
            ",".join(
                [rng.choice(['"a, b"', '"say ""1,2"""', '""', "", '5" disk']), *fields]
            )
        )
    return "\r\n".join(
        [
            *lines,
            '"unclosed,2024-03-01 24:00:00,1,1,1,1,1',
            ",2024-02-30 10:00:00,1,1,1,1,1",
        ]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return _evening_timestamp(DAYS[0], -30) + timedelta(hours=rng.randrange(24 * 460))


def _random_trade(rng: random.Random) -> tuple:
    entry_ts = _random_timestamp(rng)
    price = rng.choice([0.0, 100.0, rng.uniform(60, 160), rng.uniform(90, 130)])
    exit_ts = rng.choice(
        [
            None,
            entry_ts,
            entry_ts - timedelta(days=3),
            entry_ts + timedelta(hours=rng.randrange(3000)),
        ]
    )
    side = rng.choice(["long", "long", "long", "short", "LONG", "long ", None])
    exit_price = rng.choice(
        [None, price, price * rng.uniform(0.9, 1.2), price * rng.uniform(0.9, 1.2)]
    )
    account = rng.choice([1, rng.randrange(1, 30)])
    return (
        account,
        rng.choice(ALL_SYMBOLS),
        side,
        entry_ts,
        exit_ts,
        price,
        exit_price,
        rng.choice([-2, 0, 10, 250]),
    )


def _random_exit(rng: random.Random) -> tuple:
    return (
        FIRST_ID + rng.randrange(200, 320),
        rng.choice([None, *[_random_timestamp(rng)] * 4]),
        rng.choice([None, 90.0, 110.5]),
    )


def _random_log_row(rng: random.Random) -> tuple:
    dirty_values = [
        None,
        "",
        "  ",
        "0",
        " 12.5 ",
        "-1e2",
        "NaN",
        "1e999",
        "1,000",
        "(3)",
        "\t",
    ]
    pnl = rng.choice([*dirty_values, repr(rng.gauss(0, 99))])
    day = rng.choice([None, "05/01/2024", *[str(rng.choice(DAYS))] * 8])
    return (
        rng.choice([None, "", "A.X", "A.X", "a.x"]),
        day,
        rng.choice(["BUY", "SELL", "buy", None]),
        1,
        2.5,
        pnl,
    )


def _generate_equity_marks(rng: random.Random) -> list[tuple]:
    rows = [(4, day, 500.0) for day in DAYS[:30]] + [
        (5, DAYS[0], 1.0),
        (9, DAYS[0], 1.0),
        (9, DAYS[3], 5e6),
    ]
    rows += [
        (6, day, value)
        for day, value in zip(DAYS, [100.0, 80.0, 80.0, 100.0, 85.0, 84.0, 90.0, 50.0])
    ]
    for account in (1, 2, 3):
        for day, bar in zip(DAYS[::2], random_bars(rng, 200, 1e5)):
            rows.append(
                (account, day, rng.choices([bar[3], None, 0.0, -5.0], [94, 2, 2, 2])[0])
            )
    return rows


def _generate_signals_or_scores(
    rng: random.Random, source_ids: range | list[str], values: list[float | None]
) -> list[tuple]:
    """Generate signal or score rows, densely enough that many bars have more than one."""
    return [
        tuple(map(rng.choice, (source_ids, ALL_SYMBOLS, DAYS[::-7], values)))
        for _ in range(2500)
    ]
