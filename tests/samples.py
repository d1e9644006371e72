"""Sample input tables for tests. All companies, prices and deliberately malformed values are synthetic."""

import json
import math
from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import DataFolder

EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
        " None",
        "inf",
        "-inf",
        "Infinity",
        "abc",
        "abc1",
    ),
    *(
        "1,250",
        "18d",
        "18D",
        "1f",
        "0x1p3",
        "1_000",
        "--3",
        "1 2",
        "1e",
        ".",
        "１２",
        "\x0b12",
        "12\x0c",
    ),
    *(
        "1e999",
        "-1e999",
        "9" * 400,
        "1e-999",
        " 12.5\t",
        "+.5",
        "5.",
        "1.2e+05",
        "007",
        "0",
        "-0.0",
        "-3",
        "100.5",
    ),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "NULL",
        "pending",
        "2024",
        "2024-1-9",
        "2024-02-30",
        "2024-13-01 07:00:00",
        "09/01/2024",
    ),
    *(
        "2024-01-10 24:00:00",
        "2024-01-10 07:00:60",
        "2024-01-10 07:00",
        "2024-01-10 07:00:00.5",
    ),
    *(
        "2024-01-10 07:00:00Z",
        "2024-01-05T07:00:00",
        " 2024-01-08 07:00:00\r\n",
        "2024-01-09",
        "2024-02-29",
    ),
    *("0001-01-01", "1500-03-01 07:00:00", "9999-12-31 23:59:59"),
    # Falls in a daylight saving time gap in the session time zone.
    "2024-09-29 02:30:00",
)
EDGE_CASE_SYMBOLS = (
    None,
    "",
    " \t",
    "NULL",
    "null",
    "nan",
    "None",
    "???",
    "123",
    "A@",
    "ZZZZZZ",
    " aaa ",
    "bbb\t",
    "đồng",
)
SYMBOLS = ("AAA", "BBB", "CCC", "DSKW00", "LTCL00", "MKTX9", "ĐỒNG", "123")

DAILY_HEADER = "time,open,high,low,close,volume,symbol,target_date"


def generate_weekdays(start: date, count: int) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start``."""
    days = (start + timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]


def at_market_open(day: date) -> datetime:
    return datetime.combine(day, time(7))


def with_sequence_numbers(rows: list[tuple], start: int = 0) -> list[tuple]:
    """Prepend an ingestion sequence number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def make_flat_bars(
    symbol: str, closes: list[float], start: date = date(2024, 1, 1)
) -> list[tuple]:
    """Build one bar per weekday with all OHLC prices set to the given close."""
    days = generate_weekdays(start, len(closes))
    return [
        (symbol, at_market_open(day), *[float(close)] * 4, 1000.0)
        for day, close in zip(days, closes, strict=True)
    ]


def make_trending_bars(
    symbols: tuple[str, ...], days: list[date], seed: int = 1
) -> list[tuple]:
    """Generate bars with a slowly varying drift, so recent returns are predictive of future returns."""
    rng, bars = Random(seed), []
    for i, symbol in enumerate(symbols):
        base_price = 6 * 1.35**i
        log_level = 0.0
        drift = 0.0
        for day in days:
            drift = 0.95 * drift - 0.006 * log_level + rng.gauss(0, 0.003)
            open_price = round(base_price * math.exp(log_level), 2)
            log_level += drift + rng.gauss(0, 0.008)
            close = round(base_price * math.exp(log_level), 2)
            high = round(max(open_price, close) * 1.004, 2)
            low = round(min(open_price, close) * 0.997, 2)
            bars.append(
                (
                    symbol,
                    at_market_open(day),
                    open_price,
                    high,
                    low,
                    close,
                    100.0 * rng.randint(200, 4000),
                )
            )
    return bars


def with_edge_case_bars(
    bars: list[tuple], seed: int = 2, share: float = 0.02
) -> list[tuple]:
    """Return the bars plus extra rows with nulls, unnormalized symbols, duplicate keys and later intraday times."""
    rng, extra_bars = Random(seed), []
    for symbol, timestamp, *values in rng.sample(bars, int(len(bars) * share)):
        values_with_nulls = [
            None if i == rng.randrange(5) else value for i, value in enumerate(values)
        ]
        variants = [
            (symbol, timestamp, *values_with_nulls),
            (symbol, timestamp, *(value + 0.125 for value in values)),
            (
                f" {symbol.lower()}\n",
                timestamp + timedelta(hours=5),
                *values[:4],
                -values[4],
            ),
            (rng.choice((None, " ", "nan")), timestamp, *values),
            (symbol, None, *values),
        ]
        extra_bars.append(rng.choice(variants))
    return bars + extra_bars


def write_trending_market(folder: DataFolder) -> DataFolder:
    """Write almost three years of trending bars with edge-case rows, and listings for all but one symbol."""
    symbols = tuple(f"T{i:02d}" for i in range(12))
    bars = make_trending_bars(
        symbols, generate_weekdays(date(2022, 7, 1), 720)
    ) + make_flat_bars("NEW", [5, 0, 4])
    listings = [
        (symbol, None, None, f"Sector {i % 3}", None)
        for i, symbol in enumerate((*symbols[1:], "NEW"))
    ]
    return folder.add(
        "trusted_bars", with_sequence_numbers(with_edge_case_bars(bars))
    ).add("company_listings", with_sequence_numbers(listings))


def write_edge_case_tables(folder: DataFolder) -> DataFolder:
    """Write a small version of every input table with the edge cases its schema allows, in random row order."""
    rng = Random(0)
    days = generate_weekdays(date(2023, 8, 1), 420)
    bars = (
        make_trending_bars(SYMBOLS, days)
        + make_flat_bars("FLAT", [10.1] * 70)
        + make_flat_bars("ZERO", [5, 0, 4] * 25)
    )
    tables = {
        "trusted_bars": with_sequence_numbers(
            with_edge_case_bars(
                [bar for bar in bars if bar[1].date() < days[400]], share=0.08
            )[25:]
        ),
        "raw_bars": with_sequence_numbers(
            _make_raw_bars(
                rng,
                [bar for bar in bars if bar[1].date() not in (days[50], *days[410:])],
            )
        ),
        "backfill_bars": with_sequence_numbers(
            _make_raw_bars(
                rng, [bar for bar in bars if days[45] < bar[1].date() < days[120]]
            )
        ),
        "daily_lines": with_sequence_numbers(
            _make_daily_lines(rng, [bar for bar in bars if bar[1].date() >= days[408]])
        ),
        "company_listings": with_sequence_numbers(_listings(rng)),
        "quote_payloads": with_sequence_numbers(_make_payloads(rng)),
        "upload_files": with_sequence_numbers(UPLOADS),
        "metric_reports": with_sequence_numbers(
            [
                ("run", "price", "test", at_market_open(days[0]), body)
                for body in REPORT_BODIES
            ]
        ),
        **_make_scores(rng, days),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        folder.add(name, rows[: len(rows) // 2]).add(name, rows[len(rows) // 2 :])
    return folder


UPLOADS = [
    (
        "staging",
        "symbol_history",
        "aaa.csv",
        "\ufeffdate,symbol,Open,High,Low,Volume,Close\r\n2024-01-02,AAA,1,2,0.5,10,1.5\r\n\r\n"
        'soon,AAA,1,2,3,4,5\r\n2024-01-03 07:00:00, aaa ,"1,5",18d\r\n2024-01-04,,1,2,3,4,5,surplus\r\n',
    ),
    (
        "staging",
        "symbol_history",
        "bbb.csv",
        " CLOSE ,Volumn,Date\n3,4,2024-01-02\n3,4,2024-01-02",
    ),
    ("staging", "symbol_history", "empty.csv", "date,symbol\n"),
    ("staging", "symbol_history", "lost.csv", None),
    (
        "warehouse",
        "price_extract",
        "a.csv",
        "Trading Date,Symbol,close,Close,CLOSE!,,5d\n2024-01-02,7,1,x,3,4,5\n,B\n",
    ),
    (
        "mart",
        "risk_report",
        "old.csv",
        "prediction_date,symbol,model_name,risk_probability,prediction_correct,alert_count\n"
        "2024-01-02, AAA ,trees,0.7, Yes ,3.0\n2024-01-02T09:30:00,,,high,FALSE,2.5\nnever,AAA,trees,0.1,1,1\n",
    ),
    (
        "mart",
        "risk_report",
        "new.csv",
        "Accuracy %,5d Return,Prediction Date,Alert Count,beta\n9,-1,2024-01-03,1e2,2",
    ),
    ("mart", "risk_report", "lost.csv", None),
    (
        "mart",
        "desk_report",
        "keyless.csv",
        "desk,is_open,created_at,total_rows\nnorth,yes,2024-01-02,4\n",
    ),
    ("mart", "alert_report", "lost.csv", None),
    (
        "audit",
        "clean_log",
        "log.csv",
        ' Step ,Note,Note\nmerge,"said ""hi"", left",C:\\tmp\n giá ,\t\n\nshort',
    ),
    ("audit", "check_log", "bare.csv", "check\n"),
]

REPORT_BODIES = [
    '{"mae": 1.5, "MAE": -2e3, "a.b": 7, "ok": true, "bad": false, "none": null, "text": "12", "odd": "[1]"}',
    '{\n "matrix": [[1, 2], [3, null]], "nested": {"z": 1, "a": {"b": "é"}}, "q\\"\\u00e9": "line\\nbreak", "e": {}}',
    '{"big": 123456789012345678901234567890123456789012, "tiny": 1e-300, "quoted": "\\"x\\"", "": ""}',
    *(
        None,
        "",
        "{}",
        "[1, 2]",
        '"text"',
        "3",
        '{"cut": 1, "off',
        '{"a": 1} junk',
        "{'a': 1}",
        '{"a": 01}',
    ),
]


def _make_raw_bars(rng: Random, bars: list[tuple]) -> list[tuple]:
    def maybe_corrupt(original: object, edge_cases: tuple) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.06 else str(original)

    return [
        (
            maybe_corrupt(timestamp, EDGE_CASE_TIMESTAMPS),
            *(maybe_corrupt(value, EDGE_CASE_NUMBERS) for value in values),
            maybe_corrupt(symbol, (*EDGE_CASE_SYMBOLS, "NEW1")),
        )
        for symbol, timestamp, *values in bars + rng.choices(bars, k=len(bars) // 5)
    ]


def _make_daily_lines(rng: Random, bars: list[tuple]) -> list[tuple]:
    headers = (
        DAILY_HEADER,
        "\ufefftrading_date, open ,high,low,close,volume,symbol",
        "time,close,high,low,open,volume,symbol,trading_date,status",
        "Time,open,high,low,close,volume,symbol",
        "time,open,high,low,close,shares,symbol",
    )
    lines = [
        (
            "bars_0_3.csv",
            "target_date,symbol,status,message",
            "2025-03-01,ALL, No_Data ,closed",
        )
    ]
    for i, row in enumerate(_make_raw_bars(rng, bars * 4)):
        cells = [
            f'"{cell}"' if "," in cell else cell.strip("\r\n")
            for cell in (cell or "" for cell in row)
        ]
        file_index = rng.randrange(40)
        lines.append(
            (
                f"bars_{file_index + 1}_3.csv",
                headers[file_index % 5],
                ",".join(cells if i % 23 else cells[:3]),
            )
        )
    return lines


def _listings(rng: Random) -> list[tuple]:
    sectors = (
        "Banks",
        " Banks ",
        "banks",
        "Bất động sản",
        "O'Neil \\ Sons",
        "UNKNOWN",
        "<NA>",
        "nan",
        " ",
        None,
    )
    names = ("Example Holdings", " Công ty Mẫu ", " ", None)
    edge_case_rows = [
        (
            symbol,
            rng.choice(names),
            rng.choice(names),
            rng.choice(sectors),
            rng.choice(EDGE_CASE_TIMESTAMPS),
        )
        for symbol in (*EDGE_CASE_SYMBOLS, *SYMBOLS, *(f"S{i:02d}" for i in range(25)))
        * 2
    ]
    return edge_case_rows + [
        (symbol, None, None, sectors[i % 5], "2020-01-01")
        for i, symbol in enumerate(SYMBOLS[:6])
    ]


def _make_payloads(rng: Random) -> list[tuple]:
    def make_quote() -> dict | None:
        price_fields = ("openPrice", "highest", "lowest", "matchedPrice")
        prices = {field: rng.choice((23850, 9.5, None)) for field in price_fields}
        full_quote = {
            "stockSymbol": rng.choice(("AAA", " bbb", "", None)),
            "stockVol": rng.randrange(99),
            **prices,
        }
        return rng.choice(
            (full_quote, full_quote, {"stockSymbol": "AAA", "other": [1]}, None)
        )

    bodies = [
        json.dumps({"code": "SUCCESS", "data": [make_quote() for _ in range(6)]})
        for _ in range(14)
    ]
    bodies += [
        None,
        "",
        "<html>",
        bodies[0][:-9],
        f"[{bodies[0]}]",
        f"{bodies[0]} junk",
        '{"code": "SUCCESS"}',
    ]
    bodies += [
        bodies[0].replace("SUCCESS", "success"),
        '{"code": "SUCCESS", "data": []}',
    ]
    return [
        (datetime(2025, 3, rng.randint(1, 3), rng.choice((0, 23))), body)
        for body in bodies
    ]


def _make_scores(rng: Random, days: list[date]) -> dict[str, list[tuple]]:
    """Generate score tables with few distinct values, so ties and values exactly at a threshold are common."""
    forecasts = []
    signals = []
    outperform = []
    risk = []
    class_probabilities = (
        (0.6, 0.2, 0.2),
        (0.2, 0.2, 0.6),
        (0.4, 0.2, 0.4),
        (0.3, 0.35, 0.35),
        (0.5, 0.0, 0.5),
        (0.1, 0.15, 0.75),
    )
    for day_index, day in enumerate(days[360:385]):
        for symbol in rng.sample(
            [f"S{i:02d}" for i in range(30)], rng.choice((1, 3, 30))
        ):
            close = rng.choice((4.0, 5.0, 10.0, 40.0))
            target_close = rng.choice(
                (
                    None,
                    close,
                    close * 0.975,
                    close * 1.025,
                    close * rng.uniform(0.8, 1.2),
                )
            )
            target_date = (
                target_close and days[365 + day_index + rng.choice((0, 0, 0, 1))]
            )
            base_row = (
                day,
                symbol,
                close,
                rng.choice((0.0, 5e4, 1e5, 3e5)),
                target_date,
                target_close,
            )
            predicted_return = rng.choice(
                (None, -0.05, -0.03, -0.01, 0.0, 0.01, 0.03, 0.05, 4.0)
            )
            forecasts.append(
                (
                    *base_row,
                    rng.choice((None, close, close * 1.02, close * 3, -1.0)),
                    predicted_return,
                )
            )
            signals.append((*base_row, *rng.choice(class_probabilities)))
            probability = rng.choice((0.0, 0.5, 0.6, 1.0, rng.random()))
            raw_symbol = rng.choice((symbol, symbol, *EDGE_CASE_SYMBOLS[:3]))
            nullable_day = rng.choice((day,) * 9 + (None,))
            outperform += [
                (
                    raw_symbol,
                    nullable_day,
                    rng.choice((close, close, None)),
                    rng.randint(0, 1),
                    probability,
                )
            ] * 2
            risk_symbol = rng.choice((*SYMBOLS, " aaa ", "", symbol))
            risk += [
                (
                    nullable_day,
                    risk_symbol,
                    rng.choice("ab"),
                    rng.choice((probability, probability, None)),
                    at_market_open(day),
                )
            ] * 2
    return {
        "forecast_scores": forecasts,
        "signal_scores": signals,
        "outperform_scores": outperform,
        "risk_scores": risk,
    }
