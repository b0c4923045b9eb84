"""Test input tables. All rates, API responses and malformed payloads are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fxspark.queries.inputs import TABLE_SCHEMAS, location
from fxspark.schemas import OBSERVATIONS

FIRST_DAY = date(2022, 11, 21)
NAN, INFINITY = float("nan"), float("inf")
_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(","))
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(columns)
        }
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(list(rows), schema), schema)


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, TABLE_SCHEMAS[name]), path)
    return str(path)


def write_input_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_table(Path(location(str(data_dir), name)), name, tables.get(name, ()))
    return str(data_dir)


def record(day, base, target, rate, ingested_at: datetime | None = None) -> tuple:
    """Build a raw rate record. `ingested_at` defaults to 15:00 on the trade date."""
    ingested_at = ingested_at or datetime.combine(day, time(15))
    date_str = day.isoformat() if isinstance(day, date) else day
    return (
        date_str,
        base,
        target,
        rate,
        ingested_at.year,
        ingested_at.month,
        ingested_at,
    )


def date_range(count: int, start: date = FIRST_DAY) -> list[date]:
    return [start + timedelta(offset) for offset in range(count)]


def series(
    base: str, target: str, rates: Sequence[float], start: date = FIRST_DAY
) -> list[tuple]:
    """Build one raw record per rate, on consecutive days from `start`."""
    return [
        record(day, base, target, float(r))
        for day, r in zip(date_range(len(rates), start), rates)
    ]


def quotes(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Convert valid, already deduplicated raw records to a typed quotes DataFrame."""
    rows = (
        (base, target, date.fromisoformat(day), r)
        for day, base, target, r, *_ in records
    )
    return frame(spark, rows, OBSERVATIONS)


def make_worked_example(spark: SparkSession) -> DataFrame:
    """Build nine quotes spanning a year end, for checking by hand. USD has no 4 January quote."""
    dates = [date(2022, 12, 30), *date_range(4, date(2023, 1, 2))]
    rates = {
        "GBP": [50.0, 55.0, 44.0, 55.0, 55.0],
        "USD": [100.0, 110.0, 99.0, None, 99.0],
    }
    rows = ((target, *quote) for target in rates for quote in zip(dates, rates[target]))
    return quotes(
        spark, (record(day, "EUR", target, rate) for target, day, rate in rows if rate)
    )


def make_random_walks(
    base: str, targets: Sequence[str], num_days: int, seed: int, start: date = FIRST_DAY
) -> list[tuple]:
    """Generate random walks driven by two common factors, each with a few missing days."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(2, num_days))
    records = []
    for index, target in enumerate(targets):
        factor_returns = rng.choice([3.0, 3.0, 1.0, -2.0]) * factors[index % 2]
        rates = np.exp(
            rng.normal() + np.cumsum(factor_returns + rng.normal(size=num_days)) / 500
        )
        has_quote = rng.random(num_days) > 0.07
        records += [
            row
            for row, keep in zip(series(base, target, rates, start), has_quote)
            if keep
        ]
    return records


def make_edge_case_records() -> list[tuple]:
    day = date(2023, 1, 2)
    ingested_at = datetime(2023, 3, 12, 2, 30)
    revision_times = [
        ingested_at + timedelta(days=200 * step, microseconds=step) for step in range(4)
    ]
    spike_rates = np.random.default_rng(0).uniform(0.99, 1.01, 160)
    spike_rates[90] *= 10
    bad_dates = [
        None,
        "",
        "n/a",
        "2023-02-30",
        "2023-1-02",
        "2023-01-2T",
        "2023-01-02 ",
        "2023",
    ]
    bad_dates += [
        " 2023-01-02",
        "2023-01-02\n",
        "02.01.2023",
        "0000-01-01",
        "２０２３-01-02",
    ]
    records = [
        *make_random_walks(
            "EUR",
            "USD GBP JPY CAD CHF SEK DKK BRL INR PLN AUD QAA".split(),
            480,
            seed=1,
        ),
        *make_random_walks(
            "USD",
            ["EUR", "GBP", "USD", "usd", "GBP ", "", "*", 'a,"b', "₿"],
            150,
            seed=2,
        ),
        *make_random_walks(
            "*", ["USD", "GBP", "𝐀", "ｚ"], 90, seed=3, start=date(2023, 2, 1)
        ),
        *series("EUR", "PEG", [0.1] * 200),
        *series("EUR", "SPK", spike_rates),
        *series("EUR", "ONE", [2.5], date(2024, 7, 9)),
        *series("EUR", "OLD", [2.5, 2.6], date(1999, 12, 31)),
        *series("EUR", "SGD", np.linspace(1, 2, 30), date(2023, 5, 1)),
        *series("USD", "SGD", np.linspace(1, 2, 31), date(2023, 5, 1)),
        *series("FIXED", "USD", [3.0] * 70),
        *series("FIXED", "JPY", [7.0] * 70),
        *series("LONE", "USD", [1.0], day),
        record("0223-01-05", "TYPO", "USD", 1.0, ingested_at),
        *series("", "GBP", [1.0, 2.0], day),
        # The first series doubles daily, so its returns are constant on the overlapping dates.
        *series("GROW", "AUD", [2.0**step for step in range(70)]),
        *make_random_walks("GROW", ["JPY"], 69, seed=4, start=FIRST_DAY + timedelta(1)),
        *(
            record(day, "EUR", "GBP", rate, ts)
            for rate, ts in zip([0.8, 0.9, 0.9, 0.8], revision_times)
        ),
        *(record(day, "EUR", "TIE", rate, ingested_at) for rate in (1.2, 1.3, 1.1)),
        record(day, "EUR", "CUT", 1.0, datetime(2024, 1, 1)),
        *(record(date_str, "EUR", "USD", 1.0, ingested_at) for date_str in bad_dates),
        *(
            record(day, "EUR", "USD", rate, revision_times[3])
            for rate in (None, 0.0, -1.0, NAN, INFINITY)
        ),
        record(day, "EUR", "USD", -INFINITY),
        record(day, None, "USD", 1.0),
        record(day, "EUR", None, None),
    ]
    records += records[::7] + records[-9:]
    return [
        records[index] for index in np.random.default_rng(5).permutation(len(records))
    ]


def make_edge_case_history() -> list[tuple]:
    records = make_random_walks(
        "EUR", ["USD", "GBP", "GONE"], 260, seed=6, start=date(2022, 6, 1)
    )
    history = [
        (date.fromisoformat(day), *quote, ts) for day, *quote, _, _, ts in records
    ]
    day = date(2023, 1, 2)
    latest_ts = datetime(2025, 1, 1)
    return history + [
        (day, "EUR", "USD", 9.0, latest_ts),
        (day, "EUR", "PEG", 0.1, datetime(2020, 1, 1)),
        (day, "EUR", "TIE", 0.0, latest_ts),
        (day, "EUR", "JPY", None, latest_ts),
        (day, None, "JPY", 1.0, latest_ts),
        (None, "EUR", "USD", 1.0, latest_ts),
    ]


def make_edge_case_payloads() -> list[tuple]:
    metadata = {"base": "GBP", "start_date": "a", "end_date": "b"}
    valid = json.dumps({**metadata, "rates": {"2023-01-02": {"USD": 2}}})
    values = [
        1.5,
        50,
        "50.0",
        "1e2",
        0,
        -1,
        None,
        "NaN",
        " 1",
        "1d",
        "0x10",
        "",
        True,
        [1],
        {},
    ]
    rates = {f"C{index}": value for index, value in enumerate(values)}
    bodies = [
        valid,
        f"\n {valid} \n",
        json.dumps(
            {"rates": {"2023-01-02": rates, "2023-01-03": {}, "n/a": {"usd": 1, "": 2}}}
        ),
        json.dumps(
            {"base": None, "rates": {"": {"é\n": 1}, "2023-01-04": {"USD": 1.25}}}
        ),
        *('{"base": "USD"}', "{}", '{"rates": {}}', '{"rates": {"2023-01-02": {}}}'),
        *('{"rates": null}', '{"rates": []}', '{"rates": 1}', '{"rates": ""}'),
        '{"rates": {"2023-01-02": null}}',
        '{"rates": {"2023-01-02": 5, "2023-01-03": {"USD": 1}}}',
        *(
            valid[:-1],
            valid[:40],
            valid + "}",
            valid + " x",
            f"{valid},{valid}",
            f"[{valid}]",
        ),
        *(
            valid.replace('"', "'"),
            "<html>busy</html>",
            "null",
            "7",
            '"text"',
            "",
            None,
        ),
    ]
    responses = [(200, body) for body in bodies] + [
        (404, valid),
        (None, valid),
        (None, None),
    ]
    start = datetime(2023, 3, 12, 2, 30, 0, 123456)
    return [
        (100 - 7 * index, start + timedelta(days=9 * index), *response)
        for index, response in enumerate(responses)
    ]


def make_snapshot_row(content: str | list, ts: datetime, file_number: int = 1) -> tuple:
    """Build a `raw_files` row whose path is derived from its timestamp."""
    path = f"year={ts:%Y}/month={ts:%m}/currency_data_{ts:%Y%m%d_%H%M%S}_{file_number}.json"
    return (
        path,
        ts,
        content if isinstance(content, str) else json.dumps(content, indent=2),
    )


def make_snapshot_record(day, base, target, rate, **extra_fields) -> dict:
    """Build one JSON record for a snapshot file."""
    fields = {
        "date": day,
        "base_currency": base,
        "target_currency": target,
        "exchange_rate": rate,
    }
    return {**fields, "year": "1999", "month": "01", **extra_fields}


def make_edge_case_files() -> list[tuple]:
    history = [
        make_snapshot_record(*row[:4])
        for row in make_random_walks("EUR", ["USD", "GBP"], 60, seed=7)
    ]
    valid = json.dumps([make_snapshot_record("2023-01-02", "EUR", "BAD", 1.0)])
    rates = [
        50,
        50.0,
        "50",
        "5e1",
        51,
        None,
        "NaN",
        "n/a",
        " 7",
        True,
        [1],
        {"a": 1},
        0,
        -2,
    ]
    extras = {
        "amount": 1.0,
        "Amount": "x",
        "a.b`c": None,
        "file_path": 1,
        "Year": [],
        "é": {},
    }
    contents = [
        history,
        history,
        [make_snapshot_record("2023-01-02", "EUR", "JPY", rate) for rate in rates],
        [
            make_snapshot_record(20230102, "EUR", "JPY", 1),
            make_snapshot_record("2023-01-02", None, "JPY", 1),
            {},
        ],
        [
            make_snapshot_record(
                "2023-01-03",
                "EUR",
                "JPY",
                2,
                provisional=True,
                source='desk "終"',
                **extras,
            )
        ],
        [{"amount": "many", "${x}": 1, "it's": 2}],
        *(
            "[]",
            " [ ]\n",
            "",
            " \n",
            "null",
            "{}",
            valid[1:-1],
            valid[:-1],
            valid[:-1] + ', {"da',
        ),
        *(valid + '], "more": [1', valid + '}, "more": {"a": 1', valid + "}}"),
        *(
            valid + "]",
            valid + " x",
            valid + valid,
            f"[{valid}]",
            valid[:-1] + ", null]",
            valid[:-1] + ", 1]",
        ),
    ]
    start = datetime(2023, 3, 12, 2, 30)
    files = [
        make_snapshot_row(content, start + timedelta(days=11 * n), n)
        for n, content in enumerate(contents)
    ]
    # Late-arriving file: written long after the run timestamp in its name, so it takes precedence.
    path, _, content = make_snapshot_row(
        [make_snapshot_record("2023-01-03", "EUR", "JPY", 1)], start, 99
    )
    return [*files, (path, datetime(2025, 1, 1, 0, 0, 0, 1), content)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small input tables covering the edge cases that the jobs must handle."""
    core = [(code, "core") for code in ("USD", "GBP", "JPY", "SPK", "NONE")]
    return {
        "raw_rates": make_edge_case_records(),
        "stored_rates": make_edge_case_history(),
        "rate_payloads": make_edge_case_payloads(),
        "raw_files": make_edge_case_files(),
        "currency_segments": [
            *core,
            ("CHF", None),
            ("SEK", "OTHER"),
            ("PEG", "périphérie"),
        ],
    }
