"""Small edge-case input tables. All documents, messages and rates are synthetic test data.

They cover cases that are rare or absent in the larger tables: frequent ties, changes of exactly five percent,
boundary values for each type, many kinds of malformed XML and JSON, and skewed keys with a third of a table's rows.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratehouse import schemas
from ratehouse.functions.envelopes import IMAGE_FIELDS
from ratehouse.schemas import TableSpec

INPUTS = (
    schemas.RATE_DOCUMENTS,
    schemas.RAW_PAYLOADS,
    schemas.RAW_RATES,
    schemas.RATE_CHANGES,
    schemas.STG_RATES,
    schemas.ODS_RATES,
    schemas.DIM_DATE,
    schemas.DIM_CURRENCY,
    schemas.FACT_RATES,
    schemas.RATE_ALERTS,
    schemas.MART_TOP_RATES,
)
EPOCH = date(1970, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(12,4)": pa.decimal128(12, 4),
}
_CODES = [
    "ZQX",
    "zqx",
    " ZQX",
    "ZQX ",
    "ABC",
    "АВС",
    "",
    "O'K",
    "K\\1",
    "🪙",
    *(f"C{n:02d}" for n in range(14)),
]
_VALUES = [
    *map(
        Decimal,
        "100 105 110.25 104.9999 95 100 100 0 -100 -105 0.0001 20.0001 7.5".split(),
    )
]
_MAX_RATE = Decimal("99999999999999.9999")
_DAYS = [date(2025, 8, 20) + timedelta(n) for n in range(145)]
_BOUNDARY_DATES = [
    date(1969, 12, 31),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2029, 12, 31),
    date(2030, 1, 1),
]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
        ),
    )


def frame(spark, spec: TableSpec, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_inputs(output_dir: Path, tables: dict[TableSpec, list[dict]]) -> str:
    """Write every input table as Parquet, using an empty table where no rows are provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUTS:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def make_rate(day: date, code: str, value, **overrides) -> dict:
    defaults = {"val_id": "V1", "num_code": "007", "nominal": 1, "name": "Coin"}
    return {
        "rate_date": day,
        "char_code": code,
        "value": Decimal(str(value)),
        **defaults,
        **overrides,
    }


def entry(
    code="AAA", value="1,5", nominal="1", name="Монета", num_code="007", val_id="V1"
) -> str:
    """Build a Valute XML element, omitting any field set to None."""
    children = {
        "NumCode": num_code,
        "CharCode": code,
        "Nominal": nominal,
        "Name": name,
        "Value": value,
    }
    body = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in children.items() if text is not None
    )
    return (
        f"<Valute>{body}</Valute>"
        if val_id is None
        else f'<Valute ID="{val_id}">{body}</Valute>'
    )


def make_document(*entries: str, dated: str | None = None) -> bytes:
    root = "<ValCurs>" if dated is None else f'<ValCurs Date="{dated}">'
    text = f'<?xml version="1.0" encoding="windows-1251"?>\r\n{root}{"".join(entries)}</ValCurs>'
    return text.encode("windows-1251", "xmlcharrefreplace")


def fetch(fetch_id: int, payload: bytes | None, **overrides) -> dict:
    defaults = {
        "board_id": 1,
        "rate_date": date(2025, 6, 2),
        "fetched_at": utc(2026, 1, 20),
        "http_status": 200,
    }
    return {"fetch_id": fetch_id, "payload": payload, **defaults, **overrides}


def make_envelope(
    op: str, lsn: int, row: dict, ts_ms: int = 1_760_000_000_000, compact: bool = False
) -> str:
    """Serialise a CDC envelope as JSON. `compact` omits spaces and non-ASCII escaping, as CDC connectors do."""
    row = {name: row[name] for name in IMAGE_FIELDS}
    image = {
        **row,
        "rate_date": (row["rate_date"] - EPOCH).days,
        "value": float(row["value"]),
    }
    before, after = (
        ({name: image[name] for name in schemas.RATE_KEY}, None)
        if op == "d"
        else (None, image)
    )
    source = {"schema": "raw", "table": "daily_rates", "lsn": lsn}
    json_options = {"separators": (",", ":"), "ensure_ascii": False} if compact else {}
    return json.dumps(
        {"before": before, "after": after, "source": source, "op": op, "ts_ms": ts_ms},
        **json_options,
    )


def make_message(offset: int, value: str | None, **overrides) -> dict:
    defaults = {"log_partition": 0, "feed": "feed_a", "arrived_at": utc(2025, 10, 10)}
    return {"log_offset": offset, "record_value": value, **defaults, **overrides}


VALID_ENVELOPE = make_envelope("c", 7, make_rate(date(2025, 5, 18), "AAA", "1.5"))
INVALID_ENVELOPES = [
    (None, "no_value"),
    *(
        (text, "not_json")
        for text in (
            "",
            "heartbeat",
            "null",
            "7",
            f"[{VALID_ENVELOPE}]",
            VALID_ENVELOPE[:-1],
        )
    ),
    *(
        (VALID_ENVELOPE + suffix, "not_json")
        for suffix in ("}", "]", " x", ",", ",null", VALID_ENVELOPE)
    ),
    *(
        (VALID_ENVELOPE + suffix, "not_json")
        for suffix in (",null]}", ',null],"x":[1', ",7]")
    ),
    ("{}", "out_of_scope"),
    *(
        (VALID_ENVELOPE.replace(old, new), reason)
        for old, new, reason in [
            ('"', "'", "not_json"),
            ('"Coin"', r'"Co\qin"', "not_json"),
            ('"nominal": 1', '"nominal": 01', "not_json"),
            ('"raw"', '"RAW"', "out_of_scope"),
            ('"daily_rates"', "null", "out_of_scope"),
            ('"c"', '"C"', "bad_envelope"),
            ('"lsn": 7', '"lsn": "7"', "bad_envelope"),
            ('"lsn": 7', '"lsn": 7.0', "bad_envelope"),
            ('"lsn": 7', f'"lsn": {2**63}', "bad_envelope"),
            ('"ts_ms"', '"TS_MS"', "bad_envelope"),
            ('"c"', '"d"', "missing_field"),
            ('"Coin"', "null", "missing_field"),
            ('"value"', '"Value"', "missing_field"),
            ('"after": {', '"after": 5, "other": {', "missing_field"),
            ('"007"', "7", "bad_type"),
            ('"Coin"', '{"a": ["b"]}', "bad_type"),
            ('"Coin"', "true", "bad_type"),
            ("1.5", '"1.5"', "bad_type"),
            ("1.5", "true", "bad_type"),
            ("1.5", "1e14", "bad_type"),
            ('"nominal": 1', '"nominal": 1.0', "bad_type"),
            ('"nominal": 1', '"nominal": ""', "bad_type"),
            ('"nominal": 1', f'"nominal": {2**31}', "bad_type"),
            ("20226", "2932897", "bad_type"),
            ('"nominal": 1', '"x": 1, "x": 2, "nominal": "1"', "bad_type"),
            ('"before": null', '"x": 1, "x": 2, "before": "n/a"', None),
            ("1.5", "9.5E-4", None),
            ("1.5", "-2.00005", None),
            ("1.5", "3", None),
            ('"Coin"', r'"A \"quoted\" \\ 🪙"', None),
            ('"Coin"', '""', None),
            ('"before": null', '"before": {"rate_date": "junk"}', None),
            ('"after": {', '\n"after":\t{"extra": [1, {"value": null}], ', None),
        ]
    ),
]


def _generate_fetches(rng: random.Random) -> list[dict]:
    def make_random_entry() -> str:
        fields = {
            "code": rng.choice(
                ["ZQX", "ZQX", "ZQX ", "ABC", "АВС", "", "C01", "C02", "C03", "C04"]
            ),
            "value": rng.choice(
                [
                    "100",
                    "105,0",
                    " +2.00005\n",
                    "-0,00005",
                    "",
                    None,
                    ",5",
                    "7,",
                    "0",
                    "110,25",
                ]
            ),
            "nominal": rng.choice(
                ["1", "1", " 10 ", "-3", "+4", "2.5", "", None, "1_0", str(2**31)]
            ),
            "name": rng.choice(
                ["Монета", " a&amp;b ", "<![CDATA[<i>]]>", "", "a<!-- note -->b", "🪙"]
            ),
        }
        if rng.random() < 0.06:
            invalid_values = [
                ("value", text)
                for text in (
                    " ",
                    "н/д",
                    "1 000,5",
                    "1.000,5",
                    "1e3",
                    "9" * 14 + ",99995",
                )
            ]
            fields.update(
                [
                    rng.choice(
                        [
                            *invalid_values,
                            *(
                                (field, None)
                                for field in ("code", "name", "num_code", "val_id")
                            ),
                        ]
                    )
                ]
            )
        return entry(**fields)

    rows = []
    for fetch_id in range(1, 181):
        random_key = rng.randint(1, 3), rng.choice(_DAYS[:20] + _BOUNDARY_DATES)
        board_id, day = random_key if fetch_id % 3 else (1, _DAYS[11])
        dates = [
            f"{day - timedelta(lag_days):%d.%m.%Y}" for lag_days in (0, 0, 1, 2, -1)
        ] + [None, "31.02.2025", "1.9.2025"]
        extra_xml = rng.choice(
            [
                "",
                "",
                f"<Old>{entry('DEEP')}</Old>",
                entry("TWO").replace("</Name>", "</Name><Name/>"),
            ]
        )
        payload = make_document(
            *(make_random_entry() for _ in range(rng.randint(0, 6))),
            extra_xml,
            dated=rng.choice(dates),
        )
        undecodable = payload.replace(b"<Name>", b"<Name>\x98")
        invalid_payloads = [
            None,
            b"",
            payload[:-5],
            payload + b"<again/>",
            undecodable,
            b"<html/>",
        ]
        rows.append(
            fetch(
                fetch_id,
                rng.choice(invalid_payloads) if rng.random() < 0.2 else payload,
                board_id=board_id,
                rate_date=day,
                fetched_at=utc(2026, 1, 20, rng.randint(0, 3)),
                http_status=rng.choice([200] * 12 + [299, 199, 300, 503, None]),
            )
        )
    return rows + rng.choices(rows, k=30) + rows[:1] * 60


def _generate_rates(rng: random.Random) -> list[dict]:
    rows = []
    for index, code in enumerate(_CODES):
        row = make_rate(EPOCH, code, 100, val_id=f"V{index}")
        for day in _DAYS + _BOUNDARY_DATES:
            changes = {
                "value": (
                    0.0 if index % 4 == 3 else 0.6,
                    _MAX_RATE if rng.random() < 0.003 else rng.choice(_VALUES),
                ),
                "nominal": (0.03, rng.choice([1, 1, 3, 10, 0, 2**31 - 1])),
                "name": (0.02, rng.choice(["Coin", "coin", "Coin "])),
                "val_id": (0.02, rng.choice(["", f"V{index}", f"V{index + 1}"])),
            }
            row = {
                **row,
                **{
                    name: new_value
                    for name, (probability, new_value) in changes.items()
                    if rng.random() < probability
                },
            }
            if rng.random() < 0.8 and (day.month, index % 5) != (10, 1):
                rows.append({**row, "rate_date": day})
    return rows


def _generate_change_log(rng: random.Random, rates: list[dict]) -> list[dict]:
    timestamp, events, sampled_rates = utc(2025, 9, 20), [], rng.sample(rates, 250)
    for lsn in range(900):
        timestamp += timedelta(minutes=rng.choice([0, 1, 59, 360, 360, 361, 400]))
        row = {
            **(sampled_rates[0] if lsn % 3 == 0 else rng.choice(sampled_rates)),
            "value": rng.choice(_VALUES),
        }
        commit_ts_ms = int(timestamp.timestamp() * 1000) - lsn + 5
        events.append(
            (
                timestamp,
                make_envelope(
                    rng.choice("rcccuuuuud"),
                    lsn,
                    row,
                    commit_ts_ms,
                    compact=lsn % 4 > 0,
                ),
            )
        )
        if rng.random() < 0.25:
            events.append((timestamp, rng.choice(events[-30:])[1]))
    events += [(rng.choice(events)[0], text) for text, _ in INVALID_ENVELOPES]
    rows = [
        make_message(
            index // 3,
            text,
            log_partition=index % 3,
            arrived_at=arrived_at,
            feed=f"feed_{rng.choice('aaaaaabbc')}",
        )
        for index, (arrived_at, text) in enumerate(events)
    ]
    return rows + rng.choices(rows, k=60) + rows[5:6] * 300


def _generate_star_tables(
    rng: random.Random, rates: list[dict]
) -> dict[TableSpec, list[dict]]:
    currency_keys = {code: 5 * index - 10 for index, code in enumerate(_CODES)}
    load_times = [utc(2025, 12, 20, 23)] * 6 + [None, utc(2026, 1, 4, 22)]
    dates = [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "month_start": day.replace(day=1),
            "year_num": day.isocalendar().year,
            "month_num": day.month,
        }
        for day in rng.sample(_DAYS, 135) + _BOUNDARY_DATES[2:4]
    ]
    effective_dates = [None, date(2025, 5, 20), date(2027, 1, 1)]
    currencies = [
        make_rate(
            EPOCH,
            code,
            0,
            currency_key=key,
            effective_from=rng.choice(effective_dates),
            effective_to=rng.choice(effective_dates),
        )
        for code, key in [*list(currency_keys.items())[:-2], ("GONE", 3)]
    ]
    facts = [
        {
            "rate_date_key": int(f"{row['rate_date']:%Y%m%d}"),
            "currency_key": currency_keys[row["char_code"]],
            "rate_value": row["value"],
            "load_ts": (
                rng.choice(load_times)
                if row["rate_date"].month in (9, 12)
                else utc(2025, 12, 1)
            ),
        }
        for row in rates
    ]
    alerts = [
        {
            **row,
            "alert_id": 3 * index,
            "change_pct": Decimal("0.07"),
            "prev_value": Decimal(1),
            "new_value": Decimal(2),
        }
        for index, row in enumerate(rng.choices(rates, k=80) + rates[7:8] * 40)
    ]
    mart = [
        {
            "month_start": month,
            "char_code": code,
            "avg_rate": Decimal(100),
            "rank_in_month": rng.randint(1, 3),
        }
        for month in (
            date(2025, 7, 1),
            date(2025, 8, 1),
            date(2025, 9, 1),
            date(2026, 3, 1),
        )
        for code in _CODES[:12]
    ]
    specs = (
        schemas.DIM_DATE,
        schemas.DIM_CURRENCY,
        schemas.FACT_RATES,
        schemas.RATE_ALERTS,
        schemas.MART_TOP_RATES,
    )
    return dict(zip(specs, (dates, currencies, facts, alerts, mart)))


def generate_edge_case_tables(seed: int = 1) -> dict[TableSpec, list[dict]]:
    rng = random.Random(seed)
    rates = _generate_rates(rng)
    fetches = _generate_fetches(rng)
    timestamps = [None, utc(2026, 1, 4, 22), utc(2026, 1, 4, 22), utc(2026, 1, 10, 21)]

    def generate_layer_rows() -> list[dict]:
        sampled_rows = (row for row in rates if rng.random() < 0.95)
        perturbed_rows = (
            {**row, "value": rng.choice(_VALUES)} if rng.random() < 0.01 else row
            for row in sampled_rows
        )
        return [
            {
                **row,
                "load_ts": rng.choice(timestamps),
                "event_ts": rng.choice(timestamps),
            }
            for row in perturbed_rows
        ]

    staging = (
        generate_layer_rows()[::2]
        + generate_layer_rows()[::3]
        + [{**rates[3], "name": f"Coin {n % 5}"} for n in range(900)]
    )
    staging += [
        {**row, column: None}
        for row in rates[:4] * 2
        for column in schemas.RATE_COLUMNS
    ]
    payloads = {
        (row["board_id"] + 1, row["rate_date"]): row["payload"].decode(
            "windows-1251", "ignore"
        )
        for row in _generate_fetches(rng)[:70]
        if row["payload"] is not None
    }
    tables = {
        schemas.RATE_DOCUMENTS: fetches,
        schemas.RAW_PAYLOADS: [
            {
                "board_id": board_id,
                "rate_date": day,
                "payload": text,
                "load_ts": rng.choice(timestamps),
            }
            for (board_id, day), text in payloads.items()
        ],
        schemas.RAW_RATES: generate_layer_rows(),
        schemas.RATE_CHANGES: _generate_change_log(rng, rates),
        schemas.STG_RATES: staging,
        schemas.ODS_RATES: generate_layer_rows(),
        **_generate_star_tables(rng, generate_layer_rows()),
    }
    return {spec: rng.sample(rows, len(rows)) for spec, rows in tables.items()}
