"""Compare the XML document queries with a row-by-row Python reference that uses a different XML parser."""

import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from ratehouse import schemas
from ratehouse.defaults import FIRST_DAY, LAST_DAY, RUN_TIME
from ratehouse.plans import queries as plans
from ratehouse.reports import queries as reports
from ratehouse.reports.documents import compute_document_sizes
from ratehouse.schemas import BOARD_DAY_KEY, RATE_ATTRIBUTES, RATE_COLUMNS, RATE_KEY
from ratehouse.sources.inputs import read_input
from ratehouse.sources.landing import land_documents, read_landed
from tests.made_up import EPOCH, utc
from tests.support import assert_same_rows, group_by_key, read_input_rows, only, records

rate_key = itemgetter(*RATE_KEY)
board_day = itemgetter(*BOARD_DAY_KEY)


def round_to_four_places(number) -> Decimal:
    if isinstance(number, Fraction):
        number = Decimal(number.numerator) / number.denominator
    return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def get_children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag]


def get_child_text(node, tag):
    for child in get_children(node, tag):
        return "".join(
            part.data for part in child.childNodes if part.nodeType != part.COMMENT_NODE
        )
    return None


def parse_entry(node) -> dict:
    nominal = (get_child_text(node, "Nominal") or "").strip()
    value = get_child_text(node, "Value")
    has_nominal = (
        bool(re.fullmatch(r"[+-]?\d+", nominal)) and -(2**31) <= int(nominal) < 2**31
    )
    value_text = (value or "0").strip().replace(",", ".")
    number = (
        round_to_four_places(Decimal(value_text))
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", value_text)
        else None
    )
    fields = {
        "val_id": node.getAttribute("ID") if node.hasAttribute("ID") else None,
        "num_code": get_child_text(node, "NumCode"),
        "char_code": get_child_text(node, "CharCode"),
        "name": get_child_text(node, "Name"),
        "nominal": int(nominal) if has_nominal else 1,
        "value": number if number is not None and abs(number) < 10**14 else None,
    }
    return {
        **fields,
        "is_bad": None in fields.values(),
        "no_nominal": not has_nominal,
        "no_value": not value,
    }


def parse_document(row: dict, text: str) -> dict:
    try:
        root = minidom.parseString(text).documentElement
    except ExpatError:
        return {**row, "text": text, "entries": None, "sound": False}
    entries = [
        {**row, **parse_entry(node), "entry_no": n}
        for n, node in enumerate(get_children(root, "Valute"), 1)
    ]
    is_valid = not any(entry["is_bad"] for entry in entries)
    return {
        **row,
        "text": text,
        "entries": entries,
        "sound": is_valid,
        "dated": root.getAttribute("Date"),
    }


@pytest.fixture
def fetches(data_dir) -> list[dict]:
    """Return parsed fetches, deduplicated by ID and ordered by fetch time."""
    rows_by_id = {
        row["fetch_id"]: row
        for row in read_input_rows(data_dir, schemas.RATE_DOCUMENTS)
    }
    return [
        parse_document(
            row,
            (
                (row["payload"] or b"").decode("cp1251", "ignore")
                if row["http_status"] in range(200, 300)
                else ""
            ),
        )
        for row in sorted(rows_by_id.values(), key=itemgetter("fetched_at", "fetch_id"))
    ]


@pytest.fixture
def writes(fetches) -> list[dict]:
    return [entry for fetch in fetches if fetch["sound"] for entry in fetch["entries"]]


@pytest.fixture
def stored_rates(data_dir) -> dict[tuple, dict]:
    return {rate_key(row): row for row in read_input_rows(data_dir, schemas.RAW_RATES)}


@pytest.fixture
def archive(data_dir) -> dict[tuple, dict]:
    return {
        board_day(row): row for row in read_input_rows(data_dir, schemas.RAW_PAYLOADS)
    }


@pytest.fixture
def loaded_rates(stored_rates, writes) -> list[dict]:
    upserts = {
        rate_key(entry): {**only(entry, *RATE_COLUMNS), "load_ts": RUN_TIME}
        for entry in writes
    }
    return list({**stored_rates, **upserts}.values())


@pytest.fixture
def open_days(fetches, archive) -> list[tuple[dict, list[dict]]]:
    """Return each (board, date) key that has no archived payload, paired with its fetch attempts."""
    fetches_by_key = group_by_key(fetches, *BOARD_DAY_KEY)
    days = [FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]
    missing_keys = {
        (board, day) for board, _ in [*fetches_by_key, *archive] for day in days
    } - archive.keys()
    return [
        (dict(zip(BOARD_DAY_KEY, key)), fetches_by_key.get(key, []))
        for key in missing_keys
    ]


def test_parses_document_entries(spark, data_dir, fetches):
    columns = ("fetch_id", "entry_no", *RATE_COLUMNS, "is_bad")
    expected = [
        only(entry, *columns) for fetch in fetches for entry in fetch["entries"] or []
    ]
    assert_same_rows(reports.document_entries_parse(spark, data_dir), expected)


def test_daily_ingest(spark, data_dir, loaded_rates):
    assert_same_rows(plans.daily_rates_ingest(spark, data_dir), loaded_rates)


def test_payload_archive_upsert(spark, data_dir, fetches, archive):
    for fetch in fetches:
        if fetch["entries"] is not None:
            archive[board_day(fetch)] = {
                **only(fetch, *BOARD_DAY_KEY),
                "payload": fetch["text"],
                "load_ts": RUN_TIME,
            }
    assert_same_rows(
        plans.payload_archive_upsert(spark, data_dir), list(archive.values())
    )


def test_quarantine(spark, data_dir, fetches):
    expected = []
    for fetch in (fetch for fetch in fetches if not fetch["sound"]):
        bad_entries = [entry for entry in fetch["entries"] or [] if entry["is_bad"]]
        reasons = {
            "no_response": fetch["http_status"] is None,
            "http_error": fetch["http_status"] not in range(200, 300),
            "malformed": not bad_entries,
            "bad_value": any(entry["value"] is None for entry in bad_entries),
            "missing_field": True,
        }
        details = {
            "bad_entries": len(bad_entries) or None,
            "first_bad_entry": bad_entries[0]["entry_no"] if bad_entries else None,
        }
        expected.append(
            {
                **only(fetch, "fetch_id", *BOARD_DAY_KEY),
                "reason": max(reasons, key=reasons.get),
                **details,
            }
        )
    assert_same_rows(plans.fetch_quarantine(spark, data_dir), expected)


def test_backfill(spark, data_dir, open_days):
    expected = []
    for day, attempts in open_days:
        outcome = {"status": "missing", "tries": 0, "fetch_id": None, "row_count": 0}
        for fetch in attempts[:2]:
            outcome.update(status="failed", tries=outcome["tries"] + 1)
            if fetch["sound"]:
                outcome.update(
                    status="loaded",
                    fetch_id=fetch["fetch_id"],
                    row_count=len(fetch["entries"]),
                )
                break
        expected.append({**day, **outcome})
    assert_same_rows(plans.catchup_backfill(spark, data_dir), expected)


def test_refetch_plan(spark, data_dir, open_days):
    expected = [
        {
            **day,
            "date_req": f"{day['rate_date']:%d/%m/%Y}",
            "attempts": len(attempts),
            "last_fetched_at": attempts[-1]["fetched_at"] if attempts else None,
            "last_status": attempts[-1]["http_status"] if attempts else None,
        }
        for day, attempts in open_days
        if not any(fetch["sound"] for fetch in attempts)
    ]
    assert_same_rows(reports.refetch_plan(spark, data_dir), expected)


def test_published_cdc_feed(spark, data_dir, stored_rates, writes):
    changes = [(row, 0, "r") for row in stored_rates.values()]
    write_counts = Counter()
    for entry in writes:
        key = rate_key(entry)
        changes.append(
            (
                entry,
                write_counts[key] + 1,
                "u" if write_counts[key] or key in stored_rates else "c",
            )
        )
        write_counts[key] += 1
    expected = [
        {
            **only(row, "char_code", *RATE_ATTRIBUTES),
            **{
                "epoch_day": (row["rate_date"] - EPOCH).days,
                "value": float(row["value"]),
                "seq": seq,
                "op": op,
            },
        }
        for row, seq, op in changes
    ]
    published = sorted(
        records(plans.change_capture_publish(spark, data_dir)), key=itemgetter("seq")
    )
    assert_same_rows([only(row, *expected[0]) for row in published], expected)
    for messages in group_by_key(published, "epoch_day", "char_code").values():
        assert all(
            earlier["lsn"] < later["lsn"] for earlier, later in pairwise(messages)
        )


def test_defaulted_fields(spark, data_dir, fetches):
    valid_fetches = [
        {**fetch, "month_start": fetch["rate_date"].replace(day=1)}
        for fetch in fetches
        if fetch["sound"]
    ]
    expected = []
    for (board, month), documents in group_by_key(
        valid_fetches, "board_id", "month_start"
    ).items():
        entries = [entry for fetch in documents for entry in fetch["entries"]]
        expected.append(
            {
                "board_id": board,
                "month_start": month,
                "documents": len(documents),
                "empty_documents": sum(not fetch["entries"] for fetch in documents),
                "entries": len(entries),
                "value_defaults": sum(entry["no_value"] for entry in entries),
                "nominal_defaults": sum(entry["no_nominal"] for entry in entries),
                "overwritten": len(entries)
                - len(group_by_key(entries, "fetch_id", "char_code")),
            }
        )
    assert_same_rows(reports.defaulted_fields_report(spark, data_dir), expected)


def test_archive_audit(spark, data_dir, archive, stored_rates):
    payloads = sorted(
        archive.values(),
        key=lambda row: (row["load_ts"] or utc(1, 1, 1), row["board_id"]),
    )
    entries = (
        entry
        for row in payloads
        for entry in parse_document(row, row["payload"])["entries"] or []
    )
    expected = []
    for key, entry in {
        rate_key(entry): entry for entry in entries if not entry["is_bad"]
    }.items():
        stored = stored_rates.get(key)
        if not stored or only(stored, *RATE_ATTRIBUTES) != only(
            entry, *RATE_ATTRIBUTES
        ):
            values = {
                "archive_value": entry["value"],
                "raw_value": stored and stored["value"],
            }
            finding = "differs" if stored else "missing"
            expected.append(
                {**only(entry, *RATE_KEY, "board_id"), "finding": finding, **values}
            )
    assert_same_rows(reports.archive_reparse_audit(spark, data_dir), expected)


def test_invalid_archived_payloads(spark, data_dir, archive):
    expected = []
    for row in archive.values():
        entries, finding = parse_document(row, row["payload"])["entries"], (
            "malformed",
            None,
            None,
        )
        if entries is not None:
            bad_count = sum(entry["is_bad"] for entry in entries)
            finding = (
                "bad_entries" if bad_count else None if entries else "empty",
                len(entries),
                bad_count,
            )
        if finding[0]:
            expected.append(
                {
                    **only(row, *BOARD_DAY_KEY),
                    **dict(zip(("fault", "entry_count", "bad_entries"), finding)),
                }
            )
    assert_same_rows(reports.check_archived_payloads(spark, data_dir), expected)


def test_document_date_mismatches(spark, data_dir, fetches):
    expected = []
    for fetch in (fetch for fetch in fetches if fetch["entries"] is not None):
        try:
            document_date = datetime.strptime(
                fetch["dated"] if len(fetch["dated"]) == 10 else "", "%d.%m.%Y"
            ).date()
            age_days = (fetch["rate_date"] - document_date).days
            kind = (
                "weekend"
                if (fetch["rate_date"].weekday(), age_days) in ((5, 1), (6, 2))
                else "mismatch"
            )
        except ValueError:
            document_date, age_days, kind = None, None, "undated"
        if age_days != 0:
            details = {
                "document_date": document_date,
                "days_old": age_days,
                "kind": kind,
            }
            expected.append({**only(fetch, "fetch_id", *BOARD_DAY_KEY), **details})
    assert_same_rows(reports.carried_over_documents(spark, data_dir), expected)


def test_revisions(spark, data_dir, fetches):
    fetch_groups = group_by_key(
        (fetch for fetch in fetches if fetch["sound"]), *BOARD_DAY_KEY
    ).values()
    expected = []
    for earlier, later in (pair for group in fetch_groups for pair in pairwise(group)):
        old, new = (
            {
                entry["char_code"]: only(entry, *RATE_ATTRIBUTES)
                for entry in fetch["entries"]
            }
            for fetch in (earlier, later)
        )
        expected += [
            {
                **only(later, "fetch_id", *BOARD_DAY_KEY),
                "prev_fetch_id": earlier["fetch_id"],
                "char_code": code,
                "change_kind": (
                    "added"
                    if code not in old
                    else "removed" if code not in new else "changed"
                ),
                "old_value": old.get(code, {}).get("value"),
                "new_value": new.get(code, {}).get("value"),
            }
            for code in old.keys() | new.keys()
            if old.get(code) != new.get(code)
        ]
    assert_same_rows(reports.refetch_revisions(spark, data_dir), expected)


def test_landed_files(spark, data_dir, fetches, tmp_path):
    successful_fetches = [
        fetch
        for fetch in fetches
        if fetch["http_status"] in range(200, 300) and fetch["payload"]
    ]
    landing_dir = str(tmp_path / "landing zone")
    assert land_documents(
        read_input(spark, data_dir, schemas.RATE_DOCUMENTS), landing_dir
    ) == len(successful_fetches)

    landed_df = read_landed(spark, landing_dir)
    assert_same_rows(
        landed_df,
        [only(fetch, *schemas.RATE_DOCUMENTS.columns) for fetch in successful_fetches],
    )
    expected_sizes = [
        {
            **only(fetch, "fetch_id", *BOARD_DAY_KEY),
            "byte_count": len(fetch["payload"]),
            "char_count": len(fetch["text"]),
            "well_formed": fetch["entries"] is not None,
            "entry_count": None if fetch["entries"] is None else len(fetch["entries"]),
        }
        for fetch in successful_fetches
    ]
    assert_same_rows(compute_document_sizes(landed_df), expected_sizes)


def test_daily_run_end_to_end(spark, data_dir, loaded_rates):
    facts = [
        {**row, "month": row["rate_date"].replace(day=1)}
        for row in sorted(loaded_rates, key=rate_key)
    ]
    facts = [row for row in facts if 2020 <= row["rate_date"].year <= 2029]
    expected = []
    for (month,), rows in group_by_key(
        (row for row in facts if str(row["month"]) >= "2025-09-01"), "month"
    ).items():
        means = {
            code: Fraction(sum(row["value"] for row in series)) / len(series)
            for (code,), series in group_by_key(rows, "char_code").items()
        }
        ranks = {
            mean: rank
            for rank, mean in enumerate(
                sorted(set(means.values()), reverse=True)[:5], 1
            )
        }
        top_rates = ((code, mean) for code, mean in means.items() if mean in ranks)
        expected += [
            ("top5", month, code, round_to_four_places(mean), ranks[mean])
            for code, mean in top_rates
        ]
    for prev, curr in (
        pair
        for series in group_by_key(facts, "char_code").values()
        for pair in pairwise(series)
    ):
        change = (
            Fraction(curr["value"]) / Fraction(prev["value"]) - 1
            if prev["value"]
            else 0
        )
        if change >= Fraction(1, 20) and round_to_four_places(change) < 10**8:
            expected.append(
                (
                    "alert",
                    curr["rate_date"],
                    curr["char_code"],
                    round_to_four_places(change),
                    None,
                )
            )
    columns = ("kind", "report_date", "char_code", "figure", "rank_in_month")
    assert_same_rows(
        plans.daily_run_end_to_end(spark, data_dir),
        [dict(zip(columns, row)) for row in expected],
    )
