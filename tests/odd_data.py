"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NOON, make_run_log_entry, event, make_raw_records

UUIDS = [None, "", " ", "A", "a", *(f"u{i}" for i in range(40))]
APP_IDS = [
    "170698",
    "170698",
    "170698",
    "0170698",
    " 170698 ",
    "+170698",
    "170698.0",
    "-7",
    "",
    None,
]
EVENT_TYPES = [
    *["home_page_viewed", "listing_page_viewed"] * 4,
    "Home_Page_Viewed",
    "home page/viewed",
    "é=%41 'x' ${a}:*",
    " ",
    "",
    None,
]
TIMESTAMPS = [
    "2024-01-10 12:00:00",
    "2024-01-10 12:00:00.000001",
    "2024-01-10T23:30:00.5-03:00",
    "2024-01-17T12:00:00Z",
    " 2024-01-11 ",
    "2024-03-10 02:30:00",
    "2023-11-05T06:30:00Z",
    "1970-01-01 00:00:07",
    "2024-02-30",
    "2024",
    "10/01/2024 12:00",
    "",
    None,
]
EVENT_PROPERTIES = [
    '{"house_id":7,"click_count":1,"current_page_title":""}',
    '{"house_id":"7","click_count":"2.5","current_page_title":"Casa 🏠"}',
    '{"house_id":"é","House_Id":8,"click_count":0,"current_page_title":null}',
    '{"house_id":null,"click_count":"NaN","nested":{"house_id":1},"":[]}',
    '{"house_id":9,"click_count":3} trailing',
    '{"house_id":9,"click_count":3,"current_page_title":"cut',
    "{'house_id':9}",
    '[{"house_id":9}]',
    "{}",
    "",
    None,
]
USER_PROPERTIES = [
    '{"entrance_uri":"/?utm_source=a%20b#top&utm_medium=&utm_medium=cpc&utm_campaign=x|y"}',
    '{"entrance_uri":"/?xutm_source=z&UTM_TERM=no&utm_content=c$d&utm_term=🏠"}',
    '{"entrance_uri":null,"twice":1,"twice":null}',
    '{"entrance_uri":5}',
    '{"entrance_uri":"/?utm_source=cut"',
    None,
]
MALFORMED_LINES = [
    "",
    " \t",
    "not json",
    "null",
    "[]",
    '[{"uuid":"in a list","call_id":1}]',
    '{"uuid":"two","ghost":1}{"uuid":"objects"}',
    '{"uuid":"cut","ghost":1,"call_id":',
]


def write_tables(output_dir: Path, like: str, empty: bool) -> None:
    """Write every table to ``output_dir``, using the schemas from the data directory ``like``."""
    choice = random.Random(7).choice
    tables = {
        "raw_events": make_raw_records(_make_raw_event(choice) for _ in range(300)),
        "export_lines": _make_export_lines(choice),
        "landed_files": _make_landed_file_records(),
        "warehouse_events": [_make_warehouse_event(choice) for _ in range(120)],
        "run_log": _make_run_log(choice),
        "dialer_lines": _make_dialer_lines(choice),
        "dialer_lookup_lines": _make_lookup_lines(),
    }
    for name, records in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        table = pa.Table.from_pylist([] if empty else records, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_raw_event(choice) -> dict:
    return event(
        choice(UUIDS),
        app=choice(APP_IDS),
        event_type=choice(EVENT_TYPES),
        amplitude_id=choice(["10", "11", "12", "13", "15", "", None]),
        user_id=choice(["d1", "account", "", None, None, None]),
        device_id=choice(["d1", "d2", "D2", "é", "", None]),
        session_id=choice(["1", "2", "-1", "", None]),
        paying=choice(["true", " No ", "Y", "0", "maybe", "", None, None, None]),
        event_time=choice(TIMESTAMPS),
        server_received_time=choice(TIMESTAMPS),
        processed_time=choice(TIMESTAMPS),
        event_properties=choice(EVENT_PROPERTIES),
        user_properties=choice(USER_PROPERTIES),
        input_file_name=choice(["a.json", "b.json", "gone.json"]),
    )


def _make_export_lines(choice) -> list[dict]:
    def make_line(**overrides) -> str:
        fields = {
            "uuid": choice([*UUIDS[:10], "new", "newer", 5]),
            "app": choice([170698, *APP_IDS]),
            "event_type": choice(EVENT_TYPES),
            "event_time": choice(TIMESTAMPS),
            "paying": choice([True, "no", None]),
            "city": choice([" São Telvino ", "", 'a "quoted"\n1.50, line']),
            "location_lat": choice([-19.8482, 0.0001, 12345678.5]),
            "user_properties": choice(
                [{"entrance_uri": "/?utm_source=🏠", "n": [1.5, None]}, {}]
            ),
            "$schema": choice([12, "13", None]),
        }
        return json.dumps(fields | overrides, ensure_ascii=False)

    files = {
        "a 1#x.json": [*(make_line() for _ in range(20)), *MALFORMED_LINES, "{}"],
        "b%20+é.json": ["", "  "],
        "c[1].json": [
            make_line(Plan=1, UUID="other", input_file_name="own", **{"a.b": 1, "": 2})
        ]
        * 2,
        "d.json": [
            make_line(plan={"v": 4}, data_type="event", affiliate_id=8, source_id=None)
        ],
        "e.json": [*(make_line() for _ in range(20)), *MALFORMED_LINES],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_id": line_id, "file_name": name, "line": text}
        for line_id, (name, text) in enumerate(lines)
    ]


def _make_landed_file_records() -> list[dict]:
    sizes = {
        "a.json": 9,
        "b.json": 0,
        "missed.json": 9,
        "empty.json": 0,
        "X.JSON": 9,
        "x_done": 1,
    }
    return [
        {"file_name": name, "size_bytes": size, "modified_at": NOON}
        for name, size in sizes.items()
    ]


def _make_warehouse_event(choice) -> dict:
    invalid_dates = [(2024, 2, 30), (0, 1, 1), (10000, 1, 1), (None, 1, 1)]
    date_parts = choice([(2024, 1, 10), (2024, 1, 11), *invalid_dates])
    return {
        "uuid": choice([*UUIDS[:30], "warehouse only"]),
        "id_app": choice(APP_IDS),
        "event_type": choice(EVENT_TYPES),
        "id_user": choice(["account", "", None]),
        **dict(zip(("year", "month", "day"), date_parts)),
    }


def _make_run_log(choice) -> list[dict]:
    datasets = ["a", "b", "c", "d", "A", "é", "f", "g", None]
    counts = [5, 2**31 - 1, 2**31, "7", " 8 ", 1.5, "many", None]

    def make_expectation() -> dict:
        identifiers = {
            "name": choice(["valid", "known", None]),
            "dataset": choice(datasets),
        }
        return {
            "passed_records": choice(counts),
            **identifiers,
            "failed_records": choice(counts),
        }

    def make_details(event_type: str) -> dict:
        expectations = choice(
            [
                [make_expectation(), make_expectation()],
                [make_expectation(), None],
                [],
                None,
                "none",
            ]
        )
        data_quality = {"expectations": expectations, "dropped_records": choice(counts)}
        return {
            "create_update": {},
            "user_action": {
                "action": choice(["START", " stop ", None]),
                "user_name": choice(["x", 5]),
            },
            "update_progress": {
                "state": choice(["RUNNING", "COMPLETED", "CANCELED", "failed"])
            },
            "flow_definition": {
                "output_dataset": choice(datasets),
                "input_datasets": choice(
                    [[choice(datasets), choice(datasets)], ["outside"], [], None]
                ),
            },
            "flow_progress": {
                "metrics": choice([{"num_output_rows": choice(counts)}] * 4 + [{}, 5]),
                "data_quality": choice([data_quality] * 4 + [None]),
                "status": choice(["RUNNING", "FAILED", None]),
            },
        }[event_type]

    event_types = [
        "user_action",
        "update_progress",
        *["flow_definition"] * 3,
        *["flow_progress"] * 5,
    ]
    entries = [
        make_run_log_entry("c1", 9, "create_update", update="u2"),
        make_run_log_entry("c2", 9, "create_update"),
    ]
    for i in range(300):
        event_type = choice(event_types)
        details_json = json.dumps(
            {event_type: make_details(event_type)}, ensure_ascii=False
        )
        entries.append(
            make_run_log_entry(
                f"e{i}",
                choice([0, 0, 0.5, 1, 2, 24 * 60, 72 * 60]),
                event_type,
                choice(
                    [details_json] * 9 + [details_json[:-1], f"{details_json} x", None]
                ),
                update=choice(["u1", "u1", "u2", f"solo{i}", None]),
                flow=choice(datasets),
                level=choice(["INFO", "ERROR"]),
            )
        )
    columns = ("id", "timestamp", "event_type", "level", "message", "origin", "details")
    records = [dict(zip(columns, values)) for values in entries]
    return [*records, {**records[-1], "id": "no origin", "origin": None}]


def _make_dialer_lines(choice) -> list[dict]:
    ids = [1, 2, 3, "2", "03", 4.5, "x", None]

    def make_call_attempt(**overrides) -> dict:
        return {
            "call_id": choice([*range(10, 30), *ids]),
            "campaign_id": choice(ids),
            "phone": "0012",
            "started_at": choice(TIMESTAMPS),
            "answered": choice([True, False, None]),
            "ring_seconds": 30,
            "talk_seconds": choice([0, 61, None]),
            "note": None,
        } | overrides

    def make_agent_state() -> dict:
        start = NOON + timedelta(seconds=choice([0, 10]))
        times = {
            "started_at": choice([str(start), start.isoformat()]),
            "ended_at": choice(TIMESTAMPS),
        }
        return {"agent_id": choice(ids), "status_id": choice(ids), **times}

    def make_call_leg() -> dict:
        cost = choice([0.25, 2, "0.5", "free", None])
        return {
            "leg_id": choice([*range(20), None]),
            "call_id": choice([10, 11, *ids]),
            "cost": cost,
        }

    schema_drift_attempts = [
        make_call_attempt(
            ring_seconds=2.5, note=" kept ", recording={"stored": True, "kilobytes": 9}
        ),
        make_call_attempt(talk_seconds=1.5, recording={}),
        make_call_attempt(
            talk_seconds=3.0, answered="often", recording={"kilobytes": "12"}
        ),
    ]
    return _make_line_records(
        {
            ("AttemptsRawData", "1.json"): [
                *(make_call_attempt() for _ in range(40)),
                *MALFORMED_LINES,
            ],
            ("AttemptsRawData", "2.json"): schema_drift_attempts,
            ("AgentStateRawData", "1.json"): [
                *(make_agent_state() for _ in range(120)),
                *MALFORMED_LINES,
            ],
            ("PbxBillingData", "1.json"): [make_call_leg() for _ in range(40)],
            ("LoginRawData", "1.json"): [
                {"a": 1, "A": [], "b": {}, "input_file_name": 1},
                {"a": []},
            ],
            ("MailingInformation", "1.json"): MALFORMED_LINES,
            ("not listed", "1.json"): [{"wait": 1.5}],
        }
    )


def _make_lookup_lines() -> list[dict]:
    return _make_line_records(
        {
            ("Users", "1.json"): [
                {"agent_id": 1, "name": "Old", "weekly_hours": 40},
                *MALFORMED_LINES,
            ],
            ("Users", "2.json"): [
                {"agent_id": 1, "name": "New", "login": 7},
                {"name": "No id"},
            ],
            ("Campaign", "1.json"): [
                {"campaign_id": 2, "name": "Two"},
                {"campaign_id": "2"},
            ],
            ("Campaign", "2.json"): [
                {"campaign_id": 3, "name": "Three"},
                {"name": "No id"},
            ],
            ("Info_AgentStatus", "1.json"): [{"status_id": 1, "description": "Idle"}],
            ("Reason", "1.json"): [""],
        }
    )


def _make_line_records(files: dict[tuple[str, str], list]) -> list[dict]:
    lines = [
        (*path_parts, line) for path_parts, content in files.items() for line in content
    ]
    return [
        {
            "line_id": line_id,
            "folder": folder,
            "file_name": name,
            "line": line if isinstance(line, str) else json.dumps(line),
        }
        for line_id, (folder, name, line) in enumerate(lines)
    ]
