"""Synthetic tables sampled from small value pools to combine ties, blanks and other edge cases."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_response_record

NAMES = [
    *(None, "", " ", "Ann", "ann", "Anne", "Nan", " Ann ", "Bo", "A,nn", ",", "#Bo"),
    *("Strauß", "STRAUSS", "Zoë", "Zoe", 'Bo "B"', '"', "back\\slash\\", "😀nn"),
]
MULTILINE_NAMES = ["two\nlines", "two\r\nlines", "ends\r"]
NUMBERS = [
    *(
        None,
        "",
        " ",
        "9999999999",
        "7",
        "x",
        "9434765919",
        "943 476 5919",
        "943,4765919",
    ),
    *(
        "9434765991",
        "9434765918",
        "0000000019",
        "0100000002",
        "٩434765919",
        "94347659190",
    ),
]
POSTCODES = [
    None,
    "",
    " ",
    ",",
    "AB1 2CD",
    "ab1 2cd",
    "AB12CD",
    "AB1,2CD",
    "AB1 2DC",
    "QQ99 9QQ",
]
DATES = [
    None,
    *map(date.fromisoformat, ["1980-03-04", "1980-04-03", "2020-01-01", "0403-01-01"]),
]
TRACED_DATES = [
    *(
        "",
        "",
        "",
        " ",
        "UNKNOWN",
        "19800304",
        "19800403",
        "1980/03/04",
        "1980",
        "198003",
        "800304",
    ),
    *(
        "20200101",
        "20231231",
        "19800230",
        "04/03/1980",
        "0000",
        "0403",
        "1980034",
        "198003041230",
    ),
]
TIMESTAMPS = [
    None,
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 23, 59, 59, 999999),
    datetime(2023, 9, 24, 2, 30),
    datetime(2024, 1, 10, 23, 59),
    datetime(2024, 1, 11),
    datetime(2026, 1, 1),
]
SOURCES = ["MANUAL"] * 6 + ["FEED", "IMPORT", "manual", "", None]
IDS = [None, -5, 0, *[1] * 3, *range(2, 60), 2**62]
BATCHES = [date(2023, 9, 20), date(2024, 1, 10), date(2024, 2, 29), date(2024, 6, 1)]
UNSENT_BATCHES = [date(2023, 12, 1), date(2024, 9, 1)]
GROUPS = [
    (120, "NHS", "OTHER"),
    (123, "Cohort", "COHORT"),
    (200, "North, Upper", "HOSPITAL"),
    (200, "North, Upper", "HOSPITAL"),
    (201, 'The "South" / Wing', "HOSPITAL"),
    (201, "Annexe\r", "HOSPITAL"),
    (202, None, "HOSPITAL"),
    (203, "", "HOSPITAL"),
    (204, "North, Upper", "HOSPITAL"),
    (205, "Lower case", "hospital"),
    (None, "No id", "HOSPITAL"),
]
HOSPITALS = [None, "", "North Upper", 'The "South" / Wing', "Hôpital " * 40, "Annexe\r"]


def generate_edge_case_tables(seed):
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(count, *value_pools):
        return [
            tuple(rng.choice(values) for values in value_pools) for _ in range(count)
        ]

    names = NAMES + MULTILINE_NAMES
    issuers = [None, 120, 120, 120, 121, 122, *range(200, 207)]
    numbers = NUMBERS + [f"12345678{n:02d}" for n in range(25)]
    death_dates = DATES + [None] * 5
    genders = [None, 0, 1, 2, 9, 10]
    user_ids = [None, 1, 2518]
    return {
        "patients": sample_rows(110, IDS, [False, False, False, True, None]),
        "care_groups": GROUPS,
        "group_patients": sample_rows(180, IDS, [123, 141, 141, 200, 999, None]),
        "patient_numbers": sample_rows(380, IDS, numbers, SOURCES, issuers, TIMESTAMPS),
        "patient_demographics": sample_rows(
            170,
            IDS,
            SOURCES,
            names,
            names,
            DATES,
            death_dates,
            genders,
            user_ids,
            TIMESTAMPS,
        )
        * 2,
        "patient_addresses": sample_rows(400, IDS, SOURCES, POSTCODES, TIMESTAMPS),
        "audit_snapshots": _generate_snapshots(rng, sample_rows),
        "response_lines": _generate_responses(rng),
        "run_log": [
            (1, f"INFO - registry_audit_file_{BATCHES[0]}_to_trace.csv"),
            (2, f"INFO - registry_audit_file_{BATCHES[1]}_to_trace.csv"),
            (3, f"INFO - registry_audit_file_{BATCHES[3]}_to_trace.csv"),
            (
                9,
                f"INFO - registry_audit_file_{BATCHES[2]} after registry_audit_file_2024-09-01",
            ),
            (
                10,
                "INFO - registry_audit_file_2023-02-29 then registry_audit_file_2023-12-01",
            ),
            (11, "INFO - registry not reachable"),
        ],
    }


def _generate_snapshots(rng, sample_rows):
    ids = ["", "007", "-5", *map(str, [1] * 8), *map(str, range(2, 30))]
    names = NAMES + MULTILINE_NAMES
    dates = ["", *(day and day.isoformat() for day in DATES)]
    value_pools = [
        ids,
        NUMBERS,
        NUMBERS,
        NUMBERS,
        names,
        names,
        dates,
        dates + [None] * 6,
    ]
    value_pools += [[None, "", "0", "1", "2"], POSTCODES, HOSPITALS]
    return [
        (batch_date, line_no, *values)
        for batch_date in BATCHES + UNSENT_BATCHES
        for line_no, values in zip(
            rng.sample(range(-(10**12), 10**12), 60), sample_rows(60, *value_pools)
        )
    ]


def _generate_responses(rng):
    ids = ["", " 2", "07", "007", "-5", *map(str, [1] * 8), *map(str, range(2, 33))]
    names = [name or "" for name in NAMES]

    def generate_record():
        return make_response_record(
            rng.choice(ids),
            width=rng.choice([56] * 12 + [1, 2, 55, 57, 70]),
            code=rng.choice(["M1", "M2", "N1", "", "#1"]),
            nhs_no=rng.choice(NUMBERS),
            birth_date=rng.choice(TRACED_DATES),
            death_date=rng.choice(TRACED_DATES),
            gender=rng.choice(["", "1", "2", "M", "12"]),
            postcode=rng.choice(POSTCODES),
            address_1=rng.choice(["", "Flat 1, High St", 'The "Lodge", Lane', "a\rb"]),
            **{
                f"{prefix}{part}_name": rng.choice(names)
                for prefix in ("", "alias_")
                for part in ("first", "last")
            },
        )

    files = {}
    for batch_date in [*BATCHES, date(2019, 1, 1), "2024-13-01"]:
        body = [generate_record() for _ in range(45)]
        late_records = [generate_record() for _ in range(25)] + body[:3] * 2
        stem = f"registry_audit_file_{batch_date}"
        files[f"a {stem}.csv"] = [
            "",
            "HDR,1,x",
            *body[:9],
            "",
            *body[9:],
            "TRL,1,45",
            "",
        ]
        files[f"B+{stem}%20é.csv"] = [
            generate_record(),
            *late_records,
            " ",
            generate_record(),
        ]
        files[f"{stem}_resent"] = ["HDR,2,y", *body, '"TRL",2,"0045"' + "," * 53]
        files[f"{stem}_shuffled"] = ["HDR,1,x", *reversed(body), "TRL,1,45 "]
    files |= {
        "empty": [""],
        "only trailer": ["TRL,1,0"],
        "_no records": ["HDR", "TRL,1,0"],
    }
    rows = []
    for file_name, lines in files.items():
        start = datetime.combine(rng.choice(BATCHES), datetime.min.time())
        received_at = start + timedelta(
            days=rng.choice([0, 4, 7, 90]), hours=rng.choice([0, 2.5])
        )
        # Some files arrive more than a year after their batch.
        received_at += timedelta(days=500 * (len(rows) % 3 == 1))
        rows += [
            (file_name, 3 * i - 4, received_at, line) for i, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows
