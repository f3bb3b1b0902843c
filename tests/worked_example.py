"""Synthetic registry data and responses, with hand-computed expected outputs.

Patient 1 is in both cohort groups and gets a hospital from a feed. Patient 2 has tied addresses and
an undated hospital number. Patient 6 has no manual demographics and only an undated address.
Patient 8 has no response. Patients 3 (a test patient), 4 (null flag), 5 (non-cohort group) and
7 (no patients row) are excluded. Together, the three responses trigger all fifteen rules.
"""

from datetime import date, datetime

from tests.support import make_response_record

Y2020, Y2021, Y2022 = (datetime(year, 1, 1) for year in (2020, 2021, 2022))

REGISTRY = {
    "patients": [
        (1, False),
        (2, False),
        (3, True),
        (4, None),
        (5, False),
        (6, False),
        (8, False),
    ],
    "group_patients": [
        *((patient_id, 123) for patient_id in (1, 2, 3, 7, 8)),
        *((patient_id, 141) for patient_id in (1, 4, 6)),
        (5, 999),
    ],
    "care_groups": [
        (200, "North", "HOSPITAL"),
        (201, "South", "HOSPITAL"),
        (202, "Study", "OTHER"),
    ],
    "patient_numbers": [
        (1, "4000000001", "MANUAL", 120, Y2020),
        (1, "0100000001", "MANUAL", 121, Y2020),
        (1, "3000000001", "MANUAL", 122, Y2020),
        (1, "H1", "MANUAL", 200, Y2020),
        (1, "H2", "FEED", 201, Y2021),
        (1, "S1", "MANUAL", 202, Y2022),
        (2, "4000000002", "FEED", 120, Y2020),
        (2, "H3", "MANUAL", 200, None),
        (2, "H4", "MANUAL", 201, Y2021),
    ],
    "patient_demographics": [
        (1, "MANUAL", "Ann, Marie", "Lee", date(1980, 3, 4), None, 2, 1, Y2020),
        (2, "MANUAL", "Bo", "Ray", date(1975, 1, 1), date(2020, 5, 6), 1, 1, Y2020),
        (6, "FEED", "Cy", "Fox", date(1990, 7, 8), None, 1, 1, Y2020),
        (8, "MANUAL", "Di", "Oak", date(1960, 2, 2), None, 2, 1, Y2020),
    ],
    "patient_addresses": [
        (1, "MANUAL", "AA1 1AA", Y2020),
        (1, "MANUAL", "BB2 2BB", Y2021),
        (1, "FEED", "CC3 3CC", Y2022),
        (2, "MANUAL", "DD4 4DD", Y2021),
        (2, "MANUAL", "EE5 5EE", Y2021),
        (6, "MANUAL", "FF6 6FF", None),
    ],
}

SNAPSHOT_TEXT = (
    "Registry ID,NHS number,CHI number,HSC number,First name,Last name,"
    "Date of birth,Date of death,Gender,Postcode,Hospital\r\n"
    "1,4000000001,0100000001,3000000001,Ann Marie,Lee,1980-03-04,,2,BB2 2BB,South\r\n"
    "2,,,,Bo,Ray,1975-01-01,2020-05-06,1,DD4 4DD,North\r\n"
    "2,,,,Bo,Ray,1975-01-01,2020-05-06,1,EE5 5EE,North\r\n"
    "6,,,,,,,,,,\r\n"
    "8,,,,Di,Oak,1960-02-02,,2,,\r\n"
)

_RESPONSE_FIELDS = (
    "nhs_no",
    "first_name",
    "last_name",
    "birth_date",
    "death_date",
    "gender",
    "postcode",
)
RESPONSES = [
    make_response_record(patient_id, **dict(zip(_RESPONSE_FIELDS, values)))
    for patient_id, *values in [
        ("1", "4000000009", "ANN MARIE", "Kim", "198003", "2022", "1", "bb2 2bb"),
        ("2", "4000000002", "Rob", "", "1975", "202005", "1", "EE5 5EE"),
        ("6", "", "Cy", "Fox", "1990/07/08", "20230910", "1", "FF6 6FF"),
    ]
]

# Expected lines of the six finding reports, header row first.
REPORT_LINES = {
    "NHS NUM DIFF": [
        "Registry ID,First name,Last name,Hospital,NHS number,CHI number,HSC number,,,"
        "Traced NHS number,Comment",
        "1,Ann Marie,Lee,South,4000000001,0100000001,3000000001,,,4000000009,NHS number different",
        "2,Bo,Ray,North,,,,,,4000000002,NHS number missing in registry",
    ],
    "DOB DIFF": [
        "Registry ID,First name,Last name,Hospital,NHS number,Date of birth,,,Traced DOB,Comment",
        "1,Ann Marie,Lee,South,4000000001,,,,1980-03-01,Auto filled day",
        "2,Bo,Ray,North,,,,,1975-01-01,Auto filled month and day",
        "1,Ann Marie,Lee,South,4000000001,1980-03-04,,,1980-03-01,Date of birth different",
        "6,,,,,,,,1990-07-08,Date of birth missing in registry",
    ],
    "DOD DIFF": [
        "Registry ID,First name,Last name,Hospital,NHS number,Date of death,,,Traced DOD,Comment",
        "1,Ann Marie,Lee,South,4000000001,,,,2022-01-01,Auto filled month and day",
        "2,Bo,Ray,North,,,,,2020-05-01,Auto filled day",
        "1,Ann Marie,Lee,South,4000000001,,,,2022-01-01,Date of death missing in registry",
        "2,Bo,Ray,North,,2020-05-06,,,2020-05-01,Date of death different",
        "6,,,,,,,,2023-09-10,Date of death missing in registry",
    ],
    "SEX DIFF": [
        "Registry ID,First name,Last name,Hospital,NHS number,Gender,,,Traced gender,Comment",
        "1,Ann Marie,Lee,South,4000000001,2,,,1,Gender different",
        "6,,,,,,,,1,Gender missing in registry",
    ],
    "POSTCODE DIFF": [
        "Registry ID,First name,Last name,Hospital,NHS number,Postcode,,,Traced postcode,Comment",
        "1,Ann Marie,Lee,South,4000000001,BB2 2BB,,,bb2 2bb,Postcode different",
        "6,,,,,,,,FF6 6FF,Postcode missing in registry",
    ],
    "NAME DIFF": [
        "Registry ID,First name,Last name,Hospital,NHS number,,,Traced first name,Traced last name,"
        "Traced alias first name,Traced alias last name,Comment",
        "6,,,,,,,Cy,Fox,,,Both names different",
    ],
}

RUN_TIME = datetime(2024, 3, 5, 12, 30)

# Only patient 1 changes: patient 2 already has a date of death, and 6 has no manual row to update.
BACKFILLED = [
    (
        1,
        "MANUAL",
        "Ann, Marie",
        "Lee",
        date(1980, 3, 4),
        date(2022, 1, 1),
        2,
        2518,
        RUN_TIME,
    ),
    *REGISTRY["patient_demographics"][1:],
]
