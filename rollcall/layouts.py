"""Column names, headings and field positions for the files exchanged by the jobs.

The constants define the default layout. A ``Layout`` holds registry-specific overrides.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Snapshot columns in file order, with their headings.
SNAPSHOT_HEADINGS = {
    "patient_id": "Registry ID",
    "nhs_no": "NHS number",
    "chi_no": "CHI number",
    "hsc_no": "HSC number",
    "first_name": "First name",
    "last_name": "Last name",
    "birth_date": "Date of birth",
    "death_date": "Date of death",
    "gender": "Gender",
    "postcode": "Postcode",
    "hospital": "Hospital",
}
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_HEADINGS)
SNAPSHOT_VALUES = SNAPSHOT_COLUMNS[1:]

# Request fields in file order, mapped to their source snapshot columns.
REQUEST_FIELDS = {
    "id": "patient_id",
    "nhs_no": "nhs_no",
    "forename": "first_name",
    "surname": "last_name",
    "birth_date": "birth_date",
    "death_date": "death_date",
    "sex": "gender",
    "postcode": "postcode",
}

# Tracing response fields in report order: (column, zero-based record position, heading).
_TRACED_FIELDS = (
    ("trace_code", 0, "Tracing code"),
    ("traced_nhs_no", 3, "NHS number traced"),
    ("traced_first_name", 37, "First name traced"),
    ("traced_last_name", 35, "Last name traced"),
    ("traced_alias_first_name", 41, "Alias first name traced"),
    ("traced_alias_last_name", 39, "Alias last name traced"),
    ("traced_birth_date", 29, "Date of birth traced"),
    ("traced_death_date", 33, "Date of death traced"),
    ("traced_gender", 43, "Gender traced"),
    ("traced_postcode", 55, "Postcode traced"),
    ("traced_address_1", 45, "Address 1"),
    ("traced_address_2", 47, "Address 2"),
    ("traced_address_3", 49, "Address 3"),
    ("traced_address_4", 51, "Address 4"),
    ("traced_address_5", 53, "Address 5"),
)
TRACED_HEADINGS = {column: heading for column, _, heading in _TRACED_FIELDS}
TRACED_COLUMNS = tuple(TRACED_HEADINGS)
RESPONSE_POSITIONS = {"patient_id": 1} | {
    column: pos for column, pos, _ in _TRACED_FIELDS
}

# Minimum number of fields in a complete record.
RECORD_WIDTH = 56

# These columns uniquely identify a response record and determine response precedence.
RESPONSE_ORDER = ("file_name", "line_no")

# Snapshot columns that the tracing service returns as ``traced_<name>``.
NAME_FIELDS = ("first_name", "last_name")
DATE_FIELDS = ("birth_date", "death_date")
COMPARED_FIELDS = ("nhs_no", *NAME_FIELDS, *DATE_FIELDS, "gender", "postcode")

# Two empty columns with no heading separate registry columns from traced columns in a report.
SPACERS = {"spacer_1": "", "spacer_2": ""}


@dataclass(frozen=True)
class Report:
    """A report definition: title, finding category and column-to-heading mapping."""

    title: str
    category: str | None
    headings: dict[str, str]

    @property
    def columns(self) -> list[str]:
        """Data columns in output order, excluding spacers."""
        return [column for column in self.headings if column not in SPACERS]


def _build_finding_report(
    title: str, category: str, extra_columns: list[str], traced_headings: dict[str, str]
) -> Report:
    registry_columns = [
        "patient_id",
        "first_name",
        "last_name",
        "hospital",
        "nhs_no",
        *extra_columns,
    ]
    headings = {column: SNAPSHOT_HEADINGS[column] for column in registry_columns}
    return Report(
        title, category, headings | SPACERS | traced_headings | {"comment": "Comment"}
    )


TRACED_DATA = Report("TRACED DATA", None, SNAPSHOT_HEADINGS | SPACERS | TRACED_HEADINGS)
NHS_NUM_DIFF = _build_finding_report(
    "NHS NUM DIFF",
    "nhs_number",
    ["chi_no", "hsc_no"],
    {"traced_nhs_no": "Traced NHS number"},
)
DOB_DIFF = _build_finding_report(
    "DOB DIFF", "birth_date", ["birth_date"], {"traced_birth_date": "Traced DOB"}
)
DOD_DIFF = _build_finding_report(
    "DOD DIFF", "death_date", ["death_date"], {"traced_death_date": "Traced DOD"}
)
SEX_DIFF = _build_finding_report(
    "SEX DIFF", "gender", ["gender"], {"traced_gender": "Traced gender"}
)
POSTCODE_DIFF = _build_finding_report(
    "POSTCODE DIFF", "postcode", ["postcode"], {"traced_postcode": "Traced postcode"}
)
NAME_DIFF = _build_finding_report(
    "NAME DIFF",
    "name",
    [],
    {
        "traced_first_name": "Traced first name",
        "traced_last_name": "Traced last name",
        "traced_alias_first_name": "Traced alias first name",
        "traced_alias_last_name": "Traced alias last name",
    },
)
FINDING_REPORTS = (NHS_NUM_DIFF, DOB_DIFF, DOD_DIFF, SEX_DIFF, POSTCODE_DIFF, NAME_DIFF)
REPORTS = (TRACED_DATA, *FINDING_REPORTS)
FINDING_REPORT_COLUMNS = tuple(
    dict.fromkeys(column for report in FINDING_REPORTS for column in report.columns)
)


@dataclass(frozen=True)
class Layout:
    """The file layout agreed by a registry and its tracing service. Omitted settings use defaults.

    Attributes:
        request: all request fields in file order, mapped to their source snapshot columns.
        response: zero-based position overrides for response fields.
        headings: heading overrides, keyed by default heading and applied wherever it appears.
    """

    request: Mapping[str, str] = field(default_factory=REQUEST_FIELDS.copy)
    response: Mapping[str, int] = field(default_factory=dict)
    headings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        default_headings = {
            report.headings[column] for report in REPORTS for column in report.columns
        }
        unknown = {
            *(set(self.request.values()) - set(SNAPSHOT_COLUMNS)),
            *(set(self.response) - set(RESPONSE_POSITIONS)),
            *(set(self.headings) - default_headings),
        }
        if unknown:
            raise ValueError(
                f"the layout names what does not exist: {', '.join(sorted(unknown))}"
            )
        if self.request.get("id") != "patient_id" or not all(
            map(str.isidentifier, self.request)
        ):
            raise ValueError(
                "request fields need plain names, and id must be the patient_id"
            )
        if len({pos for pos in self.positions.values() if pos >= 0}) < len(
            RESPONSE_POSITIONS
        ):
            raise ValueError("every response field needs a position of its own, from 0")
        if not all(self.headings.values()):
            raise ValueError("a heading cannot be empty")

    @property
    def positions(self) -> dict[str, int]:
        """Position of each field in a response record, with overrides applied."""
        return RESPONSE_POSITIONS | dict(self.response)

    @property
    def record_width(self) -> int:
        """Minimum number of fields in a complete record."""
        return max(self.positions.values()) + 1

    def headed(self, defaults: Mapping[str, str]) -> dict[str, str]:
        """Apply heading overrides to a mapping of columns to default headings."""
        return {
            column: self.headings.get(heading, heading)
            for column, heading in defaults.items()
        }

    def report(self, default_report: Report) -> Report:
        """Return a copy of the report with heading overrides applied."""
        return replace(default_report, headings=self.headed(default_report.headings))


DEFAULT_LAYOUT = Layout()
