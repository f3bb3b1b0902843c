"""Configuration of registry-specific codes and limits."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from rollcall.layouts import Layout


@dataclass(frozen=True)
class Settings:
    """Registry code mappings and lookup service limits.

    Attributes:
        cohort_groups: groups whose members are sent for lookup.
        nhs_group: the group that issues NHS numbers (England and Wales).
        chi_group: the group that issues CHI numbers (Scotland).
        hsc_group: the group that issues HSC numbers (Northern Ireland).
        manual_source: the ``source_type`` of rows entered manually by staff.
        hospital_type: the ``type`` of groups that are hospitals.
        filler_birth_date: the placeholder that staff enter for an unknown date of birth.
        filler_postcode: the placeholder that staff enter for an unknown postcode.
        catch_all_variants: a registration with more distinct numbers, names and postcodes than
            this is assumed to mix several people's data and is linked on its latest details only.
        rows_per_request_file: the maximum number of rows that the service accepts per file.
        release_by_manifest: whether the service discovers request files through a manifest. Enable
            this if the inbox is on an object store, where directory renames are not atomic.
        audit_user: the user id recorded on rows updated by a backfill.
        state_buckets: the number of buckets, keyed by patient, for a new stored table or stream.
            Updates touch only the affected buckets; aim for a few hundred megabytes per bucket.
        layout: the request fields, response field positions and column headers.
    """

    cohort_groups: tuple[int, ...] = (123, 141)
    nhs_group: int = 120
    chi_group: int = 121
    hsc_group: int = 122
    manual_source: str = "MANUAL"
    hospital_type: str = "HOSPITAL"
    filler_birth_date: str = "1900-01-01"
    filler_postcode: str = "QQ99 9QQ"
    catch_all_variants: int = 33
    rows_per_request_file: int = 450_000
    release_by_manifest: bool = False
    audit_user: int = 2518
    state_buckets: int = 16
    layout: Layout = field(default_factory=Layout)

    def __post_init__(self) -> None:
        if not self.cohort_groups:
            raise ValueError("cohort_groups must name at least one group")
        if min(self.rows_per_request_file, self.state_buckets) < 1:
            raise ValueError(
                "rows_per_request_file and state_buckets must be at least 1"
            )

    @property
    def national_groups(self) -> dict[str, int]:
        """Mapping from each national number column in the extract to its issuing group."""
        return {
            "nhs_no": self.nhs_group,
            "chi_no": self.chi_group,
            "hsc_no": self.hsc_group,
        }

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file keyed by attribute name; omitted keys use the defaults."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if "cohort_groups" in config:
            config["cohort_groups"] = tuple(config["cohort_groups"])
        return cls(**config | {"layout": Layout(**config.get("layout", {}))})


DEFAULTS = Settings()
