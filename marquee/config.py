"""Column names, label tables, thresholds and wording of the people jobs.

Every operator takes a ``PeopleConfig``; ``PEOPLE`` holds the defaults of the daily
people feed. Other tables of the same shape can be handled by a different instance.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


@dataclass(frozen=True)
class ReportLabels:
    """Fixed wording of the text report (one label per line kind)."""

    title: str = "People popularity report"
    created_at: str = "Created at"
    total_rows: str = "Total rows"
    cleaned_rows: str = "Cleaned rows"
    average: str = "Average popularity"
    top_departments: str = "Top 5 departments by people:"
    department_average: str = "average"
    gender_distribution: str = "Gender distribution:"
    top_in_department: str = "Top 3 in each department:"


@dataclass(frozen=True)
class PeopleConfig:
    """Names and parameters of the people jobs."""

    # The five columns every people export must carry.
    required_columns: tuple[str, ...] = (
        "name",
        "gender",
        "known_for_department",
        "original_name",
        "popularity",
    )
    # A row without either of these is dropped by the cleaning step.
    key_columns: tuple[str, ...] = ("name", "known_for_department")
    name: str = "name"
    gender: str = "gender"
    department: str = "known_for_department"
    original_name: str = "original_name"
    score: str = "popularity"
    gender_label: str = "gender_label"
    tier: str = "popularity_tier"
    # Gender codes of the export; any other code, 0 and NULL decode to ``unknown``.
    gender_labels: Mapping[int, str] = field(
        default_factory=lambda: MappingProxyType({1: "Female", 2: "Male", 3: "Other"})
    )
    # Popularity tiers as inclusive lower bounds, highest first; below the last is ``unknown``.
    tiers: tuple[tuple[float, str], ...] = (
        (40.0, "A-list"),
        (20.0, "B-list"),
        (10.0, "C-list"),
    )
    unknown: str = "Unknown"
    top_k: int = 3
    top_n: int = 5
    min_rows: int = 9000
    quality_threshold: int = 100
    success_branch: str = "notify_success"
    warning_branch: str = "notify_warning"
    success_message: str = "Pipeline finished successfully: %d rows processed"
    warning_message: str = "WARNING: fewer rows than expected — %d"
    labels: ReportLabels = field(default_factory=ReportLabels)


PEOPLE = PeopleConfig()
