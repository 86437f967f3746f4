"""SQL over the view of cleaned people; jobs run from CSV paths."""

from __future__ import annotations

import dataclasses

import pytest

from marquee.config import PEOPLE
from marquee.operators.cleaning import clean_people
from marquee.operators.sql_view import ask
from marquee.plans import file_jobs
from marquee.workspace import new_folder


def test_sql_over_the_people_view(spark):
    # made-up people rows
    rows = [(1, "A", "Acting", 50.0), (1, "A", "Acting", 12.0), (2, "B", "Sound", 41.0),
            (3, "C", "Sound", None), (4, None, "Sound", 99.0), (5, "E", "", 45.0)]
    people = clean_people(spark.createDataFrame(
        [(i, n, 1, d, n, p) for i, n, d, p in rows],
        "person_id long, name string, gender int, known_for_department string, original_name string, popularity double"))
    got = {r.popularity_tier: tuple(r)[1:] for r in ask(people).collect()}
    assert got == {"A-list": (2, 2, 45.5), "C-list": (1, 1, 12.0), "Unknown": (1, 1, None)}
    assert ask(people, "SELECT max(name) AS last FROM people").first().last == "C"


def test_jobs_from_csv_files(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # made-up export file
    lines = ["name,gender,known_for_department,original_name,popularity"]
    lines += [f"P{i},{i % 3},Acting,O{i},{i}.25" for i in range(120)]
    (folder / "people_2026-01-01.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    config = dataclasses.replace(PEOPLE, min_rows=100)
    out = file_jobs.full_people_report_job_for_path(spark, str(folder),
                                                    new_folder(spark, "t-path"), config)
    row = out.first()
    assert row.outcome == "notify_success" and row.cleaned_rows == 120
    ingest = file_jobs.ingest_people_job_for_path(spark, str(folder),
                                                  new_folder(spark, "t-path-ingest"), config)
    assert ingest.first().outcome == "written"
    with pytest.raises(FileNotFoundError):
        file_jobs.full_people_report_job_for_path(spark, str(tmp_path / "absent.csv"),
                                                  new_folder(spark, "t-missing"))
