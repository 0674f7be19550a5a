"""DuckDB statements that state what each job returns, used to test the Spark plans.

Each statement reads the dataset tables as views named after them. A file
whose name starts with ``_`` is a shared prefix; a statement that begins with
``,`` continues the prefix it names in ``PREFIXES``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

PREFIXES = {
    "flag_bound_rules": ["_latest_readings"],
    "constant_runs": ["_latest_readings"],
    "flag_constant_runs": ["_latest_readings"],
    "flag_until_last_zero": ["_latest_readings"],
    "exclude_commissioning_period": ["_latest_readings"],
    "clean_meter_readings": ["_latest_readings", "_all_flags"],
    "meter_cleaning_quarantine": ["_latest_readings", "_all_flags"],
    "meter_quality_report": ["_latest_readings", "_all_flags"],
    "energy_training_features": ["_latest_readings", "_all_flags"],
    "order_and_number": ["_latest_readings"],
    "contiguous_folds": ["_latest_readings"],
    "half_split": ["_latest_readings"],
    "join_building_attributes": ["_latest_readings"],
    "join_weather": ["_latest_readings"],
    "group_frequency": ["_latest_readings"],
    "upsert_meter_readings": ["_latest_readings"],
    "house_fill_missing": ["_filled_homes"],
    "house_derived_features": ["_filled_homes"],
    "house_boxcox": ["_filled_homes"],
    "house_one_hot": ["_filled_homes"],
    "stream_meter_readings": ["_latest_readings"],
    "stream_bound_alerts": ["_latest_readings"],
    "stream_stuck_meter_alerts": ["_latest_readings"],
}


# Stream jobs whose final table equals a batch job's result share its statement.
SAME_AS = {
    "stream_meter_readings": "upsert_meter_readings",
}


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one job."""
    parts = [(SQL_DIR / f"{p}.sql").read_text() for p in PREFIXES.get(name, [])]
    parts.append((SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text())
    return "\n".join(parts)


def available() -> list[str]:
    files = {p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_")}
    return sorted(files | set(SAME_AS))
