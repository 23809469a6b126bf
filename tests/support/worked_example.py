"""Fourteen synthetic report lines with hand-computed expected output for the file jobs."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

LINES = [
    "0,1,45,0,1,0,47",
    "5,10,60,0,4,0,45",
    "10,1,46,0,4,0,47",
    "12,9,70,0,2,0,60",
    "15,3,90,0,1,1,47",
    "18,4,99,0,1,0,44",
    "20,5,99,0,1,0,61",
    "25,10,61,0,4,0,46",
    "29,1,80,1,3,0,47",
    "30,2,90,0,1,0,47",
    "3599,6,20,1,4,1,47",
    "3600,6,30,1,4,1,47",
    "7205,1,50,0,0,0,47",
    "10800,1,50,0,0,0,47",
]

# Vehicle 10 is counted twice, and 3599 and 3600 fall in different hourly windows.
EXIT_COUNTS = ["5,0,4,3", "3599,1,4,1", "3600,1,4,1"]

# Vehicle 1's first average, 45.5, does not count as over 45. Segments 44 and 61 are outside the zone.
SPEEDERS = [
    "5,0,2,[ 9 - 10 ]",
    "29,1,1,[ 1 ]",
    "30,0,1,[ 2 ]",
    "7205,0,1,[ 1 ]",
    "10800,0,1,[ 1 ]",
]

# Two hourly windows produce identical rows. Vehicles 2 and 3 tie, so the lower id is selected.
AVERAGES = [
    "1,0,45",
    "2,0,90",
    "3,0,90",
    "1,1,80",
    "6,1,20",
    "6,1,30",
    "1,0,50",
    "1,0,50",
]
FASTEST = ["2,0,90", "1,1,80", "6,1,30", "1,0,50", "1,0,50"]


def write_lines(file: Path, lines: Iterable[str], ending: str = "\n") -> str:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(line + ending for line in lines).encode())
    return str(file)


def read_csv_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all CSV files under ``folder``."""
    return sorted(
        line for file in folder.rglob("*.csv") for line in file.read_text().splitlines()
    )
