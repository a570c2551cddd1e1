"""Small synthetic tables of edge cases that still satisfy the warehouse's constraints.

Values are drawn from short lists, so ties, duplicates and boundary values are common. The data is skewed:
one route holds a third of the trips. Some text is deliberately malformed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from coachyard.functions.feed import MISSING_TOKENS
from coachyard.schema import CORE_TABLES, FEED_HEADERS, INCOMING_TABLES
from tests.support import Trip, create_arrow_table

EMPTY_TERMINAL, NEGATIVE_TERMINAL = 0, -3

TERMINALS = {
    1: "Norte",
    2**40: 'Sur; "nueva"',
    EMPTY_TERMINAL: " ",
    NEGATIVE_TERMINAL: "🚌" * 100,
    9: "Sin uso",
}
SUBREGIONS = {1: "Oriente", 2: "ORIENTE", 5: "Urabá", 6: "Sin ciudades"}
CLASSES = {1: "Bus", 2: "BUS", 2**33: "na", 4: "Chiva"}
CITIES = {
    1: ("La Unión", 1),
    2: ("La Unión", 2),
    -7: ("Dos\nlíneas", 5),
    2**35: ("Ｚ", 5),
    5: ("😀", 1),
    6: ("Sola", 2),
}
COMPANIES = {
    -2: "Rápido Ocho",
    1: "RAPIDO  OCHO ",
    2: "Ra\u0301pido Ocho",
    3: "Rápido Och",
    2**34: "Rápido Ochoa",
    5: "x" * 255,
    6: "Flota 🚌",
    7: "Flota 🚐",
    **{100 + i: f"Línea {i * 37:04d}" for i in range(40)},
}

# Dates covering month boundaries, a holiday and the preceding weeks, and two daylight saving transitions.
DAYS = [
    *(date(2024, 11, day) for day in (3, 27, 30)),
    *(date(2024, 12, day) for day in (1, 4, 11, 18, 24, 25, 25, 26, 31)),
    date(2024, 3, 10),
    date(2025, 1, 1),
]
MINUTES_OF_DAY = [
    0,
    5,
    10,
    30,
    31,
    60,
    90,
    150,
    359,
    360,
    599,
    600,
    959,
    960,
    1199,
    1200,
    1409,
    1435,
    1439,
]
DURATIONS = [-3, -2, 0, 1, 60, 60, 60, 61, 70, 71, 1440, 1441, 525_600]
COUNTS = [-5, 0, 0, 1, 10, 10, 23, 137]

BAD_TIMES = [
    "31/11/2024 10:00",
    "1/12/24 6:05",
    "1/12/2024 24:00",
    "01/12/2024 06:05:00",
    "01/12/2024 06:5 ",
    "x",
]
BAD_COUNTS = ["+5", "1e3", "5.", ".5", " 5", "2147483647.5", "٣"]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all ten tables as Parquet. Tables missing from `tables` are written empty."""
    for table in (*CORE_TABLES, *INCOMING_TABLES):
        pq.write_table(
            create_arrow_table(table.ddl, tables.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Sequence]]:
    rng = Random(seed)
    trips = [_make_trip(rng, 2**31 - 300 + 2 * i) for i in range(500)]
    trips += [rng.choice(trips)._replace(trip_id=-i) for i in range(30)]
    trips += [
        trips[0]._replace(trip_id=i, terminal_id=1, passengers=2**31 - 1)
        for i in (1, 2)
    ]
    trips.append(
        Trip(
            3,
            1,
            7,
            6,
            1,
            datetime(1969, 12, 31, 22, 30),
            datetime(1969, 12, 31, 23, 59),
            -(2**31),
        )
    )
    rng.shuffle(trips)
    return {
        "terminals": list(TERMINALS.items()),
        "subregions": list(SUBREGIONS.items()),
        "vehicle_classes": list(CLASSES.items()),
        "companies": list(COMPANIES.items()),
        "cities": [(city_id, *city) for city_id, city in CITIES.items()],
        "trips": trips,
        "daily_stats": _make_daily_stats(rng, trips),
        "arrivals": _make_arrivals(rng, trips),
        "arrival_files": _make_arrival_files(rng, trips),
        "staged_trips": _make_staged_trips(rng, trips),
    }


def csv_text(rng: Random, records: Sequence[Sequence[str | None]]) -> str:
    """Serialize records as valid CSV with random column order, quoting, line endings, blank lines and BOM."""
    column_order = rng.sample(range(9), 9)
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, delimiter=";", lineterminator=line_ending, quoting=quoting
    )
    for fields in (FEED_HEADERS.values(), *records):
        buffer.write(line_ending * rng.choice([0, 0, 0, 2]))
        writer.writerow([*fields, "extra"][field_index] for field_index in column_order)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def _make_trip(rng: Random, trip_id: int) -> Trip:
    if rng.random() < 1 / 3:
        terminal = 1
        city = 1
        company = rng.choice([key for key in COMPANIES if key >= 100])
    else:
        terminal = rng.choice(list(TERMINALS)[:4])
        city = rng.choice(list(CITIES)[1:5])
        company = rng.choice([5, 6] if city == 5 else [-2, 1, 2, 3, 100])
    passengers = {EMPTY_TERMINAL: 0, NEGATIVE_TERMINAL: rng.choice([-8, 1])}.get(
        terminal, rng.choice(COUNTS)
    )
    arrived_at = datetime.combine(rng.choice(DAYS), time()) + timedelta(
        minutes=rng.choice(MINUTES_OF_DAY)
    )
    departed_at = arrived_at - timedelta(minutes=rng.choice(DURATIONS))
    return Trip(
        trip_id,
        terminal,
        company,
        city,
        rng.choice(list(CLASSES)[:3]),
        departed_at,
        arrived_at,
        passengers,
    )


def _make_daily_stats(rng: Random, trips: list[Trip]) -> list[tuple]:
    stats = {
        (day, 9, company): (0, 0, None) for day in DAYS[6:10] for company in (1, 2)
    }
    for trip in rng.sample(trips, 150):
        minutes = (trip.arrived_at - trip.departed_at) // timedelta(minutes=1)
        key = (trip.arrived_at.date(), trip.terminal_id, trip.company_id)
        stats[key] = (
            rng.choice([1, 1, 2]),
            trip.passengers,
            rng.choice([minutes, minutes, None]),
        )
    timestamp = datetime(2024, 3, 10, 2, 30)
    return [
        (3 * i, *key, *values, timestamp)
        for i, (key, values) in enumerate(stats.items())
    ]


def _make_records(
    rng: Random, trips: list[Trip], malformed: bool
) -> list[list[str | None]]:
    def format_timestamp(ts: datetime) -> str:
        unpadded = f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute}"
        return rng.choice([unpadded, f"{ts:%d/%m/%Y %H:%M}"])

    records = []
    for _ in range(rng.randint(1, 30)):
        trip = rng.choice([rng.choice(trips[:40]), _make_trip(rng, 0)])
        city, subregion_id = CITIES[trip.origin_city_id]
        names = [
            TERMINALS[trip.terminal_id],
            COMPANIES[trip.company_id],
            SUBREGIONS[subregion_id],
            city,
        ]
        count = f"{trip.passengers}{rng.choice(['', '', '.0', '.49'])}"
        fields = [
            *names,
            CLASSES[trip.vehicle_class_id],
            format_timestamp(trip.departed_at),
            format_timestamp(trip.arrived_at),
            count,
        ]
        if rng.random() < 0.2:
            field_index = rng.randrange(5)
            fields[field_index] = rng.choice(
                [
                    fields[field_index].upper(),
                    fields[field_index][:-1] + "q",
                    "Nueva",
                    "Otra\r\n",
                ]
            )
        if rng.random() < 0.2:
            fields[rng.randrange(8)] = rng.choice([None, *MISSING_TOKENS])
        if malformed and rng.random() < 0.5:
            field_index = rng.randrange(8)
            too_long = ["ñ" * (256 if field_index == 1 else 101)]
            fields[field_index] = rng.choice(
                too_long
                if field_index < 5
                else BAD_TIMES if field_index < 7 else BAD_COUNTS
            )
        records += [fields] * rng.choice([1, 1, 1, 2])
    return records


def _make_arrivals(rng: Random, trips: list[Trip]) -> list[tuple]:
    files = [_make_records(rng, trips, malformed=i % 5 == 0) for i in range(18)]
    files += [files[1], files[1][::-1]]
    arrivals = []
    for file_id, records in zip([-4, 2**62, *rng.sample(range(50), 18)], files):
        received_at = datetime.combine(rng.choice(DAYS), time(2, 30))
        arrivals += [
            (file_id, 2 * line_index + 1, received_at, *fields)
            for line_index, fields in enumerate(records)
        ]
    return rng.sample(arrivals, len(arrivals))


def _make_arrival_files(rng: Random, trips: list[Trip]) -> list[tuple]:
    texts = [
        csv_text(rng, _make_records(rng, trips, malformed=i % 4 == 3))
        for i in range(10)
    ]
    header = ";".join(FEED_HEADERS.values())
    texts += [
        "",
        "\n\n",
        header,
        f"{header}\nNorte;Corta\n",
        texts[0],
        texts[1].replace("subregion", "region"),
    ]
    return [
        (
            7 * i - 7,
            "llegadas.csv",
            datetime.combine(rng.choice(DAYS), time(2, 30)),
            text,
        )
        for i, text in enumerate(texts)
    ]


def _make_staged_trips(rng: Random, trips: list[Trip]) -> list[tuple]:
    staged_rows = []
    for i in range(200):
        batch_id = i % 20 - 2
        values = list(_make_trip(rng, 10**12 + i))
        if batch_id > 3:
            values[0] = rng.choice([values[0], 77, rng.choice(trips[:30]).trip_id])
        if batch_id > 0 and rng.random() < 0.4:
            invalid_fields = [
                (rng.randrange(8), None),
                (rng.randint(1, 4), 999),
                (7, 2**31),
                (7, -(2**31) - 1),
            ]
            field_index, values[field_index] = rng.choice(invalid_fields)
        row = (batch_id, datetime(2025, 1, rng.randint(1, 2)), *values)
        staged_rows += [row] * (2 if batch_id > 10 and i % 3 == 0 else 1)
    return staged_rows
