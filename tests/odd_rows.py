"""Edge-case rows for each rule, appended to the smallest archive.

All rows, including the corrupt lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyferry.sources.archive import TABLES

KEY_COLUMNS = "AAR MND DAG TIM PROG"
WRITE_TIME = datetime(2014, 3, 1, 12)

# These timestamps fall in the DST gap (02:00 to 03:00) of the test session's time zone.
DST_GAP_TIME = datetime(2001, 3, 25, 2)
DST_GAP_WRITE_TIME = datetime(2014, 3, 30, 2, 30)

SPECIAL_CHARS_MODEL = "Ø'L ${1}"

TABLE_COLUMNS = {
    f"{SPECIAL_CHARS_MODEL}_800001": f"{KEY_COLUMNS} TT",
    "VELDA1_800001": f"{KEY_COLUMNS} TT TT_K TD FF RR UU XX",
    "VELDA2_800001": f"{KEY_COLUMNS} NIVA TT CH CL",
    "KORVIK1_800001": f"{KEY_COLUMNS} TT NIVA",
    "VELDA1_800002": f"{KEY_COLUMNS} TT",
    "VELDA1_800003": f"{KEY_COLUMNS} TT",
    "VELDA1_800004": f"{KEY_COLUMNS} TT",
    "ONDRA1_800001": f"{KEY_COLUMNS} TT",
    "TESSAL1_800001": "AAR MND DAG",
    "_odd.name/with:50%_800001": f"{KEY_COLUMNS} TT REMARK",
    "NOUNDERSCORE": "TT",
}


def build_source_row(
    table: str, *time_fields: int | None, **values: float | None
) -> dict:
    return {
        "table_name": table,
        **dict(zip(("aar", "mnd", "dag", "tim", "prog"), time_fields, strict=True)),
        **values,
    }


def build_fact(
    value: float,
    valid: datetime = datetime(2001, 1, 3, 6),
    lead_hours: float = 6,
    **overrides: object,
) -> dict:
    return {
        "dataprovider": "velda40",
        "namespace": "1,2,3",
        "placename": "800001",
        "reference_time": valid - timedelta(hours=lead_hours),
        "valid_from": valid,
        "valid_to": valid,
        "value_parameter": "dry bulb temperature",
        "level_parameter": "metres over ground",
        "level_from": 1.5,
        "level_to": 1.5,
        "value": value,
        "stored_at": WRITE_TIME,
    } | overrides


def build_text_file_rows(
    path: str, *lines: str | None, step: int = 1, written: datetime = WRITE_TIME
) -> list[dict]:
    numbered_lines = [(1 + step * index, line) for index, line in enumerate(lines)] or [
        (0, None)
    ]
    return [
        {"file_path": path, "line_no": line_no, "line": line, "modified_at": written}
        for line_no, line in numbered_lines
    ]


def build_load_line(
    value: str = "280",
    place: str = "800001",
    valid: str = "2001-01-03T06:00:00+00",
    level: str = "1.5",
) -> str:
    fields = (
        value,
        place,
        "2001-01-03T00:00:00+00",
        valid,
        valid,
        "dry bulb temperature",
        "metres over ground",
        level,
        level,
    )
    return "".join(f"{field}\t" for field in fields)


def _build_source_rows() -> list[dict]:
    surface = "VELDA1_800001"
    upper_air = "VELDA2_800001"
    return [
        *(build_source_row(surface, 2001, 1, 3, 6, 6, tt=tt) for tt in (1.0, 2.0, 3.0)),
        *(
            build_source_row(surface, 2001, 1, 3, 9, 9, tt=tt)
            for tt in (1.0, 2.0, 3.0, 3.0, None)
        ),
        build_source_row(surface, 2001, 1, 3, 12, 12, tt=0.0, rr=1e-7),
        build_source_row(surface, 2001, 1, 3, 12, 12, tt=-0.0, rr=1e-7),
        build_source_row(surface, 2001, 1, 3, 12, 12, tt=0.0, rr=1e-7, xx=1.0),
        build_source_row(
            surface,
            2001,
            1,
            3,
            21,
            -3,
            tt=1.005,
            tt_k=2.675,
            td=-0.004,
            ff=0.125,
            uu=-1.005,
            xx=1e40,
        ),
        build_source_row(surface, 2001, 1, 4, 24, 24, tt=5.0),
        build_source_row(surface, 2001, 1, 5, 0, 24, tt=6.0, niva=850, p=1000.0),
        build_source_row(surface, 2001, 1, 5, 0, 24, tt=7.001),
        build_source_row(surface, 2001, 1, 5, 0, 24, tt=7.002),
        build_source_row(surface, 2001, 3, 25, 2, 0, tt=4.0),
        build_source_row(surface, 2001, 3, 25, 5, 3, tt=4.0),
        build_source_row(surface, 2001, 12, 31, 24, 24, tt=4.0),
        build_source_row(surface, 1994, 12, 31, 24, 720, tt=4.0),
        build_source_row(surface, 9999, 12, 31, 23, 0, tt=4.0),
        build_source_row(surface, 1, 1, 2, 0, 0, tt=4.0),
        build_source_row(
            upper_air, 2001, 1, 3, 6, 6, niva=850, tt=-5.0, ch=10.0, cl=20.0
        ),
        build_source_row(upper_air, 2001, 1, 3, 6, 6, niva=None, tt=-6.0),
        build_source_row(f"{SPECIAL_CHARS_MODEL}_800001", 2001, 1, 3, 6, 6, tt=2.5),
        build_source_row("KORVIK1_800001", 2001, 1, 3, 6, 6, niva=850, tt=2.5),
        *(
            build_source_row(f"VELDA1_80000{station}", 2001, 1, day, 6, 6, tt=1.0)
            for station in (2, 3, 4)
            for day in (1, 2, 3, 4, 5)
        ),
        build_source_row("ONDRA1_800001", 2001, 1, 3, 6, 6, tt=1.0),
        *(
            build_source_row("ONDRA1_800001", *time_fields, tt=1.0)
            for time_fields in [
                (1900, 2, 29, 0, 0),
                (0, 1, 1, 0, 0),
                (10000, 1, 1, 0, 0),
                (2002, 1, 1, -1, 0),
                (2002, 13, 1, 25, None),
            ]
        ),
        *(
            build_source_row(table, 2001, 1, 3, 6, 6, tt=1.0)
            for table in (
                "TESSAL1_800001",
                "SKARNET1_800001",
                "_odd.name/with:50%_800001",
                "NOUNDERSCORE",
                "",
                "800001",
            )
        ),
    ]


def _build_spool_lines() -> list[dict]:
    header = f"{KEY_COLUMNS} TT"
    line = "2001 1 3 6 6 1.00"
    files = {
        "late header": [
            line,
            "",
            None,
            " \t",
            header,
            line,
            f" {line}",
            header.replace(" ", "\t"),
        ],
        "spelling+50%": [
            f"{KEY_COLUMNS} TT_K TT.K tt UU",
            "2001.0 +1 03 24. -3.00 .5 NA 1 -0",
            "2001 3 25 2 0 1 2 3 NA",
        ],
        "upper": [
            f"{KEY_COLUMNS} NIVA TT",
            "2001 1 3 6 6 850.00 1",
            "2001 1 3 6 6 NA 2",
            "2001 1 3 6 6 850.5 3",
        ],
        "keys only": [KEY_COLUMNS, "2001 1 3 6 6"],
        "short": ["AAR MND", "2001 1"],
        "twice": [f"{header} TT", f"{line} 2"],
        "conflict": [header, line, f"{KEY_COLUMNS} FF", "2001 2 30 0 0 1"],
        "fraction": [
            header,
            "2001 1 3 6.5 6 1",
            "NA 1 3 6 6 1",
            "2001 1 3 6 99999999999 1",
        ],
        "tokens": [
            header,
            *(
                f"2001 1 3 6 6 {token}"
                for token in ("1e5", "NaN", "1d", ".", "-", "1.2.3", "NAN", "1\r", "١")
            ),
        ],
        "long": [header, "9 " * 20_000, "9" * 20_000 + "x"],
        "nulls": [None, None],
        "empty": [],
    }
    return [
        *(
            row
            for name, lines in files.items()
            for row in build_text_file_rows(
                f"out/odd/VELDA1/VELDA1_800001.{name}.out", *lines
            )
        ),
        *build_text_file_rows(
            "out/odd/VELDA1/VELDA1_800002.out", header, line, "2001 1 2 6 6 1", step=3
        ),
        *build_text_file_rows("out/odd/VELDA1/VELDA1_800003.out", header, line),
        *build_text_file_rows("out/odd/VELDA1/VELDA1_.out", header, line),
        *build_text_file_rows("out/odd/VELDA1/VELDA10_800001.out", header, line),
    ]


def _build_load_lines() -> list[dict]:
    header = "velda40\t1,2,3\t"
    invalid_timestamps = (
        "2001-02-30T00:00:00+00",
        "2001-01-03T24:00:00+00",
        "0000-01-01T00:00:00+00",
        "2001-01-03 06:00:00+00",
    )
    files = {
        "good": [
            header,
            *(build_load_line(value) for value in ("1.", "-.5E+1", "1.")),
            "",
            None,
            *(build_load_line(level=level) for level in ("NA", "-0", "0", "15e-1")),
            build_load_line(place="NA"),
            build_load_line(place=" 800001"),
            *(
                build_load_line(valid=f"2001-01-03T{time}+00")
                for time in ("06:59:59", "13:00:00", "14:00:00", "15:00:00")
            ),
            build_load_line(valid="2001-03-25T02:00:00+00"),
            build_load_line(valid="2001-01-02T21:00:00+00"),
        ],
        "same instant": [header, build_load_line("2")],
        "null first": [None, header, build_load_line()],
        "blank first": ["", header],
        "three fields": [f"{header}x\t", build_load_line()],
        "bad": [
            header,
            header,
            " ",
            build_load_line()[:-1],
            build_load_line(place=""),
            build_load_line(level="1e999"),
            *(build_load_line(value) for value in ("NA", "NaN", "1e999", " 1", "1d")),
            *(build_load_line(valid=time) for time in invalid_timestamps),
        ],
    }
    return [
        row
        for name, lines in files.items()
        for row in build_text_file_rows(
            f"load/odd/VELDA1/VELDA1_800001.{name}.load", *lines
        )
    ]


def _build_stored_facts() -> list[dict]:
    def at_hour(hour: int) -> datetime:
        return datetime(2001, 1, 3, hour)

    microsecond = timedelta(microseconds=1)
    deadline = timedelta(days=14)
    write_gap = timedelta(minutes=30)
    return [
        *(build_fact(value) for value in (274.15, 275.5, 276.15)),
        *(build_fact(value, at_hour(9), 9) for value in (276.15, 274.15, 275.155)),
        build_fact(280.0, at_hour(13), 13, stored_at=WRITE_TIME + deadline),
        build_fact(
            280.0, at_hour(14), 14, stored_at=WRITE_TIME + deadline + microsecond
        ),
        build_fact(280.0, at_hour(14), 14, stored_at=WRITE_TIME - microsecond),
        build_fact(274.155, at_hour(21), -3),
        build_fact(277.15, DST_GAP_TIME, 0, stored_at=DST_GAP_WRITE_TIME),
        build_fact(277.0, DST_GAP_TIME, 0.5, stored_at=DST_GAP_WRITE_TIME + write_gap),
        build_fact(
            277.0,
            DST_GAP_TIME,
            2.5,
            stored_at=DST_GAP_WRITE_TIME + 2 * write_gap + microsecond,
        ),
        *(
            build_fact(270.0, datetime(year, 1, 1), lead_hours)
            for year in (1995, 2002)
            for lead_hours in (300, 301, 720)
        ),
        *(
            build_fact(270.0, datetime(year, 12, 31, 23, minute))
            for year in (2001, 2012)
            for minute in (0, 30)
        ),
        build_fact(270.0, datetime(2001, 12, 31), valid_to=datetime(2002, 1, 1)),
        build_fact(270.0, level_from=-0.0, level_to=0.0),
        build_fact(271.0, level_from=0.0, level_to=-0.0),
        build_fact(270.0, level_from=None),
        build_fact(270.0, level_to=None),
        build_fact(270.0, level_parameter=None),
        *(
            build_fact(275.0, dataprovider=name)
            for name in ("korvik", "Korvik", "_", "")
        ),
        *(
            build_fact(275.0, placename=name)
            for name in (
                "800002",
                "a/b",
                "a b",
                "A B",
                "..",
                "x" * 400,
                "",
                "a\tb",
                "a\nb",
                "NA",
            )
        ),
        *(
            build_fact(275.0, datetime(2001, 1, 2, 6), lead_hours, placename="800002")
            for lead_hours in (5, 6, 7)
        ),
    ]


def _build_requests() -> list[dict]:
    year_ranges = [
        (2001, 2001),
        (2001, 2002),
        (1995, 2012),
        (2002, 2001),
        (0, 2012),
        (1, 9999),
        (1995, 10_000),
    ]
    level_filters = [
        {},
        {"level_value": 1.5},
        {"level_value": -0.0},
        {"level_parameter": "metres over ground"},
    ]
    requests = [
        {"first_year": first, "last_year": last, **level_filter}
        for first, last in year_ranges
        for level_filter in level_filters
    ]
    return [
        {
            "request_id": -index,
            "dataprovider": "velda40",
            "placename": "800001",
            **request,
        }
        for index, request in enumerate(requests, 1)
    ]


def _build_catalog_lines() -> list[dict]:
    files = {
        "stations.txt": [
            "000,0001-01-01,1e999,-.5e1,NA",
            "0800002 ,\t2001-01-04,1d,NaN, x ,more",
            "800002,2001-1-1",
            "800003,2001-01-03,,,",
            "800004,2001-01-01,60,10,POINT(10 60)",
            " \t# only a comment",
            ",",
        ],
        "parameters.txt": ["A,mm,,NA,g, 5 ,m,", " A,m,a,,,0x1p3,mm", "NA,NA"],
        "notes.txt": ["not,a", "catalog,file"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1000)
    ]


def _places() -> list[dict]:
    place_ids = [9000 + index * 37 % 64 for index in range(64)]
    alias_chain = [
        (place_id, f"link {index + offset}")
        for index, place_id in enumerate(place_ids)
        for offset in (0, 1)
    ]
    aliases = [
        *alias_chain,
        (place_ids[20], "800001"),
        (place_ids[40], "800001"),
        (place_ids[40], "800001"),
    ]
    return [
        {"place_id": place_id, "placename": name, "namespace": "1,2,3"}
        for place_id, name in aliases
    ]


def build_edge_case_rows() -> dict[str, list[dict]]:
    return {
        "forecast_rows": _build_source_rows(),
        "source_columns": [
            {"table_name": table, "column_no": column_no, "column_name": name}
            for table, column_names in TABLE_COLUMNS.items()
            for column_no, name in enumerate(column_names.split(), 1)
        ],
        "spool_lines": _build_spool_lines(),
        "load_lines": _build_load_lines(),
        "stored_facts": _build_stored_facts(),
        "slice_requests": _build_requests(),
        "station_catalog": [
            {"synop": "800001", "fromtime": date(1860, 1, 1), "geom": "POINT(Å 1)"},
            {"synop": "800002", "fromtime": date(2001, 1, 2), "geom": "Point(Å 1)"},
            {"synop": "800003"},
        ],
        "provider_catalog": [
            {"tablemodelname": "VELDA1_EXP", "dataprovider": "experiment"},
            {"tablemodelname": SPECIAL_CHARS_MODEL, "dataprovider": "it's ${odd}"},
        ],
        "catalog_lines": _build_catalog_lines(),
        "store_places": _places(),
    }


def write_archive_with_edge_cases(base_dir: Path, output_dir: Path) -> None:
    edge_case_rows = build_edge_case_rows()
    for name in TABLES:
        base_table = pq.read_table(base_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
