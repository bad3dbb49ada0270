"""A small synthetic test dataset with deliberately dirty and skewed data.

A third of the accidents share one location, one night and a narrow id range, so ties, transitive
matches and boundary cases are common.
"""

import datetime
import random

from roadlake.schema import COUNT_FIELDS, STANDARD_FIELDS
from tests.compare import utc
from tests.samples import HEADER, delete, line, record, upsert

_BAD_NUMBERS = [
    "NA",
    " 1 ",
    "2.7",
    "-2.7",
    ".5",
    "0.5",
    "2,0",
    "1e1",
    "-1",
    "+3",
    "2147483647",
]
_DIRTY_VALUES = {
    "id": ["NA", " 7", "7.0", "4000000000", "-5", "2147483647", "-2147483648"],
    "data_inversa": [
        "31/02/2023",
        "5/3/2023",
        "2024-01-08",
        "NA",
        "01/01/1970",
        "31/12/1969",
    ],
    "horario": ["8:05:00", "08:05", "24:00:00", "99:99:99", "NA", "08:05:00 "],
    "uf": ["sp", "SP ", "NA", " ", "007", "A/B=%"],
    "br": ["NA", "0116", "116.0", "BR-116"],
    "km": ["NA", "-1", "km 12", "1.020,5", "9999,9", "10000", "0", " 12,5 ", "1e1"],
    "tipo_acidente": ["NA", "BATIDA", " Batida", "Saída; vala", "Saída;  vala"],
    "classificacao_acidente": [
        "na",
        "NA ",
        " ",
        "SEM VÍTIMAS",
        "Sem Vitimas",
        "Sem Vítimas",
    ],
    "latitude": ["NA", "0", "23,5", "-235", "1.234,5", "90"],
    "longitude": ["NA", "0", "46,25", "180", "-180"],
    "municipio": [" ", "VILA ALTA", "Vila\tAlta"],
    "relato": [
        'Placa de "pare"',
        "fotos\\lote\\",
        " a; b ",
        "🚧\ttab\x1f",
        '"',
        "x" * 30_000,
    ],
    **dict.fromkeys(COUNT_FIELDS, _BAD_NUMBERS),
}


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    extract = [_generate_accident(rng) for _ in range(1_500)]
    extract += rng.choices(extract, k=60) + [dict.fromkeys(STANDARD_FIELDS)] * 2
    days = ["02/09/2023", "04/09/2023", "09/03/2023", "05/09/2023"]
    extract += [
        record(id=accident_id, data_inversa=day)
        for accident_id, day in enumerate(days, start=-64)
    ]
    files, lines = _generate_landing(rng)
    return {
        "accidents_raw": extract,
        "accident_updates": _generate_feed(rng),
        "landing_files": files,
        "landing_lines": lines,
        "archive_files": _generate_archives(rng),
    }


def _generate_accident(
    rng: random.Random, first_year: int = 2020, years: int = 5
) -> dict:
    in_hotspot = rng.random() < 1 / 3
    if in_hotspot:
        start = datetime.datetime(first_year + years - 2, 12, 31, 18)
        n_intervals = 150
    else:
        start = datetime.datetime(first_year, 1, 1)
        n_intervals = years * 365 * 288
    event_time = start + datetime.timedelta(minutes=5 * rng.randrange(n_intervals))
    coord_stddev = 0.006 if in_hotspot else 0.08
    fatalities, minor_injuries, serious_injuries, uninjured = (
        rng.choice([0, 0, 0, 1, 2]) for _ in range(4)
    )
    values = record(
        id=rng.randrange(150) if in_hotspot else rng.randrange(150, 4_000),
        data_inversa=f"{event_time:%d/%m/%Y}",
        horario=f"{event_time:%H:%M:%S}",
        uf="MG" if in_hotspot else rng.choice(["MG", "SP", "BA"]),
        br=rng.choice([116, 116, 116, "NA"]) if in_hotspot else rng.randrange(110, 118),
        km=f"{rng.randrange(8, 12) if in_hotspot else rng.randrange(90)},{rng.randrange(10)}",
        tipo_acidente=rng.choice(["Batida", "Batida", "Capotagem"]),
        classificacao_acidente=rng.choice(["NA", "Sem Vítimas", "Com Vítimas Fatais"]),
        pessoas=fatalities + minor_injuries + serious_injuries + uninjured,
        mortos=fatalities,
        feridos_leves=minor_injuries,
        feridos_graves=serious_injuries,
        ilesos=uninjured,
        feridos=minor_injuries + serious_injuries,
        latitude=f"{rng.gauss(-23.5, coord_stddev):.6f}".replace(".", ","),
        longitude=f"{rng.gauss(-46.25, coord_stddev):.6f}",
        municipio=rng.choice(["Vila Alta", "Poço Fundo"]),
    )
    if rng.random() < 0.05:
        values |= {"latitude": "0", "longitude": "0,0"}
    for field in STANDARD_FIELDS:
        if rng.random() < 0.03:
            values[field] = rng.choice(
                [*_DIRTY_VALUES.get(field, ["NA"]) * 3, "", None]
            )
    return values


def _generate_feed(rng: random.Random) -> list[dict]:
    messages = []
    for i in range(600):
        update_id = 10**10 + i**4
        received_at = datetime.datetime(2023, 12, 25) + datetime.timedelta(
            hours=rng.randrange(400)
        )
        values = _generate_accident(rng) | ({"id": "7"} if i % 3 == 0 else {})
        if rng.random() < 0.1:
            messages.append(delete(update_id, values["id"], received_at.isoformat()))
        else:
            messages.append(upsert(update_id, received_at.isoformat(), **values))
    messages += rng.choices(messages, k=80)
    rng.shuffle(messages)
    return messages


def _generate_lines(
    rng: random.Random, fields: list[str], count: int, **period: int
) -> list[str]:
    records = (
        _generate_accident(rng, **period) | {"sentido": rng.choice(["N", ""])}
        for _ in range(count)
    )
    return [line(values, fields) for values in records]


def _generate_landing(rng: random.Random) -> tuple[list[dict], list[dict]]:
    standard = list(STANDARD_FIELDS)
    layouts = [standard[::-1], standard[1:], [*standard[:6], "Sentido", *standard[6:]]]
    body = _generate_lines(rng, standard, 40)
    malformed_lines = [
        "",
        "  ",
        "1;05/03/2023",
        body[0] + ";",
        body[1] + ";a;b",
        ";" * 21,
        '"";""',
    ]
    contents = [
        [HEADER, *body],
        [HEADER, *body],
        [HEADER, *body[::-1]],
        ["", " ", HEADER.upper(), *malformed_lines, HEADER, *body[:3]],
        [";".join(f'"{field}"' for field in standard), *body[:5]],
        *([";".join(fields), *_generate_lines(rng, fields, 30)] for fields in layouts),
        [HEADER],
        ["", " "],
        [],
        [HEADER, *body],
        [HEADER, *body],
    ]
    # The first file is missing from the listing, the second is redelivered, and line numbers have
    # gaps.
    files = [
        {
            "file_id": file_id,
            "file_name": f"batch_{file_id % 10}.csv",
            "arrived_at": utc(f"2024-01-0{1 + file_id % 5}T00:00:00"),
            "declared_rows": rng.choice([None, 0, 30, 40]),
        }
        for file_id in range(1, len(contents))
    ]
    lines = [
        {
            "file_id": file_id,
            "line_no": 1 + index * (1 + file_id % 2),
            "line_text": text,
        }
        for file_id, file_lines in enumerate(contents)
        for index, text in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return files, lines


def _generate_archives(rng: random.Random) -> list[dict]:
    def generate_csv(fields: list[str], newline: str) -> str:
        return newline.join(
            [
                ";".join(fields),
                *_generate_lines(rng, fields, 25, first_year=2018, years=3),
            ]
        )

    standard = list(STANDARD_FIELDS)
    contents = [
        generate_csv(standard, "\r\n") + "\r\n\r\n",
        " \n" + generate_csv(standard[::-1], "\n"),
        generate_csv(standard[:-1], "\n") + "\n1;a\x85b\n",
        HEADER,
        "",
    ]
    return [
        {
            "archive_id": archive_id,
            "file_name": "a.csv",
            "file_bytes": text.encode("latin-1", "ignore"),
        }
        for archive_id, text in enumerate(contents)
    ]
