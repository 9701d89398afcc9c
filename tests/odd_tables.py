"""Generate small source tables full of edge cases. All persons and identifiers are synthetic.

Values are sampled from small pools, so ties, conflicts, chains and cycles are frequent. The data is
skewed: one patient ID accounts for a third of the rows.
"""

import json
import random

from chartfold.sources.schemas import SOURCES, Source
from tests.support import make_message

PLACEHOLDER_PATIENT_ID = "4000099999"
EDGE_CASE_PATIENT_IDS = [
    None,
    "",
    "x7",
    "12.0",
    "1 2",
    str(2**63),
    str(2**63 - 1),
    str(-(2**63)),
    "-5",
]
DATES = [
    "1980-02-29",
    "29/02/1980",
    "1980/03/01",
    "01-03-1980",
    "2020-01-01",
    "31/12/2019",
    "2021-06-15",
    "2024-01-01",
]
EDGE_CASE_DATES = [
    *[
        "",
        " ",
        "1981-02-29",
        "2020-1-5",
        " 1985-03-12",
        "1985-03-12\n",
        "03/25/1985",
        "12/03-1985",
        "0000-01-01",
    ],
    *[
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-01-01",
        "2025-01-02",
        "2018-06-01 10:00:00",
        "inconnue",
    ],
]
FAMILY_NAMES = [
    *["Vidal", " vidal ", "VIDALE", "Vi\tdal", "Cœur", "COEUR", "Weiß", "d'Été"],
    *["A\nB", 'Le "Gris", dit X', "", " ", None],
]
GIVEN_NAMES = [
    *[
        '["Ana"]',
        '["ana ","ANA","lou-anne"]',
        "Anna",
        '["Ané"]',
        '["Ana b","Z"]',
        '["Ana","c"]',
        "Anne - lise,-x-",
    ],
    *[
        '["éLO die"]',
        '["élo"]',
        '["\tAna"]',
        '["Jean",]',
        "[]",
        " ",
        '[""]',
        '["unknown"]',
        '["?"]',
        None,
    ],
]
SEXES = ["M", " h ", "2", "Femme", "FEMALE", "Masculin", "autre", "f\t", "", None]
ADDRESS_LINES = [
    *["1 rue A", "1  RUE a", "1 r. A", "1 r A", "2 bd Été", "2 boulevard ete"],
    *['rés. "B", bât \\C', "a\\\\b", "--", " ", None],
]
POSTAL_CODES = [
    "01000",
    "01000",
    "69002",
    "6900",
    " 69002",
    "NW1 6XE",
    "a\r\nb",
    "1\x01",
    "",
    None,
]
CITIES = ["Lyon", "LYON ", "Évry", "evry", "Saint  Jean", "", None]
COUNTRIES = ["France", " france", "FRANCE\t", "Royaume  Uni", "", None]
ADDRESS_TYPES = [
    "actuelle",
    "domicile",
    "ancienne",
    "Ancienne",
    "actuelle ",
    "travail",
    None,
]
STATUSES = ["ACTIF", "inactif", "DEPRECIE", "Déprécié ", "déprécié", "fusionné", None]
OPPOSITION_VALUES = [
    "O",
    "Opposé",
    "N",
    "non ",
    "0",
    "false",
    "N",
    "refus",
    "oui\t",
    "à revoir",
    "",
    None,
]
CONTACTS = [
    "+999 1 23 45 67",
    "00999.123-4567",
    "(0)1234567",
    "1234567",
    "A@b.test ",
    "a@b@c",
    "a b@c",
    "@c",
    "",
    None,
]
# Three 15-digit identifiers with valid check digits, then invalid check digits, a letter and empty values.
IDENTIFIERS = [
    *["1 80 02 00 000 001 38", "280.03.00000002-03", "299990000000028"],
    *["180020000000100", "18002A000000187", "-", None],
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def number(self, placeholder_rate: float = 1 / 3) -> str | None:
        sample = self.random.random()
        if sample < placeholder_rate:
            return PLACEHOLDER_PATIENT_ID
        if sample > 0.93:
            return self.pick(EDGE_CASE_PATIENT_IDS)
        return self.pick(["{}", "{}", "{}", " {}\t", "+00{}"]).format(
            self.random.randrange(70)
        )

    def day(self, null_rate: float = 0.1) -> str | None:
        if self.random.random() < null_rate:
            return None
        return self.pick(DATES if self.random.random() < 0.75 else EDGE_CASE_DATES)

    def rows(self, count: int, make_row) -> list:
        rows = [make_row() for _ in range(count)]
        return rows + self.random.sample(rows, count // 8)

    def patient(self) -> tuple:
        names = (
            self.pick(FAMILY_NAMES),
            self.pick([None, None, "x  y"]),
            self.pick(GIVEN_NAMES[: self.pick([4, 20])]),
        )
        return (
            self.number(),
            *names,
            self.day(),
            self.pick(SEXES),
            self.day(0.7),
            self.day(0.6),
        )

    def address(self) -> tuple:
        pools = (ADDRESS_LINES, POSTAL_CODES, CITIES, COUNTRIES, ADDRESS_TYPES)
        pool_size = self.pick([2, 20])
        return (
            self.number(),
            *(self.pick(pool[:pool_size]) for pool in pools),
            self.day(),
            self.day(0.4),
        )

    def link(self) -> tuple:
        return (
            self.number(0.03),
            self.pick(STATUSES),
            self.pick([None, self.number()]),
            self.day(),
        )

    def answer(self) -> tuple:
        return (self.number(), self.pick(OPPOSITION_VALUES), self.day(0.2))

    def feed(self, count: int) -> list[dict]:
        payloads = [
            dict(zip(SOURCES[0].columns[1:], self.patient()[1:])) for _ in range(6)
        ]
        messages = [
            make_message(
                message_id,
                self.number(),
                hour=self.random.randrange(60),
                delay=self.pick([0, 0.001, 1, 1.0001, 5, 24, 24.0001, 300, -2]),
                site=self.pick(["A", "a", "", None]),
                withdrawn=self.pick([False, False, False, None, True]),
                **self.pick(payloads),
            )
            for message_id in range(count)
        ]
        return messages + self.random.sample(messages, count // 8)

    def partner_line(self) -> str | None:
        given_names = [["Ana"], ["ANNA", "B"], [], ["a", 1], "Ana", [None]]
        official_name = {
            "use": "official",
            "family": self.pick(FAMILY_NAMES),
            "given": self.pick(given_names),
        }
        field_variants = {
            "resourceType": ["Patient", "patient", ["Patient"], None],
            "id": [f"r-{self.random.randrange(25)}", 7, "", "a" * 65, "é", "a\n", None],
            "text": [
                {"div": "<div>x</div>"},
                {"div": " <div></div>"},
                {"div": 1},
                "<div></div>",
                None,
            ],
            "identifier": [
                *[[{"system": "s", "value": "v"}], [], [{"system": "s", "value": 1}]],
                *[
                    [{"system": "x.example.org", "value": " "}],
                    [None],
                    {"system": "s", "value": "v"},
                ],
            ],
            "name": [
                [{"use": "usual", "family": "U"}, 3, official_name],
                official_name,
                [],
                None,
            ],
            "gender": ["female", "other", "F", 1, "", None],
            "birthDate": [
                self.pick(["1980-02-29", "1980-03-01"]),
                "1981-02-29",
                "29/02/1980",
                "1980",
                19800229,
                None,
            ],
            "address": [
                [{"line": ["1 rue A"], "postalCode": "01000", "city": "É"}, {}],
                *[
                    [{"line": "x"}],
                    [{"line": None}],
                    [],
                    ["x"],
                    [None],
                    {"line": "x"},
                    None,
                ],
            ],
            "extension": [
                None,
                [{"url": "http://example.org/x"}],
                [{"url": 1}],
                {"url": "example.org"},
            ],
            "Gender": ["?"],
        }
        fields = [
            (name, variants[0] if self.random.random() < 0.88 else self.pick(variants))
            for name, variants in field_variants.items()
        ]
        self.random.shuffle(fields)
        line = json.dumps(dict(fields), ensure_ascii=self.pick([True, False]))
        edge_case_lines = [
            f" {line} ",
            line[:-1],
            line + "x",
            line + line,
            f"[{line}]",
            f"{line},",
            "null",
            "7",
            "",
            None,
        ]
        return self.pick([line] * 50 + edge_case_lines)

    def csv_file(
        self, source: Source, header: list[str], rows: list[tuple]
    ) -> list[str]:
        def format_field(value: str | None) -> str:
            value = (
                (value or "") if source.multiline else (value or "").replace("\n", "")
            )
            if any(char in value for char in ',"\n') or self.random.random() < 0.1:
                return '"' + value.replace('"', source.escape + '"') + '"'
            return value

        records = [",".join(map(format_field, header))]
        for row in rows:
            values = [
                dict(zip(source.columns, row)).get(name, "extra") for name in header
            ]
            values = self.pick([values] * 9 + [values[:2], values + ["surplus", ""]])
            records += [
                ",".join(map(format_field, values)),
                *self.pick([[]] * 15 + [[""], [" "], [records[0]]]),
            ]
        return "\n".join(records).split("\n")

    def csv_lines(self, tables: dict[str, list]) -> list[tuple]:
        files = [
            ("visits", "visits.csv", ["ipp,ward", "1,A"]),
            ("patients", "empty.csv", [""]),
        ]
        for source in SOURCES:
            columns = list(source.columns)
            rows = tables[source.name]
            layouts = {
                "plain.csv": (columns + [""], rows[:50]),
                "_É/[odd] name?.csv": (
                    ["", *reversed(columns), "_city", "IPP", "_c9"],
                    rows[50:57],
                ),
                "": (columns, rows[57:60]),
                "header_only.csv": (columns, []),
                "short.csv": (columns[:-1], rows[:3]),
                "twice.csv": (columns + ["ipp", " ipp"], rows[:3]),
            }
            files += [
                (source.name, file_name, self.csv_file(source, *layout))
                for file_name, layout in layouts.items()
            ]
        lines, line_id = [], -200_000
        for dataset, file_name, file_lines in files:
            for text in file_lines:
                line_id += self.pick([1, 1, 40_000])
                lines.append((line_id, dataset, file_name, text))
        self.random.shuffle(lines)
        return lines


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return generated rows for every source table, keyed by table name."""
    generator = _TableGenerator(seed)
    pick = generator.pick
    extracts = {
        "patients": generator.rows(220, generator.patient),
        "adresses": generator.rows(400, generator.address),
        "identifiants_ipp": generator.rows(70, generator.link),
        "opposition_recherche": generator.rows(80, generator.answer),
    }
    return {
        **extracts,
        "csv_lines": generator.csv_lines(extracts),
        "patient_feed": generator.feed(120),
        "telecoms": generator.rows(
            200,
            lambda: (
                generator.number(),
                pick(["phone", " EMAIL", "fax", None]),
                pick(CONTACTS),
            ),
        ),
        "external_ids": generator.rows(
            70,
            lambda: (
                generator.number(),
                pick(["NIR", " ins", "ext  lab", " ", None]),
                pick(IDENTIFIERS),
            ),
        ),
        "code_mappings": [
            *[("sexe", "Masculin ", "H"), ("sexe", "m", "H"), ("sexe", "m", "H")],
            *[("sexe", "autre", None), ("SEXE", "2", "F")],
            *[("opposition", "À revoir", "N"), ("opposition", "à revoir", "O")],
            *[("opposition", None, "O"), ("opposition", " ", "N")],
            *[
                ("type_adresse", "ancienne", "old"),
                ("type_adresse", "travail", None),
                (None, "m", "X"),
            ],
        ],
        "partner_resources": [
            (line_id, pick(["one", "two"]), generator.partner_line())
            for line_id in range(400)
        ],
        "reviewed_pairs": [
            (pair_id, pick([True, False, None]), generator.number(), generator.number())
            for pair_id in range(150)
        ],
    }
