"""Brute-force reference implementations of the invoice line, CSV upload and label file jobs."""

import csv
import io
import json
from collections import Counter
from itertools import combinations

from tests.brute_force import basics as b

LABEL_FIELDS = {
    "unique_id": (str,),
    "title": (str,),
    "description": (str,),
    "price": (int, float),
}


def parse_csv_records(text):
    return [
        record
        for record in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def check_type(value, *types):
    if value is not None and type(value) not in types:
        raise ValueError(value)
    return value


def parse_label_entries(text):
    document = json.loads(text)
    for label, name in enumerate(("distinct", "match")):
        for entry in check_type(document.get(name), list) or []:
            pair = [
                check_type(record, dict)
                for record in check_type(
                    (check_type(entry, dict) or {}).get("__value__"), list
                )
                or []
            ]
            values = [
                check_type((record or {}).get(key), *types)
                for record in pair
                for key, types in LABEL_FIELDS.items()
            ]
            if len(pair) == 2 and None not in pair:
                yield label, *(
                    float(value) if type(value) is int else value for value in values
                )


class Files:
    def __init__(self, data_dir):
        self.lines = b.read(data_dir, "inventory_lines")
        self.uploads = [
            (row, parse_csv_records(row.csv_text))
            for row in b.read(data_dir, "csv_uploads")
        ]
        self.entries = Counter()
        self.skipped_files = set()
        for row in b.read(data_dir, "label_files"):
            try:
                self.entries.update(list(parse_label_entries(row.json_text)))
            except (AttributeError, TypeError, ValueError):
                self.skipped_files.add(row.file_id)

    def read_label_files(self):
        return [
            (label, *pair, n, (1 - label, *pair) in self.entries)
            for (label, *pair), n in self.entries.items()
        ]

    def fill_missing_inventory(self):
        rows = [list(vars(line).values()) for line in self.lines]
        return [(*(value or "" for value in row), row.count(None)) for row in rows]

    def partition_by_country(self):
        counts = Counter(line.country for line in self.lines)
        return [
            ({"CN": 0, "AU": 1, "US": 2}.get(country, 3), country, n)
            for country, n in counts.items()
        ]

    def coarse_block_numeric_linkage(self):
        prices = b.grouped(
            (line.country, line.unit_price or None)
            for line in self.lines
            if line.country
        )
        counts = Counter(
            (country, b.level(x, y, 4))
            for country in prices
            for x, y in combinations(prices[country], 2)
        )
        patterns = Counter()
        for (_, level), count in counts.items():
            patterns[1, level] += count
        model = b.FellegiSunter(patterns, [2, 4])
        return [
            (
                c,
                g,
                n,
                model.weight((1, g)),
                b.weight_to_probability(model.weight((1, g))),
            )
            for (c, g), n in counts.items()
        ]

    def ingest_csv_uploads(self):
        for upload, records in self.uploads:
            for record_no, record in enumerate(records[1:], 1):
                header = ["unique_id", *records[0][1:]]
                for column_no, (name, value) in enumerate(
                    zip(header, record + [""] * len(header)), 1
                ):
                    yield upload.upload_id, record_no, column_no, name, value or None, len(
                        record
                    ) != len(
                        header
                    )

    def audit_column_names(self):
        for upload, records in self.uploads:
            for column_no, name in enumerate(records[0] if records else [], 1):
                if set(name) & set("@!#$%^&*()<>?/|}{~:"):
                    yield upload.upload_id, column_no, upload.file_name, name

    def audit_escaped_rows(self):
        for upload, records in self.uploads:
            for record_no, record in enumerate(records[1:], 1):
                if any(
                    c in '"\\' or not " " <= c <= "~"
                    for c in "".join(records[0] + record[: len(records[0])])
                ):
                    yield upload.upload_id, record_no, record[0] or None
