"""Edge-case rows for every table. All data is synthetic, including the malformed JSON and CSV."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from entitylink.jobs.inputs import SCHEMAS

FIRST_ID = 9_000_000
LONG_TEXT = "long words go on " * 12
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    '""',
    "\"'Crème  Brûlée'\"",
    "Cre\u0300me \nBru\u0302le\u0301e",
    "STRAßE ４２ ﬁ",
    "クサコ 🛒 Ёлка",
    'Ashcraft\'s back\\slash, "quoted"\r\n',
    "!!!",
    LONG_TEXT + "end",
    LONG_TEXT + "other ending",
]


def build(source_dir: str, target_dir: Path) -> str:
    """Copy each table from `source_dir` to `target_dir`, prepending the edge-case rows."""
    rows_by_table = _edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows_by_table[name]],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_cases, table]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _numbered(rows) -> list[tuple]:
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


def _edge_case_rows() -> dict[str, list[tuple]]:
    papers = [("Odd Letters", "2001", text, text) for text in EDGE_CASE_TEXTS]
    papers += [
        ("Odd Letters", year, "Editorial", "A. Bee, Cee Dee,, ?")
        for year in ["2001"] * 45 + ["2002", "", None]
    ]
    papers += [(None, None, None, None), ("", "2001", "Editorial", None)] * 2
    films = [
        ("Film", text, "Odd Director")
        for text in [*EDGE_CASE_TEXTS, *["Untitled"] * 25, "Untitled 2", None]
    ]
    films += [("", "Untitled", ""), (None, "Untitled", None)] * 2
    labels = [
        (0, 1, 1.0),
        (1, 0, 0.0),
        (2, 2, 1.0),
        (12, 13, 0.5),
        (3, -5, 1.0),
        (4, 5, None),
        (4, 6, 1.5),
    ]
    labels += [(12, 60, 1.0)]
    inventory_lines = [
        (None,) * 8,
        ("",) * 8,
        ("null",) * 8,
        ("1", "2", "x", "3", "d", "2.5", None, " US"),
    ] * 2
    return {
        **_store_rows(),
        **_product_rows(),
        "publications": _numbered(papers),
        "citations": _numbered(papers[::3]) * 2,
        "publication_labels": [
            (FIRST_ID + left, FIRST_ID + right, score) for left, right, score in labels
        ],
        "screen_titles": [(f"tö{index}", *row) for index, row in enumerate(films)],
        "label_files": _numbered((text,) for text in _label_texts()),
        "inventory_lines": inventory_lines,
        "csv_uploads": _numbered(("odd.csv", text) for text in _csv_texts()),
    }


def _store_rows() -> dict[str, list[tuple]]:
    store = ("Copy Shop", "1 Same Street", "0000001", "000-000-0001")
    listings = [
        (text, text, "0000002", phone)
        for text, phone in zip(EDGE_CASE_TEXTS, ["000-000-0002", None, " "] * 4)
    ]
    listings += [store] * 30 + [
        (*store[:2], None, store[3]),
        ("Copy Shoppe", *store[1:]),
        (*store[:3], None),
    ] * 2
    listings += [
        (None, None, None, None),
        (None, None, "0000003", None),
        ("Copy Shop", None, None, None),
    ] * 3
    redelivered_rows = [(None, *store), (FIRST_ID, "Corrected Name", *store[1:])]
    late_stale_rows = [(-1, FIRST_ID + 1, *store)]
    records = [
        dict(zip(("store_name", "address", "zip_code", "phone"), row))
        for row in listings
    ]
    pair_labels = [("dedupe", index, index + 1, "distinct") for index in range(12)]
    pair_labels += [
        ("dedupe", 13, 12, "match"),
        ("dedupe", 12, 13, "match"),
        ("dedupe", 1, 0, "match"),
    ]
    pair_labels += [
        ("dedupe", 14, 14, "match"),
        ("dedupe", 15, -7, "match"),
        ("dedupe", 16, 17, None),
    ]
    pair_labels += [
        ("link", 12, 12, "match"),
        ("link", 12, 900, "match"),
        ("a/b=c", 0, 1, "match"),
        ("", 0, 1, "match"),
    ]
    label_rows = [
        (
            task,
            FIRST_ID + left,
            FIRST_ID + right,
            verdict,
            records[left],
            records[right % len(records)],
        )
        for task, left, right, verdict in pair_labels
    ]
    return {
        "stores": _numbered(_numbered(listings) + redelivered_rows) + late_stale_rows,
        "registry_stores": _numbered(_numbered(listings[::2])),
        "store_labels": _numbered(
            [*label_rows, label_rows[0], (*label_rows[1][:4], None, records[0])]
        ),
    }


def _product_rows() -> dict[str, list[tuple]]:
    product = (
        "ODD1",
        "Oddco Steamy Kettle KX-12345",
        "Oddco kettle KX-12345: red",
        "$1,249.00",
    )
    unmatched_product = ("", "Newco Unlisted Lamp ZZ-99999", None, "€5")
    prices = [
        "$0.00",
        "call us",
        "12",
        "$1.",
        "$１２",
        "$1e3",
        "",
        None,
        "$",
        "🛒7.5",
        " $3 ",
        "$-4",
    ]
    edge_cases = [
        (None, f"Oddco Steamy {text}" if text else text, text, price)
        for text, price in zip(EDGE_CASE_TEXTS, prices)
    ]
    timestamps = [datetime(2024, 2, 1, 23, 59, 59), None, datetime(1999, 1, 1)]
    offers = [
        (*row, 1 + i // 2 % 6, timestamps[i % 3])
        for i, row in enumerate([product] * 12 + [unmatched_product] * 6 + edge_cases)
    ]
    return {
        "catalog_products": _numbered([product] * 4 + edge_cases),
        "offers": _numbered(offers) + _numbered(offers)[10:14],
    }


def _label_texts() -> list[str | None]:
    record = {"unique_id": "x", "title": 'a "b" é', "description": None, "price": 5}

    def encode_tuple(*records) -> dict:
        return {"__class__": "tuple", "__value__": list(records)}

    pair = encode_tuple(record, {**record, "price": 5.0, "surplus": [1]})
    documents = [
        {"match": [pair, pair, encode_tuple({}, {"title": ""})], "distinct": [pair]},
        {
            "match": [
                encode_tuple(record),
                encode_tuple(record, None),
                encode_tuple(record, record, record),
                {},
                None,
            ],
            "distinct": None,
        },
        {"match": [pair, encode_tuple(record, {"title": 7})]},
        {"match": [pair, encode_tuple(record, {"price": "5"})]},
        {"match": [pair, encode_tuple(record, "text")]},
        {"match": [pair], "distinct": "none"},
        {},
        [pair],
    ]
    valid_json = json.dumps({"match": [pair]})
    invalid_texts = [
        None,
        "",
        "null",
        valid_json[:-3],
        f"{valid_json} and more",
        f'{valid_json}, "distinct": []',
    ]
    duplicate_keys_json = '{"note": 1, "note": {"a": 1, "a": 2}, ' + valid_json[1:]
    return [
        *map(json.dumps, documents),
        *invalid_texts,
        f"\n {valid_json}\n",
        duplicate_keys_json,
    ]


def _csv_texts() -> list[str | None]:
    return [
        None,
        "",
        "\n\r\n",
        "only:header,only:header",
        'alone\n""\n1',
        "k,,k\n1,2,3",
        '\ufeff"id#","a ""b"", c", d \r\n\r\n1,"x\r\ny\n\nz", pad \r\n2\r\n,,,"sur""plus"\r\n""\r\n3,back\\,"é"',
        '\nk,v\n1,"' + 'a long, ""quoted"" field ' * 3000 + '"\n \n#2,\ttab\n',
    ]
