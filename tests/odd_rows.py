"""Small edge-case input tables, skewed so that one id and one customer each account for a third of the rows.

All names, addresses, phone numbers and card numbers here are synthetic, as is the text corruption.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

NAMES = [
    None,
    "",
    "Jean",
    "Jean Roy",
    "jean roi",
    "Jéan Roy",
    "A B C",
    "A  B",
    " A",
    "Zoé\tLi\u00a0Wu",
    "李 明",
    "😀 x",
]
PHONES = [
    None,
    "",
    "12",
    "x99",
    "555-0101",
    "(514) 555-0102",
    "1-514-555-0102 x123",
    "514 555-0103x1",
]
PHONES += [
    "514.555.0104X77",
    "514-555-0105x12x34",
    "٥١٤ 555",
    "22 514 555 0106",
    "514 555-0107 ext. 4",
]
ADDRESSES = [
    None,
    "",
    "12 rue A\nLaval, QC H7A 1B2",
    "12 rue A, Québec h7a1b2  ",
    "12 rue A, QC H7A 1B2\n",
]
ADDRESSES += [
    "3 rue B Apt. 4\nQC G1A 2B3",
    "Suite 9, QC",
    "rue C, qc G1A 2B3",
    "5 rue D, Que\u0301bec",
    "7 E St, ON",
]
CARDS = [
    None,
    "",
    "  ",
    "0042",
    "9900000000000002",
    "9900 0000 0000 0002",
    "9900000000000011",
    "99000000000a",
    "99001",
]
PRODUCT_IDS = [
    None,
    "",
    "p0",
    "p0",
    "p1",
    "p1",
    "p2",
    "p3",
    "p4",
    "P0",
    "p1 ",
    "unlisted",
]
PRICES = [
    None,
    *map(
        Decimal,
        ["0.00", "-3.50", "-20.00", "1.65", "1.66", "4.20", "16.48", "99999999.99"],
    ),
]
VALID_DATES = [
    "20240229",
    "20241130",
    "20241214",
    "20241215",
    "20241230",
    "20241231",
    "20250101",
    "20250102",
    "20250120",
]
INVALID_DATES = [
    None,
    "",
    "20240230",
    "2024-12-30",
    "2024123",
    "20241230\n",
    "00000101",
    "٢٠٢٤١٢٣٠",
]

DOCUMENT = {
    "id": "t1",
    "date": "20240601",
    "store_id": 12002,
    "items": [{"product_id": "p0", "price": 2.675}, {"product_id": "p1", "price": -1}],
    "customer": {
        "id": 7,
        "name": "Zoé Li",
        "email": None,
        "address": 'a"\\\n',
        "phone": "5550101x12",
        "card_number": "0",
    },
}

# JSON lines grouped by expected parse outcome.
LINES = {
    "loaded": [
        json.dumps(DOCUMENT).encode(),
        json.dumps(DOCUMENT, ensure_ascii=False, separators=(",", ":")).encode()
        + b"\r",
        json.dumps(DOCUMENT, ensure_ascii=False).encode("latin-1"),
        json.dumps([DOCUMENT, {}, DOCUMENT]).encode(),
        json.dumps(
            DOCUMENT | {"id": None, "items": [None] + DOCUMENT["items"] * 1500}
        ).encode(),
        b' \t{"ID": "t2", "Date": 20240601, "STORE_ID": "12001", "Customer": {"ID": 5, "Phone": "1"}} ',
        b'{"id": 123456789012345678901234, "store_id": 12001.0, "items": [null, {}, {"price": "99999999.994"}]}',
        b'{"id": "true", "date": "{}", "items": [{"product_id": "[1]", "price": 1e2}], "customer": null}',
        b'{"id": "t3", "items": [], "coupon": {"codes": [1, true]}, "note": null}',
        b'{"customer": {"id": "8", "loyalty": {"tier": "gold", "rate": 1.50, "more": {"deep": [1], "no": {}}}}}',
        b'{"customer": {"vip": false, "gone": null, "big": 1E+3, "": "-1 \\" 2", "a.b": -0}}',
        b"[]",
        b"{}",
        b'{"id": "a", "meta": {"k": 1, "k": 2}, "customer": {"name": "Old", "name": "New", "x": 1, "x": 2}}',
        b'{"id": 1.50, "date": 1234567890123456789012345678901234567890, "store_id": 1.2e1}',
        b'{"items": [{"price": 2.67499999999999999999e0}, {"price": 1e-99999}], "customer": {"id": "1200e-2"}}',
        b'{"id": "a", "ignored": ' + b"9" * 2000 + b"}",
    ],
    "blank": [b"", b" \t\r"],
    "syntax": [
        b'{"id": "t1", "date": "2024',
        b"{'id': 't1'}",
        b'{"id": "t1"} and more',
        b'{"id": "t1"}{"id": "t2"}',
        b'{"id": "t1"}, {"id": "t2"}',
        b'[{"id": "t1"}]]',
        b'[{"id": "t1"}], [{"id": "t2"}]',
        b'{"id": "t1",}',
        b'{"store_id": 012}',
        b'{"store_id": NaN}',
        b'{"id": "a", 1: 2}',
        b'{"id": "a\tb"}',
        b"plain text",
        b"\x0c",
    ],
    "shape": [
        b"42",
        b"null",
        b'"text"',
        b"[{}, 1]",
        b"[null]",
        b"[[{}]]",
        b'[""]',
        b'{"id": "a", "ID": "b"}',
    ],
    "type": [
        b'{"items": [{"price": "12,50"}]}',
        b'{"items": [{"price": 99999999.995}]}',
        b'{"items": [{"price": true}]}',
        b'{"items": {"price": 1}}',
        b'{"items": [1]}',
        b'{"items": "[]"}',
        b'{"customer": "{\\"id\\": 1}"}',
        b'{"customer": ""}',
        b'{"customer": {"name": ["A"]}}',
        b'{"id": true}',
        b'{"store_id": 1.5}',
        b'{"store_id": "12.0000000000000000001"}',
        b'{"store_id": 1e-30}',
        b'{"store_id": ""}',
        b'{"store_id": 9223372036854775808}',
        b'[{"id": "fine"}, {"date": {}}]',
    ],
}

JSON_FILES = {
    "day 1/clean+é.json": LINES["blank"] + LINES["loaded"] * 2,
    "day 1/no documents.json": [b"", b"[]"],
    "day 2/again [1] 100%.json": LINES["loaded"][:3],
    **{
        f"day 2/{error_type}.json": LINES["loaded"][:2] + LINES[error_type]
        for error_type in ("syntax", "shape", "type")
    },
}

ARRAY_FILES = {
    "array.json": json.dumps([DOCUMENT, {"ID": 5, "items": None}, DOCUMENT], indent=2),
    "object.json": "\r\n" + json.dumps(DOCUMENT, indent="\t"),
    "empty array.json": "[\n]",
    "cut off.json": json.dumps([DOCUMENT, DOCUMENT], indent=2)[:-3],
    "wrong value.json": json.dumps([DOCUMENT, {"customer": "nobody"}], indent=2),
    "two values.json": "{}\n{}",
}

CSV_FILES = {
    "1.csv": [
        "ProductID,ProductName,Brand,Category,Price (INR),Description,PrimaryColor\r",
        'p0,"Shirt, red",Acme,tops,120,"a 5"" hem, and a \\",Red\r',
        "",
        "\r",
        "n1, Sock ,,,,,",
        'n1,Sock,,,"1,299",,"""Blue""",surplus,more',
        ",no id",
        " ",
    ],
    "2.csv": ['PrimaryColor,brand,"ProductID"', "NA,ignored,n2", '"""""",,p0', "Green"],
    "header only.csv": ["ProductID"],
}


def to_line_rows(files):
    """Flatten files into one row per line, with `file_name`, `line_no` and `line`."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def tables():
    return {
        "staged_transactions": staged_transactions(),
        "open_baskets": open_baskets(),
        "known_customers": known_customers(),
        "product_catalog": product_catalog(),
        "rate_documents": rate_documents(),
        "erasure_requests": [
            {"request_no": request_no, "customer_id": customer_id, "requested_on": None}
            for request_no, customer_id in enumerate([1, 1, None, 5, -5, 17, 400, 999])
        ],
        "landed_lines": to_line_rows(JSON_FILES),
        "landed_arrays": [
            {"file_name": name, "content": content}
            for name, content in ARRAY_FILES.items()
        ],
        "catalog_csv_lines": to_line_rows(CSV_FILES),
    }


def staged_transactions():
    rng = random.Random(1)
    choice = rng.choice

    def make_customer():
        customer_id = choice([1, 1, 1, None, -5, *rng.sample(range(2, 40), 4)])
        shares_identifiers = customer_id is None or customer_id < 12
        return {
            "id": customer_id,
            "name": choice(NAMES),
            "email": choice([None, "", "a@mail.example"]),
            "address": choice(ADDRESSES),
            "phone": choice(PHONES if shares_identifiers else PHONES[:5]),
            "card_number": choice(CARDS if shares_identifiers else CARDS[:4]),
        }

    def make_item():
        return (
            {"product_id": choice(PRODUCT_IDS), "price": choice(PRICES)}
            if rng.random() < 0.95
            else None
        )

    rows = [
        {
            "arrival_no": arrival_no,
            "batch_date": date(2024, 12, 20)
            + timedelta(days=choice([0, 0, 0, 7, 11, 12, 13, 14, 35, 49])),
            "id": choice(
                [
                    "stuck",
                    "stuck",
                    "stuck",
                    None,
                    "",
                    *(f"t-{n}" for n in rng.sample(range(150), 5)),
                ]
            ),
            "date": choice(VALID_DATES * 4 + INVALID_DATES),
            "store_id": choice([None, -1, 12001, 12002, 12003]),
            "items": (
                [make_item() for _ in range(choice([0, 1, 1, 2, 3, 12]))]
                if rng.random() < 0.95
                else None
            ),
            "customer": make_customer() if rng.random() < 0.95 else None,
        }
        for arrival_no in rng.sample(range(-100, 10**12), 300)
    ]
    redelivered_rows = [
        row | {"arrival_no": row["arrival_no"] + 10**12} for row in rows[:20]
    ]
    hot_key_duplicates = [
        next(row for row in rows if row["id"] == "stuck" and row["items"])
    ] * 30
    rows += redelivered_rows + rows[10:30] + hot_key_duplicates
    rng.shuffle(rows)
    return rows


def open_baskets():
    rng = random.Random(2)
    choice = rng.choice
    weighted_product_ids = ["p0", "p1"] * 20 + PRODUCT_IDS
    return [
        {
            "basket_no": basket_no,
            "id": choice(["stuck", f"b{basket_no}", f"b{basket_no // 2}"]),
            "date": choice(VALID_DATES[4:7] * 10 + VALID_DATES + INVALID_DATES),
            "product_ids": choice(
                [
                    None,
                    [],
                    *(rng.choices(weighted_product_ids, k=n) for n in (1, 2, 3, 12)),
                ]
            ),
            "name": choice(NAMES),
            "address": choice(ADDRESSES),
            "phone": choice(PHONES),
            "card_number": choice(
                ["walk-in", choice(CARDS), f"new {rng.randrange(20)}"]
            ),
        }
        for basket_no in rng.sample(range(-20, 180), 200)
    ]


def known_customers():
    choice = random.Random(3).choice
    rows = [
        {
            "customer_id": choice([None, 1, 1, 1, 2, 3, 5, 8, 13, 21, 500]),
            "first_name": choice([None, "", "Jean"]),
            "last_name": "Roy",
            "phone": choice([None, "--"]),
            "card_number": choice(CARDS[:-1]),
        }
        for _ in range(30)
    ]
    return [
        *rows,
        *[{"customer_id": 400}] * 2,
        {"customer_id": None, "card_number": CARDS[-1]},
    ]


def product_catalog():
    columns = (
        "product_id",
        "product_name",
        "brand",
        "category",
        "price_inr",
        "primary_color",
    )
    listings = [
        ("p0", "Old shirt", "Old", "gone", "1", "Black"),
        ("p0", "Red shirt", "Acme", "tops", " 100 ", '"Red"'),
        ("p1", "Blue shirt", "Acme", "tops", "999.99", " Blue"),
        ("p2", None, None, None, "1,299", None),
        ("p3", "red hat", "unknown", "unknown", "12.345", "na"),
        ("p4", "Sock", "", "", "99999999.99", '""'),
        ("never sold", "Blue hat", "Acme", "hats", "0", "blue"),
        ("", "No id", "Acme", "hats", "5", "NA"),
        (None, "Null id", "Acme", "hats", "NA", "Red"),
    ]
    return [
        {"row_no": 10 * n, **dict(zip(columns, listing))}
        for n, listing in enumerate(listings)
    ]


def rate_documents():
    responses = {
        "2024-03-01": (200, '{"eur": {"cad": 1.4, "inr": 88}}'),
        "2024-11-28": (200, "[]"),
        "2024-11-29": (200, None),
        "2024-11-30": (500, '{"eur": {"cad": 1.5, "inr": 91}}'),
        "2024-12-14": (200, '{"eur": {"cad": 1.5, "inr": 9'),
        "2024-12-15": (
            200,
            '{"eur": {"cad": 1.5, "inr": 0, "usd": 1.1, "gbp": null, "jpy": "n/a", "chf": true}}',
        ),
        "2024-12-30": (
            200,
            '{"date": "1999-01-01", "eur": {"cad": 1.5, "inr": 91.0, "usd": "1.25"}}',
        ),
        "2024-12-31": (200, '{"eur": {"cad": "1.49", "inr": "89.123456", "USD": 2}}'),
        "2025-01-01": (200, '{"eur": {"cad": 1, "inr": 8192}}'),
        "2025-01-02": (
            200,
            '{"EUR": {"cad": 1.5, "inr": 91}, "eur": {"cad": -1, "inr": 91, "usd": 1}}',
        ),
    }
    return [
        {"rate_date": date.fromisoformat(day), "status": status, "body": body}
        for day, (status, body) in responses.items()
    ]
