"""Generate a small synthetic test dataset with a high proportion of edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tests.workbook_builder import HEADERS, SALE, build_yearly_workbook
from tillworks.queries import inputs

NAN = float("nan")
PRODUCT_GROUPS = (
    ["MUG", "MUG ", "mug", "SAUCER"],
    ["TRAY, RED", '7" PLATE', "ÉCRU\nBOWL"],
    [inputs.PRODUCT, "", "\U0001f375 TEA", "ＴEA"],
    ["KITE", "STRING"],
)
COUNTRIES = (
    [inputs.COUNTRY] * 3 + ["Aldermark"] * 3 + ["Aldermark ", "Côte d'Ambrel", "", None]
)
CUSTOMERS = [float(customer_id) for customer_id in (*range(2, 40), 5_000_000_005)] + [
    7.5,
    None,
    NAN,
]
BAD_DATES = [
    None,
    "",
    "pending",
    "2011-02-30 10:00:00",
    "01/03/2010 13:34",
    "2010-1-1 1:00:00",
]


def write_edge_case_folder(folder: Path, files: int = 3, seed: int = 7) -> str:
    """Write all five tables with rows split randomly across files, and return the folder path."""
    rng = random.Random(seed)
    lines = [
        line for invoice_no in range(260) for line in _random_invoice(rng, invoice_no)
    ]
    lines += rng.sample(lines, 40)
    tables = {
        "invoice_lines": lines,
        "invoice_revisions": _random_revisions(rng),
        "imported_rules": [_random_rule(rng) for _ in range(120)],
        "open_carts": [_random_cart(rng, cart_id) for cart_id in range(60)],
        "workbooks": [
            ("a.xlsx", build_yearly_workbook([HEADERS, SALE])),
            ("b.xlsx", b"cut off"),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_folder(folder, tables, files)


def write_folder(folder: Path, tables: dict[str, list], files: int = 1) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in inputs.SCHEMAS.items():
        table_dir = Path(inputs.path(str(folder), name))
        table_dir.mkdir(parents=True)
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                make_arrow_table(rows, schema), table_dir / f"part-{part}.parquet"
            )
    return str(folder)


def _random_invoice(rng: random.Random, invoice_no: int) -> list[dict]:
    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.05 else default

    day = rng.randrange(730)
    hour = rng.choice([9, 23])
    sold_at = datetime(2009, 7, 1) + timedelta(days=day, hours=hour)
    date_str = maybe_replace(
        str(sold_at),
        sold_at.isoformat(),
        f"{sold_at}.25",
        "2010-03-28 01:30:00",
        *BAD_DATES,
    )
    customer_id = 41235.0 if invoice_no % 3 == 0 else rng.choice(CUSTOMERS)
    country = rng.choice(COUNTRIES)
    is_cancellation = rng.random() < 0.1
    invoice = ("C" if is_cancellation else maybe_replace("", "c", " C")) + str(
        invoice_no
    )
    product_names = [
        name for name in rng.choice(PRODUCT_GROUPS) + ["BAG"] if rng.random() < 0.7
    ]
    return [
        {
            "invoice": maybe_replace(invoice, None),
            "stockcode": maybe_replace(
                name.upper().strip()[:6], None, name[:2].lower()
            ),
            "description": maybe_replace(name, None, None, f"RARE {rng.randrange(9)}"),
            "quantity": maybe_replace(
                rng.randint(1, 3) * (-1 if is_cancellation else 1), None, 0, 1
            ),
            "invoicedate": maybe_replace(
                date_str, str(sold_at - timedelta(days=120)), None
            ),
            "price": maybe_replace(
                rng.choice([0.1, 0.2, 0.3, 2.5]), None, NAN, 0.0, -1.0, 0.001
            ),
            "customer_id": maybe_replace(customer_id, *CUSTOMERS),
            "country": maybe_replace(country, *COUNTRIES),
            "loaded_at": sold_at + timedelta(hours=maybe_replace(1, 24, 25, 3000)),
        }
        for name in product_names
    ]


def _random_revisions(rng: random.Random) -> list[dict]:
    rows = [
        line | {"invoice": str(invoice_no), "revision": revision, "line_no": line_no}
        for invoice_no in range(240, 270)
        for revision in range(1, rng.randint(2, 4))
        for line_no, line in enumerate(_random_invoice(rng, invoice_no), 1)
    ]
    rows = [row | {"voided": rng.random() < 0.1} for row in rows]
    return rows + rng.sample(rows, 10)


def _random_rule(rng: random.Random) -> tuple:
    product_names = [name for group in PRODUCT_GROUPS for name in group]

    def random_itemset_text() -> str | None:
        text = rng.choice([", ", ",", " ,\t", ", ,"]).join(
            rng.choices(product_names, k=3)
        )
        return rng.choice([text, text, text, rng.choice(product_names), ",", None])

    metric_values = [
        "0.5",
        "0.75",
        "1",
        "2.0",
        " 3e-1 ",
        "-0.4",
        "1,5",
        "NaN",
        "n/a",
        "",
        None,
    ]
    return (
        random_itemset_text(),
        random_itemset_text(),
        *rng.choices(metric_values, k=3),
    )


def _random_cart(rng: random.Random, cart_id: int) -> tuple:
    product_names = rng.choice(PRODUCT_GROUPS) + ["BAG", "UNKNOWN", None]
    products = rng.choices(product_names, k=rng.randrange(4))
    return (
        cart_id,
        rng.choice(CUSTOMERS),
        datetime(2011, 6, 1),
        products if cart_id else None,
    )
