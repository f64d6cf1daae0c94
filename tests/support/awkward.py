"""Generate small random tables with a high proportion of edge cases.

All data here is synthetic, including the malformed CSV and JSON.
"""

import json
import random
from datetime import date, datetime, timedelta

from stocktide.sources.schemas import PRODUCTS
from tests.support.sources import HEADER

NAN = float("nan")
FAMILIES = [
    "Ridge",
    "ridge",
    "Ridge ",
    "Père, Fils",
    'Cantina "Alta"',
    "Κτήμα",
    "酒造",
    "🍷",
    "Ｗ",
    "",
]
SIZES = [750.0, 187.5, 1500.0]
SITES = ["SBC1", "CAW1", "ILL1", "VAW1"]
WAREHOUSES = [*SITES, *SITES, "DSW", "dsw", "SBC1 ", "Global", ""]
ACCOUNTS = ["C1", "C2", "c2", "C3", "C4", "C5", "Ω", ""]
QUANTITIES = [1.0, 0.25, 0.5, 2.0, 3.0, 7.0, 14.0, 56.0, 0.0, -0.0, -1.0, -20.0]
LEVELS = [12.0, 0.0, -3.0, 0.5, 40.0, 250.25]
AMOUNTS = [100.0, 0.0, -40.1, 0.1, 0.2, 19.99, 1234.56, 7.77]
BAD_DATES = [
    "TBD",
    "",
    "2/30/2025",
    "13/1/2025",
    "1/2/25",
    " 1/2/2025",
    "2025-1-2",
    "2025-01-02\n",
    "00/00/0000",
]
# Dates on either side of the reporting period boundaries.
BOUNDARY_DATES = """2022-09-30 2022-10-01 2024-02-29 2024-09-29 2024-09-30 2024-10-06 2024-10-07 2024-10-17 2024-10-18
2024-12-30 2025-03-31 2025-04-01 2025-04-13 2025-04-14 2025-06-18 2025-06-19 2025-06-30 2025-07-01 2025-07-02
2025-07-03 2025-07-18 2025-07-19 2025-07-31 2025-08-01 2025-08-17 2025-08-18 2025-09-16 2025-09-17 2025-09-28
2025-09-29 2025-09-30 2025-10-01 2025-10-09 2025-10-10 2025-10-12 2025-10-13 2025-10-17 2025-10-18 2025-10-24
2025-10-31 2025-11-01 2025-12-31 2026-01-01 2026-03-31 2026-04-01 2026-10-05""".split()


class _RandomDataGenerator(random.Random):
    def pick(self, values):
        """Return the first value a third of the time to create a hot key; otherwise choose uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value, missing_rate=0.05):
        missing = self.choice([None, NAN]) if isinstance(value, float) else None
        return missing if self.random() < missing_rate else value

    def gappy(self, **values):
        return {name: self.maybe(value) for name, value in values.items()}

    def day(self, reach):
        if self.random() < 0.3:
            return date.fromisoformat(self.choice(BOUNDARY_DATES))
        return date(2025, 11, 15) - timedelta(days=self.randrange(reach))

    def instant(self):
        """Return a random timestamp skewed toward a few hours, including the daylight saving gap and overlap."""
        if self.random() < 0.4:
            hour = self.choice(
                ["2025-03-09T02", "2025-07-01T00", "2025-08-31T23", "2025-11-02T01"]
            )
            offset = timedelta(
                minutes=self.randrange(0, 130, 5), microseconds=self.choice([0, 0, 1])
            )
            return datetime.fromisoformat(hour) + offset
        return datetime(2025, 10, 30) - timedelta(hours=self.randrange(5000))


def generate_edge_case_tables(seed=7):
    """Generate rows for every source table except ``warehouses``."""
    rng = _RandomDataGenerator(seed)
    changes = [_generate_line_change(rng, change_id) for change_id in range(1, 250)]
    updates = [_generate_stock_update(rng, update_id) for update_id in range(1, 900)]
    history = [_generate_historical_sale(rng) for _ in range(2500)]
    history += [
        {
            **_generate_historical_sale(rng),
            "account": "Gone",
            "delivery_date": f"3/{day}/2024",
        }
        for day in range(1, 25)
    ]
    lines = [
        {**_generate_invoice_line(rng), "created_at": rng.instant()}
        for _ in range(1450)
    ]
    return {
        "products": [_generate_product(rng) for _ in range(40)],
        "sales_history": history + history[:100],
        "history_csv_lines": [
            line
            for file_id in (1, 2, 3)
            for line in _generate_export_lines(rng, file_id)
        ],
        "invoice_lines": lines + lines[:30] + lines[:20],
        "invoice_line_changes": changes + changes[::4],
        "stock_updates": updates + updates[::5] + updates[:1] * 200,
        "ar_invoices": [_generate_receivable(rng) for _ in range(300)],
        "ap_invoices": [
            {**_generate_bill(rng), **rng.gappy(doc_type=rng.pick(["IN", "IN", "CM"]))}
            for _ in range(400)
        ],
        "po_lines": [_generate_po_line(rng) for _ in range(400)],
        "crm_responses": [_generate_crm_response(rng) for _ in range(90)],
        "product_listings": [rng.gappy(created_date=rng.day(400)) for _ in range(36)],
    }


def _generate_name(rng):
    name = f"Rosé {rng.randrange(60)}"
    return rng.choice([name, name.upper(), f" {name} ", ""])


def _generate_product(rng):
    stock = {
        name: rng.choice(LEVELS)
        for name, data_type in PRODUCTS.items()
        if data_type == "double" and name != "size"
    }
    return rng.gappy(
        product_code=rng.choice([f"P{rng.randrange(45)}"] * 8 + ["", "🍷", "Ｗ"]),
        product_family=rng.pick([*FAMILIES, "Unsold"]),
        description=_generate_name(rng),
        country=rng.pick(["France", "Chile", "france"]),
        size=rng.pick(SIZES),
        next_drop_date=rng.choice(
            [rng.day(500), date(2025, 10, 1) + timedelta(days=rng.randrange(150))]
        ),
        is_active=rng.random() < 0.85,
        **stock,
    )


def _generate_historical_sale(rng, reach=1200):
    day = rng.day(reach)
    date_strings = [f"{day.month}/{day.day}/{day.year}"] * 6 + [
        f"{day:%m/%d/%Y}",
        str(day),
        rng.choice(BAD_DATES),
    ]
    return rng.gappy(
        invoice_id=rng.pick(range(70)),
        account=rng.pick(ACCOUNTS),
        product_family=rng.pick([*FAMILIES, "Unlisted"]),
        size=rng.pick(SIZES),
        warehouse=rng.pick(WAREHOUSES),
        delivery_date=rng.choice(date_strings),
        cases_sold=rng.choice(QUANTITIES),
        sample=rng.choice(["N"] * 12 + ["Y", "n", ""]),
    )


def _generate_export_lines(rng, file_id):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or file_id == 2
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

    lines = [HEADER]
    for _ in range(150):
        line = ",".join(
            map(format_csv_field, _generate_historical_sale(rng, reach=120).values())
        )
        lines.append(
            rng.choice(
                [line] * 20
                + ["", " ", line + ",extra", '"' + line, line[:12], lines[-1]]
            )
        )
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_invoice_line(rng):
    product_id = rng.pick(range(1, 44))
    return rng.gappy(
        invoice_id=rng.pick(range(300)),
        product_id=product_id,
        item_name=(
            _generate_name(rng)
            if rng.random() < 0.01
            else f"{rng.choice(['Item', 'item', '🍷', 'Ｗ'])} {product_id}"
        ),
        warehouse=rng.pick(WAREHOUSES),
        delivery_date=rng.day(420),
        cases_sold=rng.choice(QUANTITIES),
    )


def _generate_line_change(rng, change_id):
    changed_at = datetime(2025, 10, 18) + timedelta(hours=rng.randrange(0, 48, 6))
    return {
        **_generate_invoice_line(rng),
        "change_id": change_id,
        "op": rng.choice(["insert", "update", "delete", "DELETE"]),
        "line_id": rng.pick(range(1400, 1540)),
        "changed_at": changed_at,
        "published_at": changed_at + timedelta(hours=rng.randrange(40)),
    }


def _generate_stock_update(rng, update_id):
    changed_at = rng.instant()
    return {
        "update_id": update_id,
        "product_id": rng.pick(range(1, 44)),
        "warehouse": rng.pick(SITES),
        **rng.gappy(on_hand=rng.pick(LEVELS), committed=rng.choice(LEVELS)),
        "changed_at": changed_at,
        "published_at": changed_at
        + timedelta(seconds=rng.choice([5, 3600, 3600.9, 3601, -0.5, 9_000_000])),
    }


def _generate_receivable(rng):
    invoice_date = rng.day(420)
    return rng.gappy(
        account=rng.pick([*ACCOUNTS, *(f"D{i}" for i in range(40))]),
        dba=rng.pick(["Bistro", "Bar", "SAMPLE ROOM", "Trade Samples", "Sam ple"]),
        status=rng.pick(["O", "O", "C", "V", "o"]),
        external_id=rng.pick(["FQZ-1", "fqz-2", " FQZ-3", "OLD-FQZ"]),
        invoice_date=invoice_date,
        due_date=rng.choice([invoice_date + timedelta(days=30), rng.day(200)]),
        total=rng.choice(AMOUNTS),
        balance=rng.choice(AMOUNTS),
        paid_date=invoice_date + timedelta(days=rng.randrange(-3, 70)),
    )


def _generate_bill(rng):
    return rng.gappy(
        account=rng.pick(ACCOUNTS),
        status=rng.pick(["O", "C", "R", "o"]),
        currency=rng.pick(["$", "EUR", "USD", "€"]),
        total=rng.pick(AMOUNTS),
        amount_paid=rng.choice(AMOUNTS),
        doc_rate=rng.choice([1.0, 0.8, 0.9137, 0.0]),
        due_date=rng.day(130),
    )


def _generate_po_line(rng):
    order = rng.gappy(
        po_number=rng.randrange(-3, 30),
        product_family=rng.pick([*FAMILIES, f"Own {rng.randrange(99)}"]),
        terms=rng.pick(
            ["Net 30", "net 30", "Net 30 ", "Net 60", "", "_Refer To Remarks Feild"]
        ),
        warehouse=rng.pick([*SITES, "DSW1", "DSW"]),
        active_product=rng.random() < 0.8,
    )
    rare_keys = {
        "account": f"X{rng.randrange(12)}",
        "product_family": f"Rare {rng.randrange(12)}",
    }
    return {
        **_generate_bill(rng),
        **order,
        **(rare_keys if rng.random() < 0.05 else {}),
    }


def _generate_crm_record(rng):
    fields = {
        "attributes": {"type": "record"},
        "Id": rng.choice([rng.pick(range(1, 50))] * 9 + [1.5, 310]),
        "ModifiedAt": rng.choice(
            [f"2025-10-{rng.randrange(18, 21)}T09:00:00"] * 9 + ["2025-10-32T09:00:00"]
        ),
        "ProductCode": f"P{rng.randrange(45)}",
        "Product_Family__c": rng.choice(FAMILIES),
        "Description": 'Line\nbreak, "quote" and \\',
        "Size__c": rng.choice(["750", "187.5", "assorted", "NaN", "1e3"]),
        "Cases_On_Hand__c": rng.choice([*LEVELS, 7, 1e9, "many"]),
        "Next_Drop_Date__c": rng.choice([str(rng.day(9)), "TBD", "2025-02-30"]),
        "IsActive": rng.choice([True, False, "yes"]),
        "Account__c": rng.pick(ACCOUNTS),
        "DBA__c": rng.pick(["Bistro", "Samples"]),
        "Invoice_Status__c": rng.pick(["O", "C"]),
        "External_ID__c": "FQZ-9",
        "Due_Date__c": rng.pick([str(rng.day(200)), "soon"]),
        "Balance__c": rng.choice(AMOUNTS),
        "Unknown__c": [1, {"records": []}],
    }
    record = {
        name: None if rng.random() < 0.04 else value
        for name, value in fields.items()
        if rng.random() > 0.04
    }
    return rng.choice([record] * 25 + [None, 5])


def _generate_crm_response(rng):
    records = [_generate_crm_record(rng) for _ in range(rng.randrange(6))]
    payload = {
        "totalSize": len(records) + rng.pick([0, 0, 3, -1]),
        "done": rng.random() < 0.8,
        "records": records,
    }
    payload.pop(rng.choice(["totalSize", "done", *[""] * 8]), None)
    body = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        None,
        "",
        body[:-1],
        body[: len(body) // 2],
        body + "x",
        body + body,
        f"[{body}]",
        "null",
    ]
    error_bodies = [
        '{"errorCode":"BUSY"}',
        '{"records":null}',
        '{"records":{"Id":1}}',
        "{'records':[]}",
    ]
    return {
        "object_name": rng.choice(["product", "receivable"] * 6 + ["Product"]),
        "body": rng.choice([body] * 20 + malformed_bodies + error_bodies),
    }
