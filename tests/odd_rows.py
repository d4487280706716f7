"""Small source tables with every kind of dirt. All values, the corrupted ones too, are made up for the tests."""

from datetime import datetime, timedelta
from random import Random

from starmart.schemas import STAR_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "NULL",
    "null",
    "#hash",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "tab\t",
    "s\N{LATIN SMALL LETTER A WITH TILDE}o",
    "sa\N{COMBINING TILDE}o",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    "x" * 120,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "31/01/2023",
    "2023-02-30",
    "2023-01-31 24:00:00",
    "2023-01-31",
    " 2023-02-01T00:00:00.123456\t",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2023-01-01 00:00:00",
    "2023-12-31 23:59:59.999999",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "12,50",
    "$5",
    "1d",
    "1.2.3",
    ".",
]
EDGE_CASE_NUMBERS = [*INVALID_NUMBERS, "0", "-4.00", " 7 ", "5.", "1e2"]
EDGE_CASE_COUNTS = [None, "", "x", "-1", "2.7", "02", " 3", "99999999999", "2147483647"]
STATES = ["AA", "AA", "AA", "BB", "CC", "aa"]
CATEGORIES = ["toys", "tools", "books", "beds", "untranslated"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, with keys skewed towards the first customer, product and seller."""
    factory = _RowFactory(Random(seed))
    orders = [factory.order(f"o{i}") for i in range(400)]
    base_tables = {
        "raw_orders": orders
        + [factory.order(factory.key("o", 400)) for _ in range(20)],
        "raw_order_items": [
            factory.item(factory.random.choice(orders)) for _ in range(1000)
        ],
        "raw_payments": [factory.payment() for _ in range(500)],
        "raw_reviews": [factory.review() for _ in range(900)],
        "raw_customers": [factory.customer(factory.key("c", 60)) for _ in range(150)],
        "raw_sellers": [factory.seller() for _ in range(30)],
        "raw_products": [factory.product() for _ in range(90)],
        "raw_category_translation": _translations(),
        "raw_geolocation": [factory.address() for _ in range(200)],
        "order_updates": [factory.order_update(update_id) for update_id in range(200)],
        "customer_updates": [
            factory.customer_update(update_id) for update_id in range(120)
        ],
    }
    tables = {
        name: rows + factory.random.sample(rows, len(rows) // 10)
        for name, rows in base_tables.items()
    }
    tables["staged_lines"] = _staged_lines()
    for rows in tables.values():
        factory.random.shuffle(rows)
    return tables


class _RowFactory:
    def __init__(self, rng: Random):
        self.random = rng

    def mostly(self, default, edge_cases=EDGE_CASE_TEXTS):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.08 else default
        )

    def key(self, prefix: str, num_keys: int, hot_share: float = 0.0) -> str | None:
        return self.mostly(
            f"{prefix}{0 if self.random.random() < hot_share else self.random.randrange(num_keys)}"
        )

    def moment(self) -> datetime:
        """Sample a timestamp from a small set so that ties and gaps of exactly 30 minutes or 30 days are common."""
        days = 30 * self.random.randrange(23)
        minutes = 15 * self.random.randrange(9)
        return datetime(2022, 11, 1) + timedelta(days=days, minutes=minutes)

    def time(self, base_time: datetime, *day_offsets: int) -> str | None:
        return self.mostly(
            str(base_time + timedelta(days=self.random.choice(day_offsets))),
            EDGE_CASE_TIMESTAMPS,
        )

    def number(self, *typical_values: str) -> str | None:
        return self.mostly(self.random.choice(typical_values), EDGE_CASE_NUMBERS)

    def place(self, prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": self.key("0100", 8),
            f"{prefix}_city": self.random.choice(EDGE_CASE_TEXTS),
            f"{prefix}_state": self.mostly(self.random.choice(STATES)),
        }

    def order(self, order_id: str | None) -> dict:
        purchased_at = self.moment()
        return {
            "order_id": self.mostly(order_id),
            "customer_id": self.key("c", 65, hot_share=0.3),
            "order_status": self.mostly(
                "delivered", [None, "", "shipped", "Delivered", "delivered ", "d" * 21]
            ),
            "order_purchase_timestamp": self.time(purchased_at, 0),
            "order_delivered_customer_date": self.time(purchased_at, -1, 0, 3, 8, 20),
            "order_estimated_delivery_date": self.time(purchased_at, 8, 14),
            "purchased": purchased_at,
        }

    def item(self, order: dict) -> dict:
        return {
            "order_id": self.mostly(order["order_id"], [None, "o1", "o405"]),
            "order_item_id": self.mostly(
                str(self.random.randint(1, 3)), EDGE_CASE_COUNTS
            ),
            "product_id": self.key("p", 45, hot_share=0.2),
            "seller_id": self.key("s", 12, hot_share=0.6),
            "shipping_deadline": self.time(order["purchased"], -1, 0, 5, 30, 31),
            "price": self.number("0.10", "19.99", "50", "100.00"),
            "freight_value": self.number("0", "0.20", "5.005"),
        }

    def payment(self) -> dict:
        return {
            "order_id": self.key("o", 410),
            "payment_number": str(self.random.randint(1, 3)),
            "payment_type": self.mostly(self.random.choice(["card", "cash"])),
            "payment_installments": self.mostly(
                str(self.random.randint(1, 6)), EDGE_CASE_COUNTS
            ),
            "payment_value": self.number("0.30", "50", "100.00"),
        }

    def review(self) -> dict:
        return {
            "order_id": self.key("o", 410),
            "review_score": self.mostly(
                self.random.choice("112345"), [None, "0", "6", "4.0", "5 ", "5\n"]
            ),
            "review_comment": self.random.choice(EDGE_CASE_TEXTS),
            "review_created_at": str(self.moment()),
        }

    def customer(self, customer_id: str | None) -> dict:
        return {
            "customer_id": customer_id,
            "customer_unique_id": self.key("c", 300),
            **self.place("customer"),
        }

    def seller(self) -> dict:
        return {"seller_id": self.key("s", 11, hot_share=0.1), **self.place("seller")}

    def product(self) -> dict:
        measurement_columns = (
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        )
        return {
            "product_id": self.key("p", 40),
            "product_category_name": self.mostly(self.random.choice(CATEGORIES)),
            **{name: self.number("9", "10", "0.5") for name in measurement_columns},
            "product_photos_qty": self.mostly("1", EDGE_CASE_COUNTS),
        }

    def address(self) -> dict:
        coordinates = {
            axis: self.number(f"{self.random.uniform(-95, 20):.4f}")
            for axis in ("lat", "lng")
        }
        return {
            **self.place("geolocation"),
            **{f"geolocation_{axis}": value for axis, value in coordinates.items()},
        }

    def order_update(self, update_id: int) -> dict:
        is_deleted = self.random.random() < 0.2
        status = self.random.choice(["shipped", "delivered", None])
        values = {} if is_deleted else {**self.order(None), "order_status": status}
        order_id = f"o{self.random.randrange(340, 410)}"
        cdc_metadata = {
            "update_id": update_id,
            "changed_at": self.moment(),
            "is_deleted": is_deleted,
        }
        return {**values, **cdc_metadata, "order_id": order_id}

    def customer_update(self, update_id: int) -> dict:
        customer_id = self.key("c", 65, hot_share=0.4) or "c0"
        values = (
            self.customer(customer_id)
            if update_id % 2
            else {"customer_id": customer_id, "customer_state": "BB"}
        )
        return {**values, "update_id": update_id, "changed_at": self.moment()}


def _translations() -> list[dict]:
    names = [
        ("toys", "Toys"),
        ("toys", "Games"),
        ("tools", "Home"),
        ("beds", "Home"),
        ("books", "Books"),
    ]
    names += [("NULL", None), ("NULL", "Nothing"), (None, "Unmatched"), ("", "")]
    return [
        {"product_category_name": local, "product_category_name_english": english}
        for local, english in names
    ]


def _staged_lines() -> list[dict]:
    headers = {table: ",".join(schema.names) for table, schema in STAR_SCHEMAS.items()}
    fact = "o1,1,c1,p1,s1,20190102,delivered,2019-01-02 03:04:05,2019-01-05,NULL,10.5,1,11.5,card,11.5,1,4.5,3,2019,1"
    files = {
        "dim_customer_1.csv": [
            headers["dim_customer"],
            "c1,b1,01000,town,AA",
            "c1,b1,01000,town,AA",
            '"c2","","NULL","a, ""b""",null',
            "NULL,Null, NULL,back\\,\U0001f600\r",
            "",
            "   ",
            "\t",
            headers["dim_customer"],
            "c3,b3,01000,town",
            "c3,b3,01000,town,AA,",
            'c3,b3,01000,"town,AA',
            'c3,b3,01000,to"wn,AA',
            'c3,b3,01000,"town" ,AA',
            "#c4,,,,",
        ],
        "dim_customer copy [1] 50%+.csv": ["", "c5,b5,01000,town,BB"],
        "dim_customer_1.csv.bak": [headers["dim_customer"], "c6,b6,01000,town,BB"],
        "Dim_seller_1.csv": [headers["dim_seller"], "s2,01000,town,AA"],
        "dim_seller_1.csv": [headers["dim_seller"], "s1,01000,town,AA"],
        "dim_seller_2.csv": [headers["dim_seller"]],
        "dim_product_1.csv": [
            headers["dim_product"],
            "p1,a,b,1,2,3,4,5",
            "p2,a,b,1e2,.5,5., -1 ,6.0",
            "p3,a,b,NaN,,,,x",
        ],
        "dim_product_2.csv": [
            'product_photos_qty,"product_id"',
            "2,p4",
            "p4,2",
            "3,p5,extra",
            "99999999999,p6",
        ],
        "dim_product_3.csv": ["product_id,Product_weight_g", "p7,1"],
        "dim_product_4.csv": ["product_id,product_id", "p8,p8"],
        "dim_product_5.csv": ['"product_id', "p9"],
        "dim_product_6.csv": ["product_id", "p10", "", "  ", "NULL"],
        "dim_date_1.csv": [
            headers["dim_date"],
            "20190102,2019-01-02,2019,1,2,1,4,1",
            "20190230,2019-02-30,2019,2,30,1,1,9",
        ],
        "fact_orders_1.csv": [
            headers["fact_orders"],
            fact,
            fact,
            fact.replace("10.5", "$10.5"),
            fact[:40],
        ],
        "fact_orders_2.csv": [
            headers["fact_orders"],
            fact.replace("c1,p1", "c9,"),
            headers["fact_orders"],
            "," * 19,
        ],
        "fact_orders_3.csv": [
            headers["fact_orders"],
            '"' + fact.replace(",", '","') + '"',
            fact.replace("03:", "25:"),
        ],
        "fact_orders_4.csv": [headers["fact_orders"]],
        "notes.txt": ["not a table"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
