"""Generate small fuzz-test tables with a high rate of edge cases and malformed records.

All data is synthetic, including the deliberately corrupted text. IDs have low cardinality and
timestamps are coarse-grained, so ties, duplicates and boundary values occur naturally.
"""

import json
import random
from datetime import datetime, timedelta

from streamlayers.sources.tables import DIMENSION_COLUMNS
from tests.warehouse import START

EDGE_CASE_VALUES = [
    None,
    None,
    "",
    " 1",
    "01",
    1,
    0,
    -3,
    2.5,
    True,
    "n/a",
    "é ß",
    {},
    [],
    {"id": 1},
    [1],
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "{'a':1}",
    '"text"',
    "a\rb",
    "%7B%7D",
]
PAGES = ["goods_detail"] * 3 + ["cart", "checkout", "payment", "home", "search"]
PAUSES_S = [0] * 12 + [
    1,
    59,
    60,
    60,
    61,
    600,
    1800,
    1800,
    1801,
    3600,
    3600,
    3601,
    14_400,
]
LAGS_MS = [0] * 20 + [
    1,
    60_000,
    60_001,
    3_600_000,
    3_600_001,
    -3_600_000,
    -3_600_001,
    86_400_000,
]

SOURCE_COLUMNS = {
    "order_info": ("id", "user_id", "province_id", "order_status", "total_cents"),
    "order_detail": ("id", "order_id", "sku_id", "sku_num", "price_cents"),
    "payment_info": ("id", "order_id", "amount_cents"),
    "order_refund_info": ("id", "order_id", "sku_id", "refund_cents"),
    "user_info": (*DIMENSION_COLUMNS["dim_user_info"], "email"),
    "sku_info": DIMENSION_COLUMNS["dim_sku_info"],
    "base_province": DIMENSION_COLUMNS["dim_base_province"],
    "brand": ("tm_id", "Name", "name", "a.b", "it's"),
    "Order_Info": ("id",),
    "": ("id",),
}
TABLE_WEIGHTS = [8, 8, 5, 1, 5, 3, 0.5, 1, 0.3, 0.3]
OPERATIONS = ["insert"] * 7 + ["update"] * 4 + ["delete", "bootstrap-insert", "INSERT"]

RULES = [
    ("order_info", "insert", "kafka", "old_orders", "id"),
    (
        "order_info",
        "insert",
        "kafka",
        "orders",
        "id,user_id, total_cents,,id,total_cents",
    ),
    ("order_info", "update", "kafka", "orders", "order_status,id"),
    ("order_info", "delete", "clickhouse", "Gone Orders/2", "id,Id,user_id"),
    ("order_detail", "insert", "clickhouse", "", "sku_id,id"),
    ("order_detail", "update", "kafka", "no_columns", ","),
    ("payment_info", "insert", "Kafka", "payments", "id"),
    ("payment_info", "update", "kafka", None, "id "),
    (
        "user_info",
        "insert",
        "hbase",
        "dim_user_info",
        "id,nick_name,gender,email",
        None,
        "SALT=2",
    ),
    ("user_info", "update", "hbase", "dim_user_info", "id,nick_name,user_level", "id"),
    ("user_info", "delete", "hbase", "dim_user_info", "id"),
    ("sku_info", "insert", "hbase", "dim_draft", "id"),
    ("sku_info", "insert", "hbase", "dim_keyless", "sku_name"),
    ("sku_info", "update", "hbase", "dim_sku_info", "id,price_cents"),
    ("base_province", "insert", "hbase", "dim_base_province", None),
    ("brand", "insert", "hbase", "Dim Brand's", "Name,name,a.b,it's,tm_id", "tm_id"),
    ("brand", "update", "hbase", "品牌" * 40, "tm_id", "tm_id"),
    (None, "insert", "kafka", "nameless", "id"),
    ("brand", None, None, "typeless", "id"),
]
EDITS = [
    (48, "payment_info", "insert", "kafka", "typo", "id"),
    (48, "payment_info", "insert", "kafka", "payments", "id,amount_cents"),
    (120, "order_info", "insert", "kafka", "orders", "id,user_id"),
    (72, "order_info", "insert", None, None, None),
    (24, "sku_info", "insert", "hbase", "dim_keyless", "id,sku_name"),
    (96, "order_info", "update", "kafka", "orders", "id,order_status"),
    (96, "user_info", "update", "hbase", "dim_user_info", "id,login_name"),
    (9000, "order_detail", "insert", "kafka", "lines", "id"),
    (1, None, "insert", "kafka", "nameless", "id"),
]


class FuzzDataGenerator(random.Random):
    def spoil(self, fields: dict, rate: float = 0.03) -> dict:
        """Randomly drop fields or replace their values with edge cases of arbitrary type."""
        return {
            name: self.choice(EDGE_CASE_VALUES) if self.random() < rate else value
            for name, value in fields.items()
            if self.random() >= rate
        }

    def serialize(self, document: dict) -> str | None:
        text = json.dumps(document, indent=self.choice([None] * 9 + [1]))
        escaped = text.replace("is_new", "is_n\\u0065w").replace("_info", "_inf\\u006f")
        variants = [
            text,
            escaped,
            text[:-5],
            text + text,
            self.choice(MALFORMED_VALUES),
        ]
        return self.choices(variants, [90, 4, 1, 1, 3])[0]

    def item(self) -> str:
        return str(self.randint(1, 12))

    def display(self) -> dict:
        impression = {
            "item": self.item(),
            "display_type": self.choice("ab"),
            "order": 1,
        }
        return self.spoil(
            {**impression, "page_id": "own"} if self.random() < 0.2 else impression
        )

    def action(self) -> dict | None:
        action_id = self.choice(["click", "click", "cart_add"])
        return self.choice(
            [self.spoil({"action_id": action_id, "item": self.item()})] * 20 + [None, 7]
        )

    def app_record(self, now_ms: int, _row_index: int) -> dict:
        device_id = self.choice([0] * 12 + [1] * 4 + list(range(2, 22)))
        common = {
            "mid": f"m{device_id}",
            "is_new": self.choice(["0", "1", 1]),
            "uid": self.choice(
                [None, str(device_id // 3)] * 15 + [str(device_id // 3 + 1)]
            ),
            "channel": self.choice(["web", "store"]),
            "version": self.choice(["1.0", "2.1.0"]),
        }
        page = {
            "page_id": self.choice(PAGES),
            "last_page_id": self.choice([None, self.choice(PAGES)]),
            "item": self.item(),
            "keyword": self.choice([None, " Red\tSHOE red\n", "É", "a b", ""]),
            "during_ms": self.randint(0, 9000),
        }
        launch = self.spoil({"entry": "icon", "loading_ms": self.randint(1, 900)}, 0.2)
        fields = {
            "common": self.spoil(common),
            "ts": now_ms - self.choice(LAGS_MS),
            "start": self.choice([None, None, None, None, {}, launch]),
            "page": self.spoil(page),
            "displays": [self.display() for _ in range(self.randint(0, 4))],
            "actions": [self.action() for _ in range(self.randint(0, 3))],
            "err": self.choice([None, None, {"error_code": self.choice([9, 10, "x"])}]),
        }
        return self.spoil(fields)

    def cell(self, table: str, column: str, row_index: int):
        if column == "order_id" or (table, column) == ("order_info", "id"):
            return row_index // 12 + self.choice([0, 0, 0, 1, 1, 20])
        if column == "order_status":
            return self.choice(["unpaid", "paid", "shipped", "finished"])
        is_fact_id = column == "id" and table.startswith(("order", "payment"))
        is_low_cardinality = column in (
            "user_level",
            "nick_name",
            "gender",
            "province_id",
            "user_id",
        )
        return (
            self.randint(0, 300)
            if is_fact_id
            else self.randint(0, 1 if is_low_cardinality else 13)
        )

    def db_change(self, now_ms: int, row_index: int) -> dict:
        table = self.choices(list(SOURCE_COLUMNS), TABLE_WEIGHTS)[0]
        after_image, before_image = (
            {
                column: self.cell(table, column, row_index)
                for column in SOURCE_COLUMNS[table]
            }
            for _ in range(2)
        )
        fields = {
            "database": "shop",
            "table": table,
            "type": self.choice(OPERATIONS),
            "ts": (now_ms - self.choice(LAGS_MS)) // 1000,
            "xid": self.randint(1, 150),
            "xoffset": self.randint(0, 3),
            "commit": self.random() < 0.4,
            "data": self.spoil(after_image),
            "old": self.spoil(before_image, 0.3),
        }
        return self.spoil(fields)

    def topic(
        self, make_document, n_rows: int
    ) -> list[tuple[int, datetime, str | None]]:
        rows, seq, now = [], -100, START
        for row_index in range(n_rows):
            seq += self.randint(1, 9)
            now += timedelta(seconds=self.choice(PAUSES_S))
            value = self.serialize(
                make_document(int(now.timestamp()) * 1000, row_index)
            )
            if rows and self.random() < 0.15:
                value = self.choice(self.choice([rows, rows[-4:], rows[-4:]]))[2]
            rows.append(
                (seq, now + timedelta(microseconds=self.choice([0, 0, 0, 1])), value)
            )
        return rows

    def log_files(self, log: list[tuple]) -> list[tuple]:
        sampled = [
            row for row in log[100:400] if row[2] is not None and self.random() < 0.9
        ]
        lines = [
            (ts.date(), line) for _, ts, value in sampled for line in value.split("\n")
        ]
        rows = [
            (self.choice("ab"), day, line_no, line)
            for line_no, (day, line) in enumerate(lines, 1)
        ]
        return (
            rows + rows[20:40] + [("a", (START - timedelta(days=3)).date(), 1, "early")]
        )

    def dimension(self, name: str, ids: range) -> list[list]:
        values = [None, "0", "1", "3", "6", "n/a"]
        return [
            [str(id_), *self.choices(values, k=len(DIMENSION_COLUMNS[name]) - 1)]
            for id_ in ids
        ]


def perturb_arrival_times(rows: list[tuple]) -> list[tuple]:
    """Shift some arrival timestamps back by minutes or days, and a few far into the future."""
    rng = random.Random(len(rows))
    skew_minutes = [0] * 25 + [-30, -61, -3 * 1440, -4 * 1440, 180, 400 * 1440]
    return [
        (seq, ts + timedelta(minutes=rng.choice(skew_minutes)), value)
        for seq, ts, value in rows
    ]


def generate_fuzz_tables(seed: int) -> dict[str, list]:
    generator = FuzzDataGenerator(seed)
    log = generator.topic(generator.app_record, 700)
    # Hierarchy cases: a chain, a path into a cycle, a self-reference and a missing parent.
    parents = {
        "0": "2",
        "2": "4",
        "4": "5",
        "5": None,
        "1": "3",
        "3": "7",
        "7": "3",
        "6": "6",
    }
    categories = [
        (id_, f"c{id_}", parent) for id_, parent in {**parents, "8": "99"}.items()
    ]
    return {
        "ods_base_log": log,
        "ods_base_db_m": generator.topic(generator.db_change, 700),
        "app_log_files": generator.log_files(log),
        "visitor_state": [
            ("m1", "20240301"),
            ("m2", ""),
            ("m3", None),
            ("m4", "x"),
            ("old", "1"),
        ],
        "table_process": [(index, *rule) for index, rule in enumerate(RULES)][::-1],
        "table_process_edits": [
            (index, START + timedelta(hours=hours), *rule)
            for index, (hours, *rule) in enumerate(EDITS)
        ],
        "dim_user_info": generator.dimension("dim_user_info", range(1, 20, 2)),
        "dim_sku_info": generator.dimension("dim_sku_info", range(3, 16)),
        "dim_base_province": generator.dimension("dim_base_province", range(1, 3)),
        "dim_base_category": categories,
    }
