"""A small, randomly generated e-commerce test dataset with a high rate of edge cases.

It includes duplicate and orphaned keys, nulls in any field, zero and negative amounts, and timestamps on window,
timeout and day boundaries. Every table is skewed, with one hot key holding about a third of its rows.
"""

import datetime
import json
import random

from tests.support import DAY, PipelineHarness, at, epoch_ms_at, money

EDGE_CASE_NAMES = [
    "Red Sea",
    "dark-red kettle",
    "hundred",
    "réd",
    "red2",
    "KETTLE_red",
    "north_star",
    "红色 背包",
    "a\tb\n'c' ",
    "",
]
EDGE_CASE_PRICES = [0, 0, 0.01, 1, 1, 10, 10, 40, -10]
GAP_SECONDS = [
    0,
    0,
    0.001,
    1,
    4.999,
    5,
    10,
    14.999,
    15,
    599.999,
    600,
    600.001,
    1300,
    DAY,
]
BIRTHDAYS = [
    "2004-02-06",
    "2004-02-05",
    "1993-02-08",
    "1993-02-07",
    "1970-01-01",
    "2030-01-01",
]
CHANGE_TYPES = ["insert", "insert", "update", "delete", "bootstrap-insert", "DELETE"]
PAGES = ["home", "home", "Home", "cart ", "", 7, None]
DWELL_TIMES = [3, "12", 0, -1, 2**31 - 1, 2**31, "n/a", 1.5, None]
PEAK_OFFSET_SECONDS = 8 * 3600 + 10


class EdgeCaseDataset:
    """Generated rows for each input table. With ``in_order``, ``seq`` follows arrival time, like a topic offset."""

    def __init__(self, seed: int, in_order: bool):
        self.random = random.Random(seed)
        orders, lines = self._orders_and_lines()
        typed_tables = {
            "order_info": orders,
            "order_detail": lines,
            **self._dimensions(),
        }
        logs = [self._log() for _ in range(400)]
        self.tables = {
            name: self._positioned(rows, in_order, copies=8)
            for name, rows in typed_tables.items()
        }
        self.tables["app_log"] = self._positioned(logs, in_order, copies=20)
        self.tables["log_request"] = self._positioned(
            [self._request(log) for log in logs], in_order
        )
        events = [
            self._event(table, row)
            for table, rows in typed_tables.items()
            for row in rows
        ]
        self.tables["cdc_event"] = self._positioned(events + events[:10], in_order)
        self.tables["user_state"] = [
            {"user_id": user, "if_consumed": self._pick("1", "0")}
            for user in range(2, 50, 3)
        ]

    def deliver(self, harness: PipelineHarness) -> str:
        for table, rows in self.tables.items():
            harness.deliver(table, *self.random.sample(rows, len(rows)))
        return harness.path

    def _pick(self, *choices):
        return None if self.random.random() < 0.06 else self.random.choice(choices)

    def _key(self, num_keys: int):
        return self._pick(
            1, self.random.randint(1, num_keys), self.random.randint(1, num_keys)
        )

    def _moment(self) -> float:
        day = self.random.choice([-40, -9, -8, -2, -1, -1, 0, 0, 0, 1, 7, 10, 20])
        return (
            day * DAY
            + self.random.choice([0, 3, PEAK_OFFSET_SECONDS, DAY / 2])
            + self._gap()
        )

    def _gap(self) -> float:
        return self.random.choice(GAP_SECONDS) * self.random.choice([-1, 1])

    def _orders_and_lines(self) -> tuple[list[dict], list[dict]]:
        orders, lines = [], []
        for order_id in range(70):
            arrival_seconds, subtotal = self._moment(), 0
            for _ in range(90 if order_id == 1 else self.random.randint(0, 5)):
                price = self._pick(*EDGE_CASE_PRICES)
                quantity = self._pick(1, 1, 3)
                subtotal += money(price or 0) * (quantity or 0)
                line = {
                    "arrived_at": at(
                        arrival_seconds
                        + self.random.choice([0, 2, -2, self._gap(), self._gap()])
                    ),
                    "id": self._pick(self.random.randint(-5, 900) * 2**33),
                    "order_id": self._pick(order_id),
                    "sku_id": self._key(14),
                    "order_price": money(price),
                    "sku_num": quantity,
                    "sku_name": self._pick(*EDGE_CASE_NAMES),
                    "create_time": self._pick(at(int(arrival_seconds))),
                }
                lines.append(line)
            order = {
                "arrived_at": at(arrival_seconds),
                "id": self._pick(order_id),
                "province_id": self._key(5),
                "order_status": self._pick("1001", ""),
                "user_id": self._key(25),
                "final_total_amount": money(
                    self._pick(100, 0.05, 20, 0, -0.05, subtotal)
                ),
                "benefit_reduce_amount": money(self._pick(0, 0, 5)),
                "original_total_amount": money(
                    self._pick(subtotal, subtotal, subtotal, subtotal, 0, 20, -20)
                ),
                "feight_fee": money(self._pick(0, 5)),
                "expire_time": self._pick(at(900)),
                "create_time": self._pick(
                    at(int(arrival_seconds)), at(int(self._moment()))
                ),
            }
            orders.append(order)
        return self._with_resends(
            orders, final_total_amount=money(7)
        ), self._with_resends(lines, sku_num=9)

    def _with_resends(self, rows: list[dict], **overrides) -> list[dict]:
        delays = (datetime.timedelta(seconds=abs(self._gap())) for _ in rows)
        resends = zip(self.random.sample(rows, len(rows) // 5), delays, strict=False)
        return rows + [
            row | overrides | {"arrived_at": row["arrived_at"] + delay}
            for row, delay in resends
        ]

    def _dimensions(self) -> dict[str, list[dict]]:
        def pick_name():
            return self._pick(*EDGE_CASE_NAMES)

        row_factories = {
            "base_province": lambda: {
                "id": self._key(4),
                "name": pick_name(),
                "area_code": "010",
                "iso_3166_2": pick_name(),
            },
            "base_trademark": lambda: {"tm_id": self._key(12), "tm_name": pick_name()},
            "base_category3": lambda: {
                "id": self._key(3),
                "name": pick_name(),
                "category2_id": self._key(2),
            },
            "spu_info": lambda: {"id": self._key(12), "spu_name": pick_name()},
            "user_info": lambda: {
                "id": self._key(20),
                "user_level": self._pick("1", "", "2 "),
                "birthday": self._pick(*map(datetime.date.fromisoformat, BIRTHDAYS)),
                "gender": self._pick("M", "F", "m", "M ", ""),
            },
            "sku_info": lambda: {
                "id": self._key(12),
                "spu_id": self._key(14),
                "price": money(self._pick(*EDGE_CASE_PRICES)),
                "sku_name": pick_name(),
                "tm_id": self._key(14),
                "category3_id": self._key(4),
            },
        }
        changes = {
            table: [self._change() | factory() for _ in range(50)]
            for table, factory in row_factories.items()
        }
        return {table: self._with_resends(rows) for table, rows in changes.items()}

    def _change(self) -> dict:
        return {
            "arrived_at": at(self._moment()),
            "change_type": self._pick(*CHANGE_TYPES),
        }

    def _log(self) -> dict:
        common = {
            "mid": self._pick(
                "hot",
                "hot",
                "HOT",
                "hot ",
                "",
                "1",
                "😀",
                "￮",
                f"mid_{self.random.randint(1, 30)}",
            ),
            "uid": self._pick("1", "01", "", "", str(self.random.randint(1, 60))),
            "ar": self._pick("1", "2"),
            "ch": self._pick("web", "Web", ""),
            "vc": self._pick("v1", "v2"),
        }
        timestamps = [
            epoch_ms_at(self._moment() + offset) for offset in (0, 0, 0, 1800, 1800.001)
        ]
        ts = self._pick(*timestamps, self._pick(-1, 0, 2**62))
        start = self._pick("{}", '{"entry":"icon"}', "")
        return {
            "arrived_at": at(self._moment()),
            "common": self._pick(common),
            "start_json": start,
            "ts": ts,
        }

    def _request(self, log: dict) -> dict:
        start = self._pick({}, {"entry": "icon"}, "", "icon", False)
        payload = {
            "ts": self._pick(log["ts"], str(log["ts"])),
            self._pick("start", "start", "Start"): start,
        }
        variant = len(str(log))
        page = {
            "page_id": PAGES[variant % len(PAGES)],
            "stay_s": DWELL_TIMES[variant % len(DWELL_TIMES)],
        }
        return {
            "arrived_at": log["arrived_at"],
            "body": self._body(payload | {"common": log["common"], "page": page}),
        }

    def _event(self, table: str, row: dict) -> dict:
        def to_json_value(value):
            if isinstance(value, datetime.datetime):
                return self.random.choice(
                    [f"{value:%Y-%m-%d %H:%M:%S}"] * 30 + ["0000-00-00 00:00:00"]
                )
            return (
                value
                if value is None
                or isinstance(value, int)
                and self.random.random() < 0.8
                else str(value)
            )

        data = {
            name: to_json_value(value)
            for name, value in row.items()
            if name not in ("arrived_at", "change_type")
        }
        envelope = {
            "table": self.random.choice(
                [table] * 30 + [table.upper(), "cart_info", None]
            ),
            "type": row.get(
                "change_type",
                self.random.choice(["insert"] * 20 + ["update", "INSERT"]),
            ),
            "data": self.random.choice([data] * 40 + [{}, None]),
        }
        return {"arrived_at": row["arrived_at"], "body": self._body(envelope)}

    def _body(self, payload: dict) -> str | None:
        text = json.dumps(
            payload,
            indent=self.random.choice([None, 1]),
            ensure_ascii=self.random.random() < 0.5,
        )
        return self.random.choice(
            [text] * 80
            + [f" {text}\n", text[:-2], f"{text} x", text * 2, f"[{text}]", "", None]
        )

    def _positioned(
        self, rows: list[dict], in_order: bool, copies: int = 0
    ) -> list[dict]:
        ordered_rows = sorted(
            rows,
            key=lambda row: row["arrived_at"] if in_order else self.random.random(),
        )
        numbered_rows = [
            row | {"seq": 3 * position} for position, row in enumerate(ordered_rows)
        ]
        return sorted(
            numbered_rows + self.random.sample(numbered_rows, copies),
            key=lambda row: row["seq"],
        )
